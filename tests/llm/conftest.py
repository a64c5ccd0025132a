import pytest


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths: many batches and chunks, with keys routed via relays."""
    monkeypatch.setattr("hirelake.llm.batches.BATCH_BYTES", 5000)
    monkeypatch.setattr("hirelake.llm.parcels.MOST_PARCELS_PER_SENDER", 3)
