import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.parcels import (
    MOST_PARCELS_PER_SENDER,
    Route,
    deliver,
    pack,
    plan_route,
    unpack,
)
from tests.support import assert_rows_equal


def test_serialization_round_trips_extreme_values():
    keys = {
        "id": np.array([2**63 - 1, -(2**63), 0]),
        "flag": np.array([True, False, True]),
    }
    assert all(
        (unpack(pack(keys))[name] == values).all() for name, values in keys.items()
    )


@pytest.mark.parametrize("hops", [1, 3])
def test_routes_each_key_to_its_destination_exactly_once(spark, hops):
    route = Route("home", hops, fan_out=4)
    values = np.arange(3000)
    source_chunks = enumerate(np.split(values, 30))
    sent = [
        route.send({"home": chunk % 61, "value": chunk}, sender_id)
        for sender_id, chunk in source_chunks
    ]
    blocks = deliver(spark.createDataFrame(pa.concat_tables(sent)), route).collect()
    received = [
        (destination, value)
        for destination, payload in blocks
        for value in unpack(payload)["value"]
    ]
    assert_rows_equal(received, [(value % 61, value) for value in values])


def test_blocks_per_sender_are_bounded_with_millions_of_destinations():
    destinations = np.arange(0, 10**7, 20)
    assert (
        len(plan_route("home", 10**7).send({"home": destinations}, 0))
        <= MOST_PARCELS_PER_SENDER
    )
