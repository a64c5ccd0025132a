"""Readers for raw feeds and extracts, and storage for data lake tables."""
