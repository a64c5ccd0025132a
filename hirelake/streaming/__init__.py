"""Structured Streaming jobs that keep lake tables up to date.

Each job takes a lake and input streams, and returns writers with checkpoints configured. Pass them
to ``runner.run_at_interval``, or to ``runner.run_available_now`` to process the backlog and stop.

Events can arrive months late and must not be dropped, so no job uses a watermark. Jobs that track
every distinct event use Spark's state store, where a batch costs one lookup per row regardless of
history size. On a cluster, use the RocksDB state store, as configured by ``session``.
"""
