"""Structured Streaming jobs.

Every job is one streaming query reading landed files with an explicit
schema.  Its progress (source offsets) lives in the checkpoint folder, and
its sinks are ``foreachBatch`` writers that put each micro-batch's output
in a ``batch_id`` partition with dynamic partition overwrite: a batch that
is replayed after a failure replaces its own output instead of adding to
it.  Together this gives exactly-once results across stops and restarts.
"""
