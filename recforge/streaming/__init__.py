"""Structured Streaming jobs over the rating topic.

Every job reads messages as a stream, parses them with the same column expressions as the
batch ingest, and does its per-batch work in ``foreachBatch``. Each batch writes only under
``.../batch_id=N`` with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it; together with the checkpointed source offsets this gives exactly-once
results. Triggers are parameters: a fixed interval in production, ``availableNow`` for catch-up.
"""
