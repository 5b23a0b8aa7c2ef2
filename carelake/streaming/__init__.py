"""Structured Streaming jobs over arriving claims and scoring requests.

Each job reads files as a stream, keeps a checkpoint, and handles every
micro-batch in ``foreachBatch``: the batch's contribution is written to its
own ``batch_id=<n>`` folder, replacing any earlier attempt of the same
batch, so a restart that replays a batch yields the same stored result.
Current results are rebuilt from the per-batch contributions, which are
small aggregates.  Where keys must be remembered exactly (distinct members
per month, claim ids, scored requests) a query with Structured Streaming's
keyed de-duplication state emits each key's first sighting once; configure
the RocksDB state store provider for large key sets.
"""
