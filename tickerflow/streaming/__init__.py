"""Structured Streaming jobs: topic ingest, headline scoring, live bars,
stream deduplication and continuously maintained marts.

Stateful work either uses Spark's checkpointed state store (aggregations,
watermarks) or ``foreachBatch`` with epoch-keyed output folders: a replayed
micro-batch rewrites only its own folder, so output is exactly once while
the checkpoint makes a restart resume where the last commit ended.
"""
