"""Structured Streaming versions of the jobs.

Every query keeps its progress (and any aggregation state) in a checkpoint
folder on shared storage, so a stopped or failed query restarts where it
left off.  Sinks are exactly-once: either Spark's file sink, or
``foreachBatch`` writes that overwrite only the folder of their own batch id,
so a replayed batch replaces its earlier partial output instead of adding to
it.  Readers of a sink table take, per key, the row of the latest batch.
"""
