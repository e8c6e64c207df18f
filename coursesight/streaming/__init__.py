"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress and aggregation state in a checkpoint folder,
so a stopped query restarts where it left off.  Results are written by
``foreachBatch`` into one folder per micro-batch (``batch_id=N``), overwritten
if Spark replays that batch after a failure; the serving view reads the most
recent value of every key.  Late rows are never dropped: there is no
watermark, and the state holds one row per key (course or page), not per review.
"""
