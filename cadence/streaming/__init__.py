"""Structured Streaming versions of the live views.

Every stream keeps its state in a checkpoint folder and writes its results
through ``foreachBatch`` into a keyed sink: each micro-batch writes the
rows it changed under ``batch_id=<n>``, replacing that folder if the batch
is replayed after a failure, so a restart never loses or doubles rows. The
current table is the latest row per key over all batches (see
``cadence.streaming.sinks``).
"""
