"""Structured Streaming jobs over arriving lines, documents and manifest updates.

Every job keeps its progress in a checkpoint folder, so a stop and restart resumes at the
first unfinished micro-batch.  Sinks are either Spark's exactly-once file sink, or a
``foreachBatch`` writer that (over)writes one folder per batch id, so a micro-batch that is
replayed after a failure replaces its own output instead of adding to it.  Readers of such
batch-folder tables are provided next to each job.

Unbounded de-duplication state (seen line ids, seen document ids) lives in the state store;
on large streams configure the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
