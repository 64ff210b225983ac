"""Structured Streaming jobs that keep keyed tables current as rows arrive.

Each job reads a folder of Parquet files as a stream (new files are new
rows), keeps exact per-key state in Spark's state store (checkpointed, so a
restart resumes without loss or double counting) and writes every
micro-batch's changed keys to an append-only change log tagged with the batch
id.  The keyed table is the newest entry per key; a replayed batch writes the
same rows again, which the view collapses, so the output is exactly-once.
Once enough micro-batches have accumulated, a run ends with a compaction: a
snapshot of the keyed table, after which reads skip the batches it covers.
"""
