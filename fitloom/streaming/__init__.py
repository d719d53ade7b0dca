"""Structured Streaming jobs: LIBSVM ingest and scoring, label upserts, and
running prediction metrics and best trials.

Every job keeps its state (seen ids, per-key aggregates) in Spark's state
store under a checkpoint folder and runs in update mode.  Each micro-batch's
changed rows are appended to a changelog table partitioned by batch id; the
current table is the latest row per key.  A batch replayed after a failure
appends the same rows again, which the reader collapses, so a restart never
loses or double-counts data and nothing is ever deleted.  For large state,
run with the RocksDB state store provider.
"""
