"""strata: an incremental retail warehouse on Spark.

Changed rows from operational tables land in append-only JSON logs (bronze),
are checked against declared entity contracts (failures go to a quarantine),
are merged into current-state tables (silver), keep customer history as
type-2 versions, and feed a star schema (gold) with point-in-time joins.
Quality and pipeline-health checks run over the same tables.

Every step is a function from DataFrames to DataFrames; the jobs in
``strata.plans`` read and write tables around them, and ``strata.streaming``
runs the same steps as resumable Structured Streaming queries.
"""

__all__ = ["catalog", "session", "spec"]
