"""pvlake: photovoltaic fleet telemetry on Spark.

Validates landed vendor API responses against their data contracts, reshapes
key/value measurements into wide readings, loads lake and serving tables
idempotently (de-duplication, last-write-wins upserts, first-write-wins
inserts), keeps serving in step through high-water-mark syncs, manages time
chunks (retention, compaction) and answers the fleet's analytical questions.

Every operator is a DataFrame -> DataFrame function; jobs in ``pvlake.plans``
wire them to tables under a directory passed by the caller.
"""

__all__ = ["catalog", "session"]
