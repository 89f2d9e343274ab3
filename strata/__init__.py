"""strata: layered ELT on Spark.

Records are extracted once into an immutable JSONL archive and append-only
Bronze tables stamped with run lineage, then turned into typed staging tables,
current and as-of views, slowly changing dimensions, facts, events and marts,
with data-quality checks on every layer.  Every operator is a plain function
over DataFrames; planning and execution are left to Spark.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
