"""snapreg: Spark jobs for registry data that lands as periodic snapshots.

The package turns monthly dumps of a facility registry, its services feed,
its yearly history feed and county outlines into cleaned tables, summaries,
data-quality reports, histories and map-ready tables.  Every job is a plain
function over DataFrames; the caller owns the SparkSession.

Layout:
  sources/    reading the landed tables, picking snapshots, parsing raw feeds
  functions/  column expressions (text normalisation, number parsing, geometry)
  operators/  reusable DataFrame operators (dedup, checks, profiles, components)
  plans/      the composed jobs, one function of (spark, root) per job
  streaming/  Structured Streaming versions of the monitoring jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
