"""Session settings the jobs are designed for.

* Broadcasts come from two places only: explicit ``broadcast`` hints on
  sides whose row count was checked (``functions.joins``), and adaptive
  execution's runtime conversion, which measures the actual shuffle output
  first. Planning-time broadcasts from file-size estimates are turned off:
  a compressed Parquet size says little about the in-memory size.
* Adaptive execution coalesces small shuffle partitions and splits skewed
  join partitions (a document or asset requested far more than others).
* Timestamps are handled in UTC.
"""

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder
