"""Health of the stored request topic: repeats, offset gaps and late records.

Kafka partitions are the sequences here, and one partition may hold a
large share of the records, so order-dependent scans use the chunked
helpers of ``sequence`` with chunks of consecutive offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.columns import floor_div
from tollgate.operators.sequence import previous_value, running_max
from tollgate.plans.topic import _raw_records

# Width, in offsets, of the chunks a partition's records are scanned in.
OFFSET_CHUNK = 100_000

PARTITION_KEY = ["topic", "partition"]


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record position with its copy count and timestamp."""
    return (_raw_records(spark, tables_dir)
            .groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp")))


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: stored rows, distinct records, repeats, offset and time range."""
    return (_positions(spark, tables_dir).groupBy(*PARTITION_KEY).agg(
        F.sum("copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp")))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of offsets missing between present offsets of a partition."""
    chunk = floor_div(F.col("offset"), OFFSET_CHUNK)
    with_prev = previous_value(_positions(spark, tables_dir).select(*PARTITION_KEY, "offset"),
                               PARTITION_KEY, ["offset"], "offset", chunk, "_prev")
    return (with_prev.where(F.col("offset") - F.col("_prev") > 1)
            .select(*PARTITION_KEY, (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("missing")))


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, records created earlier than a record at a lower offset."""
    chunk = floor_div(F.col("offset"), OFFSET_CHUNK)
    positions = (_positions(spark, tables_dir)
                 .select(*PARTITION_KEY, "offset", F.unix_micros("timestamp").alias("_us")))
    with_max = running_max(positions, PARTITION_KEY, ["offset"], "_us", chunk, "_max_before",
                           inclusive=False)
    late = F.coalesce(F.col("_us") < F.col("_max_before"), F.lit(False))
    lateness = F.when(late, floor_div(F.col("_max_before") - F.col("_us"), 1000))
    return with_max.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, F.lit(1))).alias("late_records"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_ms"))
