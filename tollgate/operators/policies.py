"""Validate the policy table and keep the usable policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING_KEY = "missing_key"
BURST_NOT_POSITIVE = "burst_not_positive"
PERIOD_NOT_POSITIVE = "period_not_positive"
CONFLICTING_KEY = "conflicting_key"


def validate_policies(policies: DataFrame) -> DataFrame:
    """Each distinct policy row, marked valid or rejected with the first reason.

    A key with two well-formed rows that differ in burst or period has no
    usable policy: both rows are rejected as conflicting instead of one being
    picked at random.  ``note`` is carried and plays no part.  The policy
    table holds one row per request key, so the window below is tiny.
    """
    rows = policies.select("request_key", "burst", "period_ms", "note").distinct()
    well_formed = (F.col("request_key").isNotNull()
                   & F.coalesce(F.col("burst") >= 1, F.lit(False))
                   & F.coalesce(F.col("period_ms") >= 1, F.lit(False)))
    shape = F.when(well_formed, F.concat_ws(":", F.col("burst").cast("string"),
                                            F.col("period_ms").cast("string")))
    per_key = Window.partitionBy("request_key")
    shapes = F.size(F.collect_set(shape).over(per_key))
    reason = (F.when(F.col("request_key").isNull(), F.lit(MISSING_KEY))
               .when(~F.coalesce(F.col("burst") >= 1, F.lit(False)), F.lit(BURST_NOT_POSITIVE))
               .when(~F.coalesce(F.col("period_ms") >= 1, F.lit(False)), F.lit(PERIOD_NOT_POSITIVE))
               .when(shapes > 1, F.lit(CONFLICTING_KEY)))
    return (rows.withColumn("reason", reason)
                .select("request_key", "burst", "period_ms", "note",
                        F.col("reason").isNull().alias("valid"), "reason"))


def valid_policies(policies: DataFrame) -> DataFrame:
    """One row (request_key, burst, period_ms) per key with a usable policy."""
    checked = validate_policies(policies)
    return (checked.where("valid")
                   .select("request_key", "burst", "period_ms")
                   .distinct())


def policy_table(spark, policies: list[tuple[str, int, int]]) -> DataFrame:
    """A policy table from ``(request_key, burst, period_ms)`` tuples."""
    return spark.createDataFrame(
        [(k, int(b), int(p)) for k, b, p in policies],
        "request_key string, burst int, period_ms bigint")
