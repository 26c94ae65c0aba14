"""Add topic partitions that were captured late to decisions that are already saved.

The saved table has a folder per day of receipt.  Late requests change the grant times of their
client's later requests, up to where old and new times meet again.  Only those are decided again,
and only days with a new or changed row are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.operators.chunked_limiter import HOUR_MS, with_late_requests
from tollgate.operators.decide import GRANTED, TOPIC_ORDER, decide, request_outcomes
from tollgate.operators.decode import decode_requests
from tollgate.operators.reports import utc_day
from tollgate.plans.topic import policies_of
from tollgate.schemas import DEFAULT_GRACE_MS
from tollgate.session import new_run_dir, remove_run_dir, written
from tollgate.sources.tables import read_records, table_path

POSITION = schemas.RECORD_POSITION
SAVED = [*schemas.TOPIC_REQUEST_COLUMNS, "burst", "period_ms", *schemas.DECISION_COLUMNS]


def save_decisions(decisions: DataFrame, path: str) -> None:
    """Write decisions by day of receipt; days already at ``path`` are replaced, others stay."""
    (decisions.select(*SAVED, utc_day(F.col("received_ms")).alias("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def add_late_requests(spark: SparkSession, requests: DataFrame, policies: DataFrame, path: str, changes_path: str,
                      grace_ms: int = DEFAULT_GRACE_MS, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Decide late requests, correct the saved grants that they delay, and save both at ``path``.

    Requests that are saved already are left out, so a second run changes nothing.  Returns the
    rows that are new or corrected, which are written to ``changes_path`` first.
    """
    saved, work = spark.read.parquet(path), new_run_dir(spark, "late-requests")
    # Several steps below read the late requests and the new times, so both are worked out once.
    late = written(request_outcomes(requests.join(saved.select(*POSITION), POSITION, "left_anti"), policies, grace_ms,
                                    dedupe_on=POSITION), f"{work}/late")
    again = with_late_requests(saved.where(F.col("outcome") == GRANTED), late.where(F.col("outcome") == GRANTED), chunk_ms)
    times = written(again.where(~F.col("granted_ms").eqNullSafe(F.col("_granted"))).select(
        *POSITION, F.col("granted_ms").alias("previous_granted_ms"), F.col("_granted").alias("granted_ms")), f"{work}/times")
    new = late.join(times, POSITION, "left").withColumn("change", F.lit("new"))
    corrected = saved.drop("day", "granted_ms", "wait_ms").join(
        times.where(F.col("previous_granted_ms").isNotNull()), POSITION).withColumn("change", F.lit("corrected"))
    (new.unionByName(corrected).withColumn("wait_ms", F.col("granted_ms") - F.col("received_ms"))
     .write.mode("overwrite").parquet(changes_path))
    remove_run_dir(spark, work)
    changes = spark.read.parquet(changes_path)
    days = changes.select(utc_day(F.col("received_ms")).alias("day")).distinct()
    kept = saved.join(days, "day", "left_semi").join(changes.select(*POSITION), POSITION, "left_anti")
    save_decisions(kept.select(*SAVED).unionByName(changes.select(*SAVED)), path)
    return changes.select(*POSITION, "change", "request_key", "client_id", "received_ms", "outcome",
                          "previous_granted_ms", "granted_ms", "wait_ms")


def run_backfill(spark: SparkSession, tables_dir: str, out_dir: str, late: Column | None = None) -> DataFrame:
    """Save the decisions of the partitions captured in time, then add the ``late`` ones.

    ``late`` tells by ``partition`` which ones those are; without it, the odd ones.  The table is at
    ``<out_dir>/decisions``.  The result has one row per request that the second run added or changed.
    """
    late = F.col("partition") % 2 == 1 if late is None else late
    requests = decode_requests(read_records(spark, table_path(tables_dir, "quota_messages")))
    policies = policies_of(spark, tables_dir)
    save_decisions(decide(requests.where(~late), policies, order=TOPIC_ORDER, dedupe_on=POSITION),
                   f"{out_dir}/decisions")
    return add_late_requests(spark, requests.where(late), policies, f"{out_dir}/decisions", f"{out_dir}/changes")


def backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, writing into a fresh work folder."""
    return run_backfill(spark, tables_dir, new_run_dir(spark, "backfill"))
