"""Queries and jobs over the stored request log (``request_log``).

The log holds decoded requests from a second intake.  A request id on
several rows is one request (the rows are equal); rows without a client are
set aside.  Decisions follow the handler: unrouted, expired or granted,
with the queue of each (request_key, client_id) in order of receipt, then
request id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import reports
from tollgate.operators.decide import LOG_ORDER, PRIOR, decide, request_outcomes
from tollgate.operators.state import export_state, latest_snapshot, merge_registry, merge_state
from tollgate.plans.topic import policies_of
from tollgate.schemas import SNAPSHOT_BY_DAY
from tollgate.session import folder_exists, new_run_dir
from tollgate.sources.tables import read_request_log, read_snapshot, table_path

MISSING_CLIENT = "missing_client"
LOG_DECISION_COLUMNS = ["request_id", "request_key", "client_id", "source_cluster", "received_ms",
                        "expires_at_ms", "outcome", "granted_ms", "wait_ms"]


def log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_request_log(spark, table_path(tables_dir, "request_log"))


def _decide_log(spark: SparkSession, tables_dir: str, prior: DataFrame | None = None,
                keep_sequence: bool = False) -> DataFrame:
    requests = log_requests(spark, tables_dir).where(F.col("client_id").isNotNull())
    return decide(requests, policies_of(spark, tables_dir), order=LOG_ORDER,
                  dedupe_on=["request_id"], prior=prior, keep_sequence=keep_sequence)


def log_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request of the log decided; copies counted once, client-less rows set aside."""
    return _decide_log(spark, tables_dir).select(*LOG_DECISION_COLUMNS)


def log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request id: how many rows carry it, and whether it is set aside."""
    missing = F.max(F.col("client_id").isNull().cast("int")) == 1
    return (log_requests(spark, tables_dir).groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("copies"), missing.alias("_missing"))
            .select("request_id", "copies", (~F.col("_missing")).alias("valid"),
                    F.when(F.col("_missing"), F.lit(MISSING_CLIENT)).alias("reason")))


def set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that cannot be decided, once each, with the reason."""
    missing = log_requests(spark, tables_dir).where(F.col("client_id").isNull())
    return missing.dropDuplicates(["request_id"]).withColumn("reason", F.lit(MISSING_CLIENT))


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.decision_summary(log_decisions(spark, tables_dir))


def run_request_log_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Decide the log and write ``decisions`` and ``set_aside`` under ``out_dir``.

    Outputs are replaced on a re-run, never appended to.
    """
    set_aside(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    log_decisions(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/decisions")
    return spark.read.parquet(f"{out_dir}/decisions")


def request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-log job writing into a fresh folder under the shared work folder."""
    return run_request_log_job(spark, tables_dir, new_run_dir(spark, "request-log"))


def saved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable limiter state per policy and client."""
    return latest_snapshot(read_snapshot(spark, table_path(tables_dir, "limiter_snapshot")),
                           policies_of(spark, tables_dir))


def carryover_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the log continuing each limiter from its saved grants."""
    prior = saved_state(spark, tables_dir)
    return _decide_log(spark, tables_dir, prior=prior).select(*LOG_DECISION_COLUMNS)


def exported_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limiter state at the end of the carry-over run."""
    prior = saved_state(spark, tables_dir)
    decided = _decide_log(spark, tables_dir, prior=prior, keep_sequence=True)
    return export_state(decided, prior)


def merged_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state with the carry-over run's export upserted."""
    return merge_state(saved_state(spark, tables_dir), exported_state(spark, tables_dir))


def merged_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = read_snapshot(spark, table_path(tables_dir, "limiter_snapshot"))
    policies = policies_of(spark, tables_dir)
    requests = log_requests(spark, tables_dir).where(F.col("client_id").isNotNull())
    return merge_registry(snapshots, request_outcomes(requests, policies), policies)


def continue_limiters(spark: SparkSession, tables_dir: str, decide_from: Callable[[DataFrame], DataFrame],
                      columns: list[str], out_dir: str, state_dir: str | None = None, day: str = "1") -> DataFrame:
    """One daily run: read saved state, decide from it, write decisions and the new state.

    ``decide_from`` decides the day's requests from the prior state and keeps
    the queue positions.  Its result (prior grants included, for the export)
    is written once and read back, so the export and the decisions come from
    one computation.  The state goes to ``state_dir`` under ``day``, and the
    run starts from the days before it there, besides the snapshot table.  So
    the next day goes on where this one ended, and a day that runs again
    starts where it did before and replaces its own state.
    """
    state_dir = state_dir or f"{out_dir}/limiter_state"
    snapshots = read_snapshot(spark, table_path(tables_dir, "limiter_snapshot"))
    if folder_exists(spark, state_dir):
        kept = spark.read.schema(SNAPSHOT_BY_DAY).parquet(state_dir)
        snapshots = snapshots.unionByName(kept.where(F.col("day") < day).drop("day"))
    prior = latest_snapshot(snapshots, policies_of(spark, tables_dir))
    prior.write.mode("overwrite").parquet(f"{out_dir}/prior_state")
    prior = spark.read.parquet(f"{out_dir}/prior_state")
    decide_from(prior).write.mode("overwrite").parquet(f"{out_dir}/run")
    decided = spark.read.parquet(f"{out_dir}/run")
    (decided.where(F.col("outcome") != PRIOR).select(*columns)
     .write.mode("overwrite").parquet(f"{out_dir}/decisions"))
    exported = export_state(decided, prior)
    merge_state(prior, exported).write.mode("overwrite").parquet(f"{state_dir}/day={day}")
    return spark.read.parquet(f"{out_dir}/decisions")


def run_daily_carryover(spark: SparkSession, tables_dir: str, out_dir: str,
                        state_dir: str | None = None, day: str = "1") -> DataFrame:
    """Decide a day's request log, continuing each limiter; see :func:`continue_limiters`."""
    return continue_limiters(
        spark, tables_dir, lambda prior: _decide_log(spark, tables_dir, prior=prior, keep_sequence=True),
        LOG_DECISION_COLUMNS, out_dir, state_dir, day)


def daily_carryover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_daily_carryover(spark, tables_dir, new_run_dir(spark, "daily-carryover"))
