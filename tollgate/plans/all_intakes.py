"""The daily run over both intakes, so that a client has one quota whichever way its requests come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.operators.decide import decide
from tollgate.operators.decode import decode_requests, quarantine
from tollgate.plans.request_log import MISSING_CLIENT, continue_limiters, log_requests
from tollgate.plans.topic import policies_of
from tollgate.session import new_run_dir
from tollgate.sources.tables import read_records, table_path

COLUMNS = ["intake", *schemas.TOPIC_REQUEST_COLUMNS, *schemas.DECISION_COLUMNS]
# What tells requests apart: the id in the log, the record position in the topic.
IDENTITY = ["intake", "_log_id", *schemas.RECORD_POSITION]
ORDER = ["received_ms", "intake", "_log_id", "partition", "offset", "topic"]


def all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the topic and of the log in one table; those without a client are left out."""
    topic = decode_requests(read_records(spark, table_path(tables_dir, "quota_messages"))).withColumn(
        "intake", F.lit("topic"))
    log = log_requests(spark, tables_dir).where(F.col("client_id").isNotNull()).select(
        "*", F.lit("log").alias("intake"), F.col("request_id").alias("_log_id"))
    return log.unionByName(topic, allowMissingColumns=True)


def run_all_intakes(spark: SparkSession, tables_dir: str, out_dir: str, state_dir: str | None = None,
                    day: str = "1") -> DataFrame:
    """Decide a day's requests of both intakes, continuing each limiter from the day before.

    Writes ``decisions``, the limiter state, and what is set aside:
    ``quarantine`` for records and ``set_aside`` for log requests.
    """
    records = read_records(spark, table_path(tables_dir, "quota_messages"))
    (quarantine(records).dropDuplicates(schemas.RECORD_POSITION)
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    (log_requests(spark, tables_dir).where(F.col("client_id").isNull()).dropDuplicates(["request_id"])
     .withColumn("reason", F.lit(MISSING_CLIENT)).write.mode("overwrite").parquet(f"{out_dir}/set_aside"))
    requests, policies = all_requests(spark, tables_dir), policies_of(spark, tables_dir)
    return continue_limiters(
        spark, tables_dir, lambda prior: decide(requests, policies, ORDER, dedupe_on=IDENTITY, prior=prior,
                                                keep_sequence=True), COLUMNS, out_dir, state_dir, day)


def all_intakes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run, writing into a fresh work folder."""
    return run_all_intakes(spark, tables_dir, new_run_dir(spark, "all-intakes"))
