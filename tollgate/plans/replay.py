"""Whole batch jobs over the stored request topic.

``run_topic_replay`` is the handler as one batch job.  Records are read
with the fixed schema and decoded in one narrow pass into a staged table,
partitioned by decode status; that write cuts the lineage, so a lost
executor never re-reads the raw topic.  Decisions come from the decodable
partition, quarantine from the rest, and replies, audit rows and the
registry from the written decisions.  Every output is replaced on a re-run.

``run_resume_replay`` splits the same work into two runs at a time cut and
carries limiter state from the first to the second through a saved table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.operators import outputs, reports
from tollgate.operators.decide import PRIOR, TOPIC_ORDER, decide
from tollgate.operators.decode import decode_requests, with_decoded_fields
from tollgate.operators.policies import validate_policies
from tollgate.operators.state import export_state
from tollgate.operators.throttle import DEFAULT_CHUNK_MS
from tollgate.plans.topic import DECISION_COLUMNS, LATE_COLUMNS, policies_of, topic_decisions, topic_replies
from tollgate.schemas import DEFAULT_GRACE_MS
from tollgate.session import new_run_dir
from tollgate.sources.tables import read_policies, read_records, table_path

OK = "ok"


def run_topic_replay(spark: SparkSession, records_path: str, policies_path: str, out_dir: str,
                     fmt: str = "parquet", options: dict[str, str] | None = None,
                     grace_ms: int = DEFAULT_GRACE_MS, chunk_ms: int = DEFAULT_CHUNK_MS,
                     reply_format: str = "parquet", reply_options: dict[str, str] | None = None) -> DataFrame:
    """Decide every record of the topic and write all outputs under ``out_dir``.

    Writes ``staged``, ``policy_check``, ``decisions``, ``replies``,
    ``audit``, ``registry`` and ``quarantine`` and returns the decisions.
    Invalid policy rows are reported in ``policy_check`` and ignored.
    """
    raw = read_records(spark, records_path, fmt, options)
    staged = with_decoded_fields(raw).withColumn("status", F.coalesce(F.col("reason"), F.lit(OK)))
    (staged.drop("headers", "reason").write.mode("overwrite").partitionBy("status")
     .parquet(f"{out_dir}/staged"))
    staged = spark.read.parquet(f"{out_dir}/staged")

    checked = validate_policies(read_policies(spark, policies_path))
    checked.write.mode("overwrite").parquet(f"{out_dir}/policy_check")
    policies = (spark.read.parquet(f"{out_dir}/policy_check").where("valid")
                .select("request_key", "burst", "period_ms").distinct())

    requests = staged.where(F.col("status") == OK).select(*schemas.TOPIC_REQUEST_COLUMNS, "key")
    decided = decide(requests, policies, order=TOPIC_ORDER, grace_ms=grace_ms, chunk_ms=chunk_ms,
                     dedupe_on=schemas.RECORD_POSITION)
    decided.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    decisions = spark.read.parquet(f"{out_dir}/decisions")

    outputs.write_replies(outputs.replies(decisions), reply_format, reply_options, f"{out_dir}/replies")
    outputs.audit_log(decisions).write.mode("overwrite").parquet(f"{out_dir}/audit")
    outputs.client_registry(decisions).write.mode("overwrite").parquet(f"{out_dir}/registry")
    (staged.where(F.col("status") != OK).dropDuplicates(schemas.RECORD_POSITION)
     .select("topic", "partition", "offset", "key", "value", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return decisions.select(*DECISION_COLUMNS)


def published_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a reply record per grant of the stored topic and read the records back."""
    path = new_run_dir(spark, "replies")
    outputs.write_replies(topic_replies(spark, tables_dir), path=path)
    return spark.read.parquet(path)


def topic_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay job over the stored tables, writing into a fresh work folder."""
    return run_topic_replay(spark, table_path(tables_dir, "quota_messages"),
                            table_path(tables_dir, "quota_policies"),
                            new_run_dir(spark, "topic-replay"))


def run_resume_replay(spark: SparkSession, tables_dir: str, out_dir: str,
                      cut_ms: int | None = None) -> DataFrame:
    """Decide the topic in two runs split at ``cut_ms``, carrying limiter state.

    Run 1 decides requests received before the cut and saves each limiter's
    last ``burst`` grants; run 2 starts from that saved state, decides the
    rest and appends its decisions.  The union equals a single run.  Without
    ``cut_ms`` the cut is the middle of the requests' time range.  The topic
    is decoded once, into ``requests``, which both runs read.
    """
    (decode_requests(read_records(spark, table_path(tables_dir, "quota_messages")))
     .write.mode("overwrite").parquet(f"{out_dir}/requests"))
    requests = spark.read.parquet(f"{out_dir}/requests")
    policies = policies_of(spark, tables_dir)
    if cut_ms is None:
        low, high = requests.agg(F.min("received_ms"), F.max("received_ms")).first()
        cut_ms = (low + high) // 2 if low is not None else 0

    first = decide(requests.where(F.col("received_ms") < cut_ms), policies, order=TOPIC_ORDER,
                   dedupe_on=schemas.RECORD_POSITION, keep_sequence=True)
    first.write.mode("overwrite").parquet(f"{out_dir}/run1")
    first = spark.read.parquet(f"{out_dir}/run1")
    export_state(first).write.mode("overwrite").parquet(f"{out_dir}/state")
    (first.where(F.col("outcome") != PRIOR).select(*DECISION_COLUMNS)
     .write.mode("overwrite").parquet(f"{out_dir}/decisions"))

    state = spark.read.parquet(f"{out_dir}/state")
    second = decide(requests.where(F.col("received_ms") >= cut_ms), policies, order=TOPIC_ORDER,
                    dedupe_on=schemas.RECORD_POSITION, prior=state)
    second.select(*DECISION_COLUMNS).write.mode("append").parquet(f"{out_dir}/decisions")
    return spark.read.parquet(f"{out_dir}/decisions")


def resume_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_resume_replay(spark, tables_dir, new_run_dir(spark, "resume-replay"))


def run_daily_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Decide the topic once, save the decisions, and write the standing reports from them.

    Writes ``decisions``, ``client_wait_summary``, ``late_grants``,
    ``grant_rate_per_minute``, ``backlog_per_minute`` and ``daily`` under
    ``out_dir`` and returns the last.  A re-run replaces them all.
    """
    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    decisions = saved("decisions", topic_decisions(spark, tables_dir))
    saved("client_wait_summary", reports.client_wait_summary(decisions))
    saved("late_grants", reports.late_grants(decisions).select(*LATE_COLUMNS))
    minutes = saved("grant_rate_per_minute", reports.grant_rate_per_minute(decisions))
    backlog = saved("backlog_per_minute", reports.backlog_per_minute(decisions))
    return saved("daily", reports.daily_quota(decisions, minutes, backlog))


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting job, writing into a fresh work folder."""
    return run_daily_report(spark, tables_dir, new_run_dir(spark, "daily-report"))
