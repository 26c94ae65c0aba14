"""Queries that write a table for others to use, and return what they read back from it.

Each job writes under ``out_dir`` and replaces what an earlier run left there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import outputs
from tollgate.plans import request_log, topic
from tollgate.session import new_run_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_topic_replies(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Publish a reply record per grant to ``<out_dir>/replies`` or a topic; list them in ``<out_dir>/replied``."""
    replied = write_table(topic.topic_replies(spark, tables_dir), f"{out_dir}/replied")
    outputs.write_replies(replied, fmt, options, f"{out_dir}/replies")
    return replied


def write_topic_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the handler's log lines to ``<out_dir>/audit``."""
    return write_table(topic.topic_audit(spark, tables_dir), f"{out_dir}/audit")


def write_topic_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the records that cannot be decoded to ``<out_dir>/quarantine``."""
    return write_table(topic.topic_quarantine(spark, tables_dir), f"{out_dir}/quarantine")


def write_log_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Check the request log; its rows that no decision uses go to ``<out_dir>/quarantine``."""
    request_log.set_aside(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_table(request_log.log_validation(spark, tables_dir), f"{out_dir}/validation")


def write_merged_state(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the limiter state after the daily run as a snapshot table, for the next run to start from."""
    return write_table(request_log.merged_state(spark, tables_dir), f"{out_dir}/limiter_snapshot.parquet")


def write_merged_registry(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the client registry with this run's clients to ``<out_dir>/registry``."""
    return write_table(request_log.merged_registry(spark, tables_dir), f"{out_dir}/registry")


def _in_fresh_folder(job: Callable, spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir, new_run_dir(spark, job.__name__.replace("_", "-")))


def topic_reply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_topic_replies, spark, tables_dir)


def topic_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_topic_audit, spark, tables_dir)


def topic_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_topic_quarantine, spark, tables_dir)


def log_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_log_validation, spark, tables_dir)


def merged_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_merged_state, spark, tables_dir)


def merged_registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _in_fresh_folder(write_merged_registry, spark, tables_dir)
