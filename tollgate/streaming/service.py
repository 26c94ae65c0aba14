"""The request handler as Structured Streaming queries.

Three queries, chained through exactly-once file sinks:

* **intake** reads topic records, drops repeated positions (the ranges of
  offsets read are saved beside the checkpoint) and decodes each record; the
  sink is partitioned by decode status, so undecodable records land in
  their own quarantine partitions beside the requests.
* **fresh** drops requests that expired before receipt (the deadline is
  per row, so no watermark is involved).
* **limiter** routes requests to the static, validated policy table and
  keeps one limiter per (request_key, client_id) with
  ``applyInPandasWithState``.  Its ``foreachBatch`` writes the grants,
  the replies now due and the audit rows.  Every write is keyed by the
  micro-batch id, so a batch replayed after a failure overwrites its own
  output instead of adding to it.

The registry and the totals are aggregates of the saved events.  Counts per
minute come from queries of their own, see ``minutes``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate import schemas
from tollgate.operators import outputs, reports
from tollgate.operators.decide import EXPIRED, GRANTED, outcome_of
from tollgate.operators.decode import with_decoded_fields
from tollgate.operators.expiry import drop_expired
from tollgate.operators.route import attach_policy
from tollgate.session import folder_exists, move_folder
from tollgate.streaming import ledger
from tollgate.streaming.limiter import EVENTS, STATE, limiter_function, pair_group

OK = "ok"

INTAKE_COLUMNS = [f.name for f in schemas.RECORD.fields] + [
    "request_id", "request_key", "client_id", "source_cluster", "received_ms", "expires_at_ms",
    "status"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_intake(records: DataFrame, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Deduplicate and decode a stream of topic records into ``<out_dir>/intake``.

    Each micro-batch writes a client's requests to one file.  So they stay together, and in
    order with those of other micro-batches, however few files the limiter reads at a time.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, target = batch.sparkSession, f"{out_dir}/intake/batch={batch_id}"
        before = (spark.read.schema(ledger.RANGES).parquet(_ranges(checkpoint_dir, batch_id - 1)) if batch_id
                  else spark.createDataFrame([], ledger.RANGES))
        now = ledger.with_read(before, batch).withColumn("batch", F.lit(batch_id).cast("long"))
        now.write.mode("overwrite").parquet(_ranges(checkpoint_dir, batch_id))
        # The records appear all at once, so a micro-batch that runs again finds all of them or none.
        if not folder_exists(spark, target):
            decoded = (with_decoded_fields(ledger.not_read(batch, before))
                       .withColumn("status", F.coalesce(F.col("reason"), F.lit(OK))).select(*INTAKE_COLUMNS))
            own_file = F.when(F.col("status") == OK, F.col("client_id")).otherwise(F.col("offset").cast("string"))
            part = f"{out_dir}/intake-part"
            decoded.repartition(own_file).write.mode("overwrite").partitionBy("status").parquet(part)
            move_folder(spark, part, target)

    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/intake")
    return _trigger(writer, available_now, interval).start()


def _ranges(checkpoint_dir: str, batch_id: int) -> str:
    """Offset ranges read up to a micro-batch.  Two folders take turns, so that one that runs again finds those before it."""
    return f"{checkpoint_dir}/intake-ranges/{batch_id % 2}"


def _stream_intake(spark: SparkSession, out_dir: str, max_files: int = 1000) -> DataFrame:
    schema = with_decoded_fields(spark.createDataFrame([], schemas.RECORD)) \
        .withColumns({"status": F.lit(OK), "batch": F.lit(0)}).select(*INTAKE_COLUMNS, "batch").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{out_dir}/intake")
            .drop("batch"))


def start_fresh(spark: SparkSession, out_dir: str, checkpoint_dir: str, grace_ms: int = 5000,
                available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Requests of the intake that had not expired on receipt, into ``<out_dir>/fresh``."""
    requests = _stream_intake(spark, out_dir).where(F.col("status") == OK)
    fresh = drop_expired(requests.select(*schemas.TOPIC_REQUEST_COLUMNS), grace_ms)
    writer = (fresh.writeStream.format("parquet")
              .option("checkpointLocation", f"{checkpoint_dir}/fresh")
              .option("path", f"{out_dir}/fresh").outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def start_limiter(spark: SparkSession, out_dir: str, policies: DataFrame, checkpoint_dir: str,
                  grace_ms: int = 5000, lateness_ms: int = 3_600_000, interval: str = "1 second",
                  max_files: int = 1000, reply_format: str = "parquet",
                  reply_options: dict[str, str] | None = None) -> StreamingQuery:
    """Throttle the intake's requests with checkpointed per-client limiters.

    ``policies`` is the static table of valid policies.  ``lateness_ms`` is
    how far behind the latest arrival a request is expected at most; later
    ones are handled all the same, but idle limiters are kept only that long.  ``max_files`` bounds the intake files of one
    micro-batch after a backlog; the rest waits for the next.  Replies go to
    ``<out_dir>/replies`` or, for another ``reply_format`` such as ``kafka``,
    where ``reply_options`` say.

    The query runs on a processing-time trigger: held replies are released
    by state timeouts, which need a trigger that keeps firing.  To replay a
    stored topic, start it and call :func:`drain`.
    """
    requests = _stream_intake(spark, out_dir, max_files).where(F.col("status") == OK)
    routed = attach_policy(requests.drop("status"), policies).withColumn(
        "outcome", outcome_of(F.col("burst"), F.col("expires_at_ms"), F.col("received_ms"), grace_ms))
    routed = routed.where(F.col("outcome").isin(GRANTED, EXPIRED)).select(
        "topic", "partition", "offset", "key", F.col("request_id").cast("string").alias("request_id"),
        "request_key", "client_id",
        "source_cluster", "received_ms", F.col("expires_at_ms").cast("string").alias("expires_at_ms"),
        "burst", "period_ms", "outcome", F.timestamp_millis("received_ms").alias("_arrival"),
        pair_group().alias("_group"))
    # With processing-time timeouts Spark drops no row behind the watermark.
    events = (routed.withWatermark("_arrival", f"{int(lateness_ms)} milliseconds")
              .groupBy("_group").applyInPandasWithState(
        limiter_function(), EVENTS, STATE, "append", "ProcessingTimeTimeout"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A processing-time timeout makes Spark run a batch on every trigger;
        # most of them release nothing and write nothing.
        batch = (batch.withColumn("request_id", F.col("request_id").cast("long"))
                 .withColumn("expires_at_ms", F.col("expires_at_ms").cast("long")).persist())
        if not batch.isEmpty():
            batch.write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_id}")
            released = batch.where(F.col("kind") == "released")
            outputs.write_replies(released, reply_format, reply_options, f"{out_dir}/replies/batch={batch_id}")
            decided = (batch.where(F.col("kind").isin(GRANTED, EXPIRED))
                       .withColumnRenamed("kind", "outcome"))
            if not decided.isEmpty():
                outputs.audit_log(decided).write.mode("overwrite").parquet(f"{out_dir}/audit/batch={batch_id}")
        batch.unpersist()

    writer = (events.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{checkpoint_dir}/limiter").outputMode("append"))
    return writer.trigger(processingTime=interval).start()


def drain(query: StreamingQuery, poll_seconds: float = 0.5) -> None:
    """Process all input available now, then stop the query.

    ``processAllAvailable`` never returns for the limiter, since its
    processing-time timeouts make every trigger run a batch.  So this waits
    for a batch, later than the first one seen, that read nothing while the
    query reports no data available: every earlier input is then committed.
    A micro-batch cut short by the stop is re-run from the checkpoint on the
    next start; every sink write is keyed by batch id, so it is replaced,
    not repeated.
    """
    first = None
    while query.isActive:
        progress = query.lastProgress
        if progress is not None:
            if first is None:
                first = progress.batchId
            idle = not query.status["isDataAvailable"]
            if progress.batchId > first and progress.numInputRows == 0 and idle:
                break
        time.sleep(poll_seconds)
    # A query that failed is no longer active.
    error = query.exception()
    if error is not None:
        raise error
    query.stop()


# Readers of the service's outputs.

def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/events").drop("batch")


def stream_grants(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_events(spark, out_dir).where(F.col("kind") == GRANTED)
            .select("topic", "partition", "offset", "request_key", "client_id", "received_ms",
                    "granted_ms", "wait_ms"))


def stream_releases(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_events(spark, out_dir).where(F.col("kind") == "released")
            .select(F.col("partition").alias("request_partition"),
                    F.col("offset").alias("request_offset"), "key",
                    F.lit(None).cast("binary").alias("value"), "request_id", "client_id",
                    "source_cluster", "granted_ms", "released_ms"))


def stream_replies(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/replies").drop("batch")


def _decided(spark: SparkSession, out_dir: str) -> DataFrame:
    events = read_events(spark, out_dir).where(F.col("kind").isin(GRANTED, EXPIRED))
    return events.withColumnRenamed("kind", "outcome")


def stream_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clients holding quota so far, each dated by its first grant."""
    return outputs.client_registry(_decided(spark, out_dir))


def stream_summary(spark: SparkSession, out_dir: str, grace_ms: int = 5000) -> DataFrame:
    """Totals per request key so far."""
    return reports.decision_summary(_decided(spark, out_dir), grace_ms)


def stream_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/audit").drop("batch")


def stream_ledger(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The unbroken offset ranges that the intake has read so far."""
    saved = (spark.read.schema(f"{ledger.RANGES}, batch bigint").option("recursiveFileLookup", "true")
             .parquet(f"{checkpoint_dir}/intake-ranges"))
    latest = saved.agg(F.max("batch")).first()[0]
    return ledger.whole_ranges(saved.where(F.col("batch") == F.lit(latest)).drop("batch"), ledger.SORTED_BLOCK)


def stream_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/intake").drop("batch")
