"""Counts per minute from the running service: grants, and requests that wait for quota.

Queries of their own read the limiter's events and write each minute once, when no request received
up to then can still come.  From one micro-batch to the next they keep only the requests that later
minutes still count, and each micro-batch counts with the reports of the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.functions.columns import floor_to
from tollgate.operators import reports
from tollgate.operators.decide import GRANTED
from tollgate.schemas import RECORD_POSITION
from tollgate.streaming.limiter import EVENTS

MINUTE_MS = 60_000
LATENESS_MS = 3_600_000
END = "end"
# After every minute that is counted: 1 January 9999.
END_MS = 253_370_764_800_000

_COUNTED = [*RECORD_POSITION, "request_key", "client_id", "received_ms", "granted_ms"]


def _start(spark: SparkSession, out_dir: str, checkpoint_dir: str, name: str, count: Callable[[DataFrame], DataFrame],
           complete_at: Column, lateness_ms: int, available_now: bool, interval: str) -> StreamingQuery:
    """Write ``count`` of the granted requests to ``<out_dir>/<name>``, each row once it is complete.

    A row is complete when the latest receipt less the lateness reaches ``complete_at``.
    """
    events = (spark.readStream.schema(EVENTS).option("recursiveFileLookup", "true").parquet(f"{out_dir}/events")
              .where(F.col("kind").isin(GRANTED, END)).select(*_COUNTED))

    # Two folders take turns, so that a batch that runs again finds what the one before it left.
    def kept(batch_id: int) -> str:
        return f"{checkpoint_dir}/{name}-open/{batch_id % 2}"

    def complete_to(requests: DataFrame) -> int | None:
        latest = requests.agg(F.max("received_ms")).first()[0]
        return None if latest is None else latest - int(lateness_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        written_to = None
        if batch_id:
            before = batch.sparkSession.read.schema(events.schema).parquet(kept(batch_id - 1))
            written_to = complete_to(before)
            batch = before.unionByName(batch)
        # After a failure the limiter writes a batch's events again, in other files.
        batch = batch.dropDuplicates(RECORD_POSITION).persist()
        now_to = complete_to(batch)
        if now_to is not None:
            # What lies beyond the complete minutes is counted later.
            due = batch.where((F.col("received_ms") <= now_to) & F.col("request_key").isNotNull()).withColumn(
                "granted_ms", F.least("granted_ms", F.lit(now_to + 2 * MINUTE_MS)))
            rows = count(due.withColumn("outcome", F.lit(GRANTED))).where(complete_at <= now_to)
            if written_to is not None:
                rows = rows.where(complete_at > written_to)
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
            batch = batch.where(F.greatest("received_ms", floor_to(F.col("granted_ms"), MINUTE_MS) + MINUTE_MS) > now_to)
        batch.write.mode("overwrite").parquet(kept(batch_id))
        batch.unpersist()

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/{name}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_backlog(spark: SparkSession, out_dir: str, checkpoint_dir: str, lateness_ms: int = LATENESS_MS,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Write the requests that wait at each minute boundary to ``<out_dir>/backlog``.

    ``lateness_ms`` is how far behind the latest receipt a request may come; one that comes later
    misses the minutes that are written.
    """
    return _start(spark, out_dir, checkpoint_dir, "backlog", reports.backlog_per_minute, F.col("minute_ms"),
                  lateness_ms, available_now, interval)


def start_grant_rate(spark: SparkSession, out_dir: str, checkpoint_dir: str, lateness_ms: int = LATENESS_MS,
                     available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Write the grants of each minute and their clients to ``<out_dir>/grant_rate``; see :func:`start_backlog`."""
    # No receipt of a minute's grants comes after its last millisecond.
    return _start(spark, out_dir, checkpoint_dir, "grant_rate", reports.grant_rate_per_minute,
                  F.col("minute_start_ms") + MINUTE_MS - 1, lateness_ms, available_now, interval)


def end_input(spark: SparkSession, out_dir: str) -> None:
    """Mark the end of a replay, so that the next run of these queries writes every open minute."""
    row = {"kind": END, "received_ms": END_MS, "granted_ms": END_MS}
    spark.createDataFrame([tuple(row.get(f.name) for f in EVENTS)], EVENTS).write.mode("overwrite").parquet(
        f"{out_dir}/events/batch=-1")


def read_backlog(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/backlog").drop("batch")


def read_grant_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/grant_rate").drop("batch")


def missed_grants(spark: SparkSession, out_dir: str) -> DataFrame:
    """Grants of requests that came after their minute was written, per request key and minute."""
    events = spark.read.parquet(f"{out_dir}/events").where(F.col("kind") == GRANTED)
    now = events.groupBy("request_key", floor_to(F.col("granted_ms"), MINUTE_MS).alias("minute_start_ms")).agg(
        F.count("*").alias("now"))
    then = read_grant_rate(spark, out_dir).select("request_key", "minute_start_ms", "grants")
    written_to = then.agg(F.max("minute_start_ms").alias("written_to"))
    return (now.join(then, ["request_key", "minute_start_ms"], "left").join(F.broadcast(written_to))
            .select("request_key", "minute_start_ms", (F.col("now") - F.coalesce("grants", F.lit(0))).alias("grants"),
                    "written_to").where("grants > 0 and minute_start_ms <= written_to").drop("written_to"))
