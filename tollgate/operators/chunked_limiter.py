"""The limiter request by request, for rules and corrections that have no closed form.

A client's requests are cut into time chunks that run in tasks of their own.  What a chunk needs
from those before it is a list of recent grants, at most ``burst`` of them and only those that can
still delay a request.  Each chunk is first run on the list that is known or, without one, on an
empty list.  Where a chunk's last grants differ from what the next one was run on, the next one is
run again, until nothing changes.  A quiet moment longer than the period clears a client's list, so
most chunks run once or twice.  For clients that are never quiet, each round runs twice as many
chunks in a row as the one before, so the rounds grow with the logarithm of the chunks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.columns import floor_div
from tollgate.operators.decide import LIMITER_KEY, TOPIC_ORDER
from tollgate.schemas import DEFAULT_GRACE_MS
from tollgate.session import new_run_dir, remove_run_dir, work_root, written

HOUR_MS = 3_600_000
CHUNK = [*LIMITER_KEY, "_chunk"]
GRANTS = "array<bigint>"
TOO_LATE = "too_late"


def chunk_of(received: Column, chunk_ms: int) -> Column:
    return floor_div(received, chunk_ms)


def _in_queue_order(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """The requests of some chunks.  Those of one ``_group`` follow each other, led by the first one's ``start``."""
    carried = chunks.where("_leads").select(
        *CHUNK, "_group", "burst", "period_ms", F.explode("start").alias("received_ms"), F.lit(True).alias("_carried"))
    rows = requests.join(chunks.select(*CHUNK, "_group"), CHUNK).withColumn("_carried", F.lit(False))
    return (rows.unionByName(carried, allowMissingColumns=True).repartition(*LIMITER_KEY, "_group")
            .sortWithinPartitions(*LIMITER_KEY, "_group", "_chunk", F.desc("_carried"), *TOPIC_ORDER))


class _Queue:
    """Grants requests one after another, as rows come in, and forgets the grants between groups."""

    def __init__(self) -> None:
        self.chunk: tuple | None = None
        self.group: tuple | None = None
        self.grants: deque[int] = deque()

    def step(self, chunk: tuple, group: int, burst: int, period: int, received: int, latest: int | None,
             carried: bool) -> int | None:
        """The grant time, or None if that would be after ``latest``; such a request uses no quota."""
        if chunk != self.chunk:
            self.chunk = chunk
            if self.group != (*chunk[:2], group):
                self.group, self.grants = (*chunk[:2], group), deque(maxlen=burst)
        granted = received
        if not carried and len(self.grants) == burst:
            granted = max(received, self.grants[0] + period)
        if latest is not None and granted > latest:
            return None
        self.grants.append(granted)
        return granted


QUEUE_COLUMNS = [*CHUNK, "_group", "burst", "period_ms", "received_ms", "_latest_ms", "_carried"]


def _steps(batch: pa.RecordBatch) -> Iterator[tuple]:
    for key, client, chunk, *rest in zip(*(batch[c].to_pylist() for c in QUEUE_COLUMNS)):
        yield (key, client, chunk), *rest


def _last_grants(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Run the given chunks and return only the grants that each one ends with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, ended = _Queue(), []

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*ended), (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())))],
                [*CHUNK, "_end"])
            ended.clear()
            return rows

        for batch in batches:
            for step in _steps(batch):
                if queue.chunk not in (None, step[0]):
                    ended.append((*queue.chunk, list(queue.grants)))
                queue.step(*step)
            if ended:
                yield out()
        if queue.chunk:
            ended.append((*queue.chunk, list(queue.grants)))
            yield out()

    rows = _in_queue_order(requests, chunks).select(*QUEUE_COLUMNS)
    return rows.mapInArrow(run, f"request_key string, client_id string, _chunk long, _end {GRANTS}")


def grant_chunks(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """The requests of the given chunks with ``_granted``, null for those that are not granted."""
    rows = _in_queue_order(requests, chunks.withColumns({"_group": F.col("_chunk"), "_leads": F.lit(True)}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = _Queue()
        for batch in batches:
            granted = pa.array([queue.step(*step) for step in _steps(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, granted], [*batch.schema.names, "_granted"])

    schema = rows.withColumn("_granted", F.lit(None).cast("long")).schema
    return rows.mapInArrow(run, schema).where("not _carried").drop("_carried", "_group")


def _start(grants: Column) -> Column:
    """What of the latest earlier grants can still delay a chunk's first request."""
    return F.filter(F.coalesce(grants, F.array().cast(GRANTS)), lambda g: g > F.col("first_ms") - F.col("period_ms"))


def _before(column: str) -> Column:
    """The latest value from the client's earlier chunks.  There is one row per chunk, however many requests."""
    return F.last(column, ignorenulls=True).over(
        Window.partitionBy(*LIMITER_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))


def settle_chunks(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Run chunks until each one starts with the grants that the one before it ends with.

    ``requests`` have the limiter key, ``_chunk``, the queue order's columns, ``burst``,
    ``period_ms`` and ``_latest_ms``.  ``chunks`` has a row per chunk with ``burst``,
    ``period_ms``, ``first_ms``, ``start``, ``end`` and ``redo``.  The result has the final
    ``start`` and tells with ``touched`` which chunks were run.
    """
    spark = requests.sparkSession

    def saved(rows: DataFrame) -> tuple[DataFrame, str]:
        path = new_run_dir(spark, "limiter-chunks")
        rows.write.parquet(path)
        return spark.read.parquet(path), path

    (chunks, path), in_a_row = saved(chunks.withColumn("touched", F.col("redo"))), 1
    while not chunks.where("redo").isEmpty():
        # Everything from a group's first chunk to redo up to the group's end is run in one go.
        group = Window.partitionBy(*LIMITER_KEY, "_group")
        grouped = chunks.withColumn("_group", floor_div(F.col("_chunk"), in_a_row)).withColumn(
            "_from", F.min(F.when(F.col("redo"), F.col("_chunk"))).over(group))
        redo = grouped.where("_chunk >= _from").withColumn("_leads", F.col("_chunk") == F.col("_from"))
        ran = grouped.join(_last_grants(requests, redo), CHUNK, "left").withColumn("end", F.coalesce("_end", "end"))
        follows = F.coalesce(F.col("_chunk") > F.col("_from"), F.lit(False))
        found = ran.withColumn("_new", _start(_before("end"))).select(
            *CHUNK, "burst", "period_ms", "first_ms", F.col("_new").alias("start"), "end",
            ((F.col("_new") != F.col("start")) & ~follows).alias("redo"),
            (F.col("touched") | follows | (F.col("_new") != F.col("start"))).alias("touched"))
        before, (chunks, path), in_a_row = path, saved(found), 2 * in_a_row
        remove_run_dir(spark, before)
    return chunks


def skip_late(granted: DataFrame, grace_ms: int = DEFAULT_GRACE_MS, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Throttle again, but let no request use quota whose deadline has passed at its grant.

    ``granted`` are the granted rows of ``decide`` over topic requests, with their policy columns.
    Clients that give up ``grace_ms`` after their deadline leave the queue, so later requests move
    up: ``earlier_ms`` is what a request gains.  One that would be granted too late has the outcome
    ``too_late`` and no times; one without a deadline is always granted.
    """
    work_root(granted.sparkSession)
    # A deadline near the largest long has no such sum and never passes.
    latest = F.try_add("expires_at_ms", F.lit(grace_ms).cast("long"))
    rows = granted.select(
        "topic", "partition", "offset", *LIMITER_KEY, "received_ms", "expires_at_ms", "burst", "period_ms",
        F.col("granted_ms").alias("_first_granted"), latest.alias("_latest_ms"),
        chunk_of(F.col("received_ms"), chunk_ms).alias("_chunk")).checkpoint()
    none = F.array().cast(GRANTS)
    chunks = rows.groupBy(*CHUNK, "burst", "period_ms").agg(F.min("received_ms").alias("first_ms")).select(
        "*", none.alias("start"), none.alias("end"), F.lit(True).alias("redo"))
    decided = grant_chunks(rows, settle_chunks(rows, chunks))
    return decided.select(
        "topic", "partition", "offset", *LIMITER_KEY, "received_ms", "expires_at_ms",
        F.when(F.col("_granted").isNull(), TOO_LATE).otherwise("granted").alias("outcome"),
        F.col("_granted").alias("granted_ms"), (F.col("_granted") - F.col("received_ms")).alias("wait_ms"),
        (F.col("_first_granted") - F.col("_granted")).alias("earlier_ms"))


def with_late_requests(saved: DataFrame, late: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Grant times that change when requests arrive after their client's decisions were saved.

    ``saved`` are granted rows with their times, ``late`` further requests to be granted; both have
    the limiter key, the record position, ``received_ms``, ``burst`` and ``period_ms``.  Each client
    is run from the chunk of its first late request up to where old and new grants meet again.
    Returns the requests of the chunks that were run, with ``granted_ms`` as saved (null for late
    ones) and ``_granted`` as it is now.  Clients without late requests are not run.
    """
    columns = ["topic", "partition", "offset", *LIMITER_KEY, "received_ms", "burst", "period_ms", "granted_ms"]
    clients = late.select(*LIMITER_KEY).distinct()
    rows = written(saved.join(clients, LIMITER_KEY, "left_semi").select(*columns)
                   .unionByName(late.withColumn("granted_ms", F.lit(None).cast("long")).select(*columns))
                   .withColumns({"_chunk": chunk_of(F.col("received_ms"), chunk_ms), "_latest_ms": F.lit(None).cast("long")}),
                   new_run_dir(saved.sparkSession, "limiter-rows"))
    # Of a chunk's saved grants, only the last ones that reach past its end can delay later requests.
    reaches = F.col("granted_ms") + F.col("period_ms") > (F.col("_chunk") + 1) * chunk_ms
    newest = Window.partitionBy(*CHUNK).orderBy(F.desc("granted_ms"))
    reaching = rows.where(reaches).withColumn("_n", F.row_number().over(newest)).where("_n <= burst")
    own = reaching.groupBy(*CHUNK).agg(F.sort_array(F.collect_list("granted_ms")).alias("own"))
    chunks = rows.groupBy(*CHUNK, "burst", "period_ms").agg(
        F.min("received_ms").alias("first_ms"), F.bool_or(F.col("granted_ms").isNull()).alias("redo")).join(own, CHUNK, "left")
    # A client's grants ascend, so the last ``burst`` of them are the latest of all chunks so far.
    keep = lambda grants: F.slice(grants, F.greatest(F.size(grants) - F.col("burst") + 1, F.lit(1)), F.col("burst"))
    most = rows.agg(F.max("burst")).first()[0] or 1
    near = Window.partitionBy(*LIMITER_KEY).orderBy("_chunk").rowsBetween(-most, 0)
    ended = chunks.withColumn("end", keep(F.flatten(F.collect_list("own").over(near)))).drop("own")
    started = ended.withColumn("start", _start(_before("end")))
    settled = settle_chunks(rows, started)
    return grant_chunks(rows, settled.where("touched"))
