"""The limiter as a table operator: when is each admitted request granted?

For one limiter key (a policy and a client), number the admitted requests
``i = 0, 1, ...`` in arrival order.  With arrival ``a``, burst ``B`` and
period ``D`` the grant time is::

    g[i] = a[i]                       if i < B
    g[i] = max(a[i], g[i - B] + D)    otherwise

This is a sliding log: it guarantees at most ``B`` grants in every interval
``[t, t + D)`` and queues excess requests in arrival order.  Request ``i``
depends only on request ``i - B``, so the requests split into ``B`` lanes
(``i mod B``); inside a lane the recurrence unrolls into a running maximum::

    j    = i div B
    g[i] = j * D + max(a[k] - j_k * D  for the lane's requests k up to i)

Running maxima and row numbers are plain window functions, but a window
over a whole limiter key would put a hot client (which can hold a large
share of all requests) into one task.  The key's time line is therefore cut
into chunks of ``chunk_ms``; each chunk is numbered and scanned in its own
task, and what a chunk needs from earlier chunks (the count of requests
before it, and each lane's running maximum so far) comes from a small table
with one row per chunk, scanned with a window of its own.  The requests are
shuffled once, on (key, chunk); every later step reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.columns import floor_div

# Default width of the time chunks a limiter key's requests are cut into.
DEFAULT_CHUNK_MS = 60_000

# Chunk number of prior grants carried over from an earlier run: they come
# before every chunk of new requests.
PRIOR_CHUNK = -(1 << 62)

_INTERNAL = ["_burst", "_period", "_chunk", "_before", "_pair_total", "_rn",
             "_lane", "_j", "_v", "_carry", "_h"]


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def cluster_by_chunk(requests: DataFrame, keys: list[str], arrival: str,
                     chunk_ms: int = DEFAULT_CHUNK_MS, chunk: Column | None = None,
                     dedupe_on: list[str] | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Shuffle requests on (keys, time chunk) and drop exact copies there.

    This is the one shuffle of the throttle.  Rows that will not be
    throttled can go through it too, to be de-duplicated in the same pass;
    filtering the result keeps its partitioning.
    """
    spark = requests.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = list(keys) + ["_chunk"]
    chunk_col = chunk if chunk is not None else floor_div(F.col(arrival), chunk_ms)
    base = requests.withColumn("_chunk", chunk_col).repartition(n, *part)
    if dedupe_on:
        base = base.dropDuplicates(part + list(dedupe_on))
    return base


def throttle(requests: DataFrame, keys: list[str], arrival: str, order: list[str],
             burst, period, chunk_ms: int = DEFAULT_CHUNK_MS, chunk: Column | None = None,
             dedupe_on: list[str] | None = None, num_partitions: int | None = None,
             keep_sequence: bool = False) -> DataFrame:
    """Add ``granted_ms`` and ``wait_ms`` to every request.

    ``keys`` name the limiter key (for example request key and client),
    ``arrival`` the arrival time in ms and ``order`` the queue order, which
    must start with the arrival time so that chunks follow the order.
    ``burst`` and ``period`` are column names or constants; they must be the
    same on all rows of a key.  ``chunk`` overrides the chunk number; it
    must be non-decreasing along ``order`` within a key.  ``dedupe_on``
    names columns that identify a request when the input may hold exact
    copies: copies are removed after the shuffle, where they meet anyway.
    With ``keep_sequence`` the result keeps ``_seq`` (position in the key's
    queue) and ``_pair_total`` (requests of the key).
    """
    base = cluster_by_chunk(requests, keys, arrival, chunk_ms, chunk, dedupe_on, num_partitions)
    return throttle_clustered(base, keys, arrival, order, burst, period, keep_sequence)


def throttle_clustered(base: DataFrame, keys: list[str], arrival: str, order: list[str],
                       burst, period, keep_sequence: bool = False) -> DataFrame:
    """The throttle on the output of :func:`cluster_by_chunk` (or a filter of it)."""
    keys = list(keys)
    part = keys + ["_chunk"]
    base = (base.withColumn("_burst", _as_column(burst).cast("long"))
                .withColumn("_period", _as_column(period).cast("long")))

    # Requests per chunk, and how many of the key's requests come before it.
    per_chunk = base.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_pair_total"))

    in_chunk = Window.partitionBy(*part).orderBy(*order)
    numbered = (base.join(per_chunk, part)
                .withColumn("_seq", F.col("_before") + F.row_number().over(in_chunk) - 1)
                .withColumn("_lane", F.pmod(F.col("_seq"), F.col("_burst")))
                .withColumn("_j", ((F.col("_seq") - F.col("_lane")) / F.col("_burst")).cast("long"))
                .withColumn("_v", F.col(arrival) - F.col("_j") * F.col("_period")))

    # Each lane's running maximum at the end of every earlier chunk.
    lanes = numbered.groupBy(*part, "_lane").agg(F.max("_v").alias("_lane_max"))
    earlier = (Window.partitionBy(*keys, "_lane").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (lanes.withColumn("_prev", F.max("_lane_max").over(earlier))
                  .where(F.col("_prev").isNotNull())
                  .groupBy(*part)
                  .agg(F.map_from_entries(F.collect_list(F.struct("_lane", "_prev"))).alias("_carry")))

    running = (Window.partitionBy(*part, "_lane").orderBy("_seq")
               .rowsBetween(Window.unboundedPreceding, 0))
    # Each row takes its own lane's value before the sort, so no map is sorted with it.
    granted = (numbered.join(carry, part, "left")
               .withColumn("_carry", F.try_element_at(F.col("_carry"), F.col("_lane")))
               .withColumn("_h", F.greatest(F.max("_v").over(running), F.col("_carry")))
               .withColumn("granted_ms", F.col("_j") * F.col("_period") + F.col("_h"))
               .withColumn("wait_ms", F.col("granted_ms") - F.col(arrival)))
    drop = [c for c in _INTERNAL if c in granted.columns]
    if keep_sequence:
        drop.remove("_pair_total")
    else:
        drop.append("_seq")
    return granted.drop(*drop)
