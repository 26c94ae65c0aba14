"""What the handler emits for its decisions: replies, audit rows and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.decide import EXPIRED, GRANTED

# Header names of a written reply record.
REPLY_HEADERS = [("clientId", "client_id"), ("requestId", "request_id"),
                 ("sourceCluster", "source_cluster")]

AUDIT_COLUMNS = ["topic", "partition", "offset", "event", "request_id", "request_key",
                 "client_id", "source_cluster", "level", "event_ms"]


def replies(decisions: DataFrame) -> DataFrame:
    """One reply per granted request: its key bytes and a null value, the grant.

    ``decisions`` must carry the request record's ``key``.  Expired and
    unrouted requests get no reply; producer retries each get their own.
    """
    return (decisions.where(F.col("outcome") == GRANTED)
            .select(F.col("partition").alias("request_partition"),
                    F.col("offset").alias("request_offset"),
                    "key",
                    F.lit(None).cast("binary").alias("value"),
                    "request_id", "client_id", "source_cluster", "granted_ms"))


def reply_records(reply_rows: DataFrame) -> DataFrame:
    """Reply rows as topic records: key, null value and UTF-8 headers.

    The headers carry the request id, client and cluster, in order of their
    names; a null field gives no header.
    """
    headers = F.filter(
        F.array(*[F.struct(F.lit(name).alias("key"),
                           F.col(col).cast("string").cast("binary").alias("value"))
                  for name, col in REPLY_HEADERS]),
        lambda h: h["value"].isNotNull())
    return reply_rows.select("key", F.lit(None).cast("binary").alias("value"), headers.alias("headers"))


def write_replies(reply_rows: DataFrame, fmt: str = "parquet", options: dict[str, str] | None = None,
                  path: str | None = None) -> None:
    """Publish one record per reply, the service's only output.

    ``fmt="kafka"`` appends to the topic that ``options`` name.  Any other
    format writes a folder at ``path`` and replaces what an earlier run left.
    """
    writer = reply_rows.transform(reply_records).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(path)


def audit_log(decisions: DataFrame) -> DataFrame:
    """The handler's log lines as rows.

    An expired request logs one INFO ``expired`` line on receipt; a granted
    one logs DEBUG ``incoming`` on receipt and ``granted`` at its grant time.
    Unrouted requests log nothing.  One pass: each request expands into an
    array of zero to two events.
    """
    def event(name, level, at):
        return F.struct(F.lit(name).alias("event"), F.lit(level).alias("level"),
                        at.cast("long").alias("event_ms"))

    events = (F.when(F.col("outcome") == EXPIRED,
                     F.array(event("expired", "INFO", F.col("received_ms"))))
               .when(F.col("outcome") == GRANTED,
                     F.array(event("incoming", "DEBUG", F.col("received_ms")),
                             event("granted", "DEBUG", F.col("granted_ms")))))
    return (decisions.where(F.col("outcome").isin(EXPIRED, GRANTED))
            .select("*", F.explode(events).alias("_e"))
            .select("topic", "partition", "offset", F.col("_e.event").alias("event"),
                    "request_id", "request_key", "client_id", "source_cluster",
                    F.col("_e.level").alias("level"), F.col("_e.event_ms").alias("event_ms")))


def client_registry(decisions: DataFrame) -> DataFrame:
    """One row per policy and client holding quota, dated by its first grant.

    A grouped aggregate with map-side combining, so a hot client costs one
    partial row per task rather than a hot task.
    """
    return (decisions.where(F.col("outcome") == GRANTED)
            .groupBy("request_key", "client_id", "burst", "period_ms")
            .agg(F.min("received_ms").alias("first_seen_ms")))
