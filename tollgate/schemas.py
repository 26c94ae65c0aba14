"""Fixed schemas of the tables the jobs read and write.

Nothing is inferred: every source is read with one of these schemas so a
malformed file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# One record of the request topic, as a Kafka source with headers delivers it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

RECORD_POSITION = ["topic", "partition", "offset"]

# A decoded request of the topic: its record position plus the typed fields.
TOPIC_REQUEST_COLUMNS = [
    "topic", "partition", "offset", "request_id", "request_key", "client_id",
    "source_cluster", "received_ms", "expires_at_ms",
]

# A request of the stored request log.
REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("source_cluster", T.StringType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("expires_at_ms", T.LongType()),
])

POLICY = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("burst", T.IntegerType()),
    T.StructField("period_ms", T.LongType()),
    T.StructField("note", T.StringType()),
])

SNAPSHOT = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("saved_at_ms", T.LongType()),
    T.StructField("grant_times", T.ArrayType(T.LongType())),
    T.StructField("first_seen_ms", T.LongType()),
])

# The same, saved run by run.
SNAPSHOT_BY_DAY = T.StructType([*SNAPSHOT.fields, T.StructField("day", T.StringType())])

DECISION_COLUMNS = ["outcome", "granted_ms", "wait_ms"]

# Default policies of the service: 50 global requests per second and one
# identify request per five seconds, per client.
DEFAULT_POLICIES = [("global", 50, 1000), ("identify", 1, 5000)]

# Grace added to a request's deadline before it counts as expired, in ms.
DEFAULT_GRACE_MS = 5000
