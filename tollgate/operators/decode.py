"""Decode request-topic records into typed requests, or set them aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.functions.columns import decimal_long, deadline_from_payload, epoch_millis, last_header, utf8

BAD_PAYLOAD = "bad_payload"
MISSING_CLIENT = "missing_client"

# Header names the request producer sets.
CLIENT_HEADER = "clientId"
CLUSTER_HEADER = "sourceCluster"
REQUEST_ID_HEADER = "requestId"


def with_decoded_fields(records: DataFrame) -> DataFrame:
    """Add the typed request fields and the set-aside ``reason`` to each record.

    Decoding looks only at the record itself, so it is a narrow projection
    and behaves the same on a batch table and on a stream.  ``reason`` is
    ``bad_payload`` when the payload is not a valid request payload, else
    ``missing_client`` when the last ``clientId`` header is absent or null,
    else null.
    """
    valid_payload, expires = deadline_from_payload(F.col("value"))
    client = utf8(last_header(F.col("headers"), CLIENT_HEADER))
    reason = (F.when(~valid_payload, F.lit(BAD_PAYLOAD))
               .when(client.isNull(), F.lit(MISSING_CLIENT)))
    return records.select(
        "*",
        decimal_long(utf8(last_header(F.col("headers"), REQUEST_ID_HEADER))).alias("request_id"),
        utf8(F.col("key")).alias("request_key"),
        client.alias("client_id"),
        utf8(last_header(F.col("headers"), CLUSTER_HEADER)).alias("source_cluster"),
        epoch_millis(F.col("timestamp")).alias("received_ms"),
        expires.alias("expires_at_ms"),
        reason.alias("reason"),
    )


def decode_requests(records: DataFrame) -> DataFrame:
    """Typed requests of the records that decode; copies of a record are kept."""
    decoded = with_decoded_fields(records)
    return decoded.where(F.col("reason").isNull()).select(*schemas.TOPIC_REQUEST_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the bytes unchanged and the reason."""
    decoded = with_decoded_fields(records)
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason")
