"""Reference SQL (DuckDB dialect) for the topic queries.

Each constant states, over the tables registered as views under their own
names, what one query of ``topic``, ``topic_health`` or ``replay`` returns.
The tests run them with DuckDB and compare.  They use the same closed form
of the limiter as the Spark code but no chunking, so they check the
chunked scans; a separate sequential test checks the closed form itself.
"""

# Distinct records, decoded; shared prefix of the decoding queries.
DECODED_RECORDS_CTE = r"""
WITH rec AS (
  SELECT * FROM quota_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
fields AS (
  SELECT topic, "partition", "offset", key, value,
         decode(list_filter(headers, lambda h: h.key = 'clientId')[-1].value) AS client_id,
         decode(list_filter(headers, lambda h: h.key = 'sourceCluster')[-1].value) AS source_cluster,
         decode(list_filter(headers, lambda h: h.key = 'requestId')[-1].value) AS request_id_text,
         decode(key) AS request_key,
         epoch_us("timestamp") // 1000 AS received_ms,
         decode(value) AS payload,
         value IS NULL OR trim(decode(value), ' ' || chr(9) || chr(10) || chr(13)) = 'null' AS no_payload
  FROM rec
),
parsed AS (
  SELECT *,
         CASE WHEN no_payload THEN TRUE
              WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN FALSE
              WHEN json_type(payload, '$.requestExpiresAt') IS NULL THEN TRUE
              WHEN json_type(payload, '$.requestExpiresAt') = 'NULL' THEN TRUE
              WHEN json_type(payload, '$.requestExpiresAt') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(payload, '$.requestExpiresAt') AS BIGINT) IS NOT NULL
                THEN TRUE
              ELSE FALSE END AS payload_ok
  FROM fields
),
decoded AS (
  SELECT topic, "partition", "offset", key, value,
         CASE WHEN regexp_full_match(request_id_text, '-?[0-9]{1,19}')
              THEN TRY_CAST(request_id_text AS BIGINT) END AS request_id,
         request_key, client_id, source_cluster, received_ms,
         CASE WHEN payload_ok AND NOT no_payload
              THEN TRY_CAST(json_extract_string(payload, '$.requestExpiresAt') AS BIGINT) END AS expires_at_ms,
         CASE WHEN NOT payload_ok THEN 'bad_payload'
              WHEN client_id IS NULL THEN 'missing_client' END AS reason
  FROM parsed
),
requests AS (
  SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
         received_ms, expires_at_ms, key
  FROM decoded WHERE reason IS NULL
),
pol AS (SELECT DISTINCT request_key, burst, period_ms, note FROM quota_policies),
checked AS (
  SELECT p.*,
         CASE WHEN request_key IS NULL THEN 'missing_key'
              WHEN burst IS NULL OR burst < 1 THEN 'burst_not_positive'
              WHEN period_ms IS NULL OR period_ms < 1 THEN 'period_not_positive'
              WHEN (SELECT count(DISTINCT (q.burst, q.period_ms)) FROM pol q
                    WHERE q.request_key = p.request_key AND q.burst >= 1 AND q.period_ms >= 1) > 1
                THEN 'conflicting_key' END AS reason
  FROM pol p
),
valid AS (SELECT DISTINCT request_key, burst, period_ms FROM checked WHERE reason IS NULL)
"""

# Every decoded request decided: the closed form of the limiter with one
# window over each (request_key, client_id).
DECIDED_CTE = DECODED_RECORDS_CTE + r""",
routed AS (
  SELECT r.*, v.burst, v.period_ms,
         CASE WHEN v.burst IS NULL THEN 'unrouted'
              WHEN r.expires_at_ms IS NOT NULL AND r.expires_at_ms < r.received_ms - 5000 THEN 'expired'
              ELSE 'granted' END AS outcome
  FROM requests r LEFT JOIN valid v ON r.request_key = v.request_key
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY request_key, client_id
                               ORDER BY received_ms, "partition", "offset") - 1 AS i
  FROM routed WHERE outcome = 'granted'
),
laned AS (SELECT *, i % burst AS lane, i // burst AS j FROM numbered),
granted AS (
  SELECT *, j * period_ms + max(received_ms - j * period_ms) OVER (
              PARTITION BY request_key, client_id, lane ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS granted_ms
  FROM laned
),
decided AS (
  SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
         received_ms, expires_at_ms, outcome, granted_ms, granted_ms - received_ms AS wait_ms,
         burst, period_ms, key
  FROM granted
  UNION ALL
  SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
         received_ms, expires_at_ms, outcome, NULL, NULL, burst, period_ms, key
  FROM routed WHERE outcome <> 'granted'
)
"""

DECISION_SELECT = """
SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
       received_ms, expires_at_ms, outcome, granted_ms, wait_ms
FROM decided
"""

TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers
FROM quota_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
"""

TOPIC_REQUESTS_SQL = DECODED_RECORDS_CTE + """
SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
       received_ms, expires_at_ms
FROM requests
"""

TOPIC_QUARANTINE_SQL = DECODED_RECORDS_CTE + """
SELECT topic, "partition", "offset", key, value, reason FROM decoded WHERE reason IS NOT NULL
"""

FRESH_TOPIC_REQUESTS_SQL = DECODED_RECORDS_CTE + """
SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
       received_ms, expires_at_ms
FROM requests
WHERE expires_at_ms IS NULL OR NOT (expires_at_ms < received_ms - 5000)
"""

ROUTED_TOPIC_REQUESTS_SQL = DECODED_RECORDS_CTE + """
SELECT r.topic, r."partition", r."offset", r.request_id, r.request_key, r.client_id,
       r.source_cluster, r.received_ms, r.expires_at_ms, v.burst, v.period_ms
FROM requests r JOIN valid v ON r.request_key = v.request_key
"""

CHECKED_POLICIES_SQL = DECODED_RECORDS_CTE + """
SELECT request_key, burst, period_ms, note, reason IS NULL AS valid, reason FROM checked
"""

TOPIC_DECISIONS_SQL = DECIDED_CTE + DECISION_SELECT


def _single_key_grants_sql(request_key: str, burst: int, period_ms: int, columns: str) -> str:
    return DECODED_RECORDS_CTE + f""",
fresh AS (
  SELECT * FROM requests
  WHERE request_key = '{request_key}'
    AND (expires_at_ms IS NULL OR NOT (expires_at_ms < received_ms - 5000))
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY received_ms, "partition", "offset") - 1 AS i
  FROM fresh
),
g AS (
  SELECT *, (i // {burst}) * {period_ms} + max(received_ms - (i // {burst}) * {period_ms}) OVER (
              PARTITION BY client_id, i % {burst} ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS granted_ms
  FROM numbered
)
SELECT {columns}, granted_ms, granted_ms - received_ms AS wait_ms FROM g
"""


_GRANT_COLUMNS = ('topic, "partition", "offset", client_id, source_cluster, received_ms, '
                  'expires_at_ms')
GLOBAL_GRANTS_SQL = _single_key_grants_sql("global", 50, 1000, _GRANT_COLUMNS)
IDENTIFY_GRANTS_SQL = _single_key_grants_sql("identify", 1, 5000, _GRANT_COLUMNS)
CUSTOM_GRANTS_SQL = _single_key_grants_sql("global", 50, 1000,
                                           'topic, "partition", "offset", client_id, received_ms')

TOPIC_REGISTRY_SQL = DECIDED_CTE + """
SELECT request_key, client_id, burst, period_ms, min(received_ms) AS first_seen_ms
FROM decided WHERE outcome = 'granted' GROUP BY ALL
"""

TOPIC_AUDIT_SQL = DECIDED_CTE + """
SELECT topic, "partition", "offset", 'expired' AS event, request_id, request_key, client_id,
       source_cluster, 'INFO' AS level, received_ms AS event_ms
FROM decided WHERE outcome = 'expired'
UNION ALL
SELECT topic, "partition", "offset", 'incoming', request_id, request_key, client_id,
       source_cluster, 'DEBUG', received_ms
FROM decided WHERE outcome = 'granted'
UNION ALL
SELECT topic, "partition", "offset", 'granted', request_id, request_key, client_id,
       source_cluster, 'DEBUG', granted_ms
FROM decided WHERE outcome = 'granted'
"""

TOPIC_REPLIES_SQL = DECIDED_CTE + """
SELECT "partition" AS request_partition, "offset" AS request_offset, key,
       CAST(NULL AS BLOB) AS value, request_id, client_id, source_cluster, granted_ms
FROM decided WHERE outcome = 'granted'
"""

_SUMMARY_AGGREGATES = """
       count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'expired') AS expired,
       count(*) FILTER (WHERE outcome = 'granted') AS granted,
       count(*) FILTER (WHERE outcome = 'granted' AND wait_ms > 0) AS delayed,
       coalesce(max(wait_ms), 0) AS max_wait_ms,
       coalesce(sum(wait_ms), 0)::BIGINT AS total_wait_ms"""

TOPIC_SUMMARY_SQL = DECIDED_CTE + f"""
SELECT request_key, {_SUMMARY_AGGREGATES},
       count(*) FILTER (WHERE outcome = 'granted' AND expires_at_ms IS NOT NULL
                        AND granted_ms - 5000 > expires_at_ms) AS late_grants
FROM decided WHERE outcome IN ('granted', 'expired') GROUP BY request_key
"""

_CLIENT_WAITS_CTE = DECIDED_CTE + f""",
client_waits AS (
  SELECT request_key, client_id, {_SUMMARY_AGGREGATES}
  FROM decided WHERE outcome IN ('granted', 'expired') GROUP BY request_key, client_id
)
"""

TOPIC_CLIENT_WAITS_SQL = _CLIENT_WAITS_CTE + """
SELECT *, CASE WHEN granted > 0 THEN total_wait_ms / granted END AS mean_wait_ms FROM client_waits
"""

TOPIC_TOP_WAITING_SQL = _CLIENT_WAITS_CTE + """
SELECT request_key, CAST(rank AS INTEGER) AS rank, client_id, total_wait_ms, granted FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key
                               ORDER BY total_wait_ms DESC, client_id COLLATE "C" ASC) AS rank
  FROM client_waits)
WHERE rank <= 10
"""

TOPIC_LATE_GRANTS_SQL = DECIDED_CTE + """
SELECT topic, "partition", "offset", request_id, request_key, client_id, source_cluster,
       received_ms, expires_at_ms, granted_ms, granted_ms - expires_at_ms - 5000 AS lateness_ms
FROM decided
WHERE outcome = 'granted' AND expires_at_ms IS NOT NULL AND granted_ms - 5000 > expires_at_ms
"""

TOPIC_GRANT_RATE_SQL = DECIDED_CTE + """
SELECT request_key, granted_ms - (granted_ms % 60000) AS minute_start_ms,
       count(*) AS grants, count(DISTINCT client_id) AS clients
FROM decided WHERE outcome = 'granted' GROUP BY ALL
"""

TOPIC_WAIT_HISTOGRAM_SQL = DECIDED_CTE + """
SELECT request_key,
       CASE WHEN wait_ms = 0 THEN '0' WHEN wait_ms <= 10 THEN '1-10'
            WHEN wait_ms <= 100 THEN '11-100' WHEN wait_ms <= 1000 THEN '101-1000'
            WHEN wait_ms <= 10000 THEN '1001-10000' WHEN wait_ms <= 60000 THEN '10001-60000'
            ELSE '>60000' END AS bucket,
       count(*) AS grants
FROM decided WHERE outcome = 'granted' GROUP BY ALL
"""

TOPIC_EXPIRED_BY_CLUSTER_SQL = DECIDED_CTE + """
SELECT client_id, source_cluster, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'expired') AS expired,
       (count(*) FILTER (WHERE outcome = 'expired'))::DOUBLE / count(*) AS expired_share
FROM decided WHERE outcome IN ('granted', 'expired') GROUP BY ALL
"""

TOPIC_CLUSTER_SHARE_SQL = DECIDED_CTE + """
SELECT request_key, client_id, source_cluster, count(*) AS grants,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY request_key, client_id) AS share
FROM decided WHERE outcome = 'granted' GROUP BY request_key, client_id, source_cluster
"""

TOPIC_UNROUTED_KEYS_SQL = DECIDED_CTE + """
SELECT request_key, count(*) AS requests, count(DISTINCT client_id) AS clients,
       min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms
FROM decided WHERE outcome = 'unrouted' GROUP BY request_key
"""

TOPIC_PRODUCER_RETRIES_SQL = DECIDED_CTE + """
SELECT request_id, count(*) AS copies,
       count(*) FILTER (WHERE outcome = 'granted') AS granted_copies,
       count(DISTINCT client_id) AS clients,
       min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms
FROM decided WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 2
"""

TOPIC_CLIENT_BURSTS_SQL = DECIDED_CTE + """,
ordered AS (
  SELECT request_key, client_id, received_ms, granted_ms, wait_ms,
         lag(received_ms) OVER (PARTITION BY request_key, client_id ORDER BY received_ms) AS prev
  FROM decided WHERE outcome = 'granted'
),
tagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR received_ms - prev > 10000 THEN 1 ELSE 0 END) OVER (
              PARTITION BY request_key, client_id ORDER BY received_ms
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no
  FROM ordered
)
SELECT request_key, client_id, min(received_ms) AS burst_start_ms, max(received_ms) AS burst_end_ms,
       count(*) AS requests, max(granted_ms) AS last_granted_ms, max(wait_ms) AS max_wait_ms
FROM tagged GROUP BY request_key, client_id, burst_no
"""

TOPIC_PEAK_WINDOWS_SQL = DECIDED_CTE + """,
g AS (
  SELECT request_key, client_id, burst, period_ms, granted_ms, row_number() OVER () AS rid
  FROM decided WHERE outcome = 'granted'
),
c AS (
  SELECT a.rid, any_value(a.request_key) AS request_key, any_value(a.client_id) AS client_id,
         any_value(a.burst) AS burst, any_value(a.period_ms) AS period_ms, count(*) AS cnt
  FROM g a JOIN g b ON a.request_key = b.request_key AND a.client_id = b.client_id
   AND b.granted_ms >= a.granted_ms AND b.granted_ms < a.granted_ms + a.period_ms
  GROUP BY a.rid
)
SELECT request_key, client_id, burst, period_ms, max(cnt) AS peak_grants FROM c
GROUP BY request_key, client_id, burst, period_ms
"""

TOPIC_BACKLOG_SQL = DECIDED_CTE + """,
g AS (SELECT request_key, client_id, received_ms, granted_ms FROM decided WHERE outcome = 'granted'),
w AS (
  SELECT request_key, client_id, received_ms, unnest(range(
           received_ms + ((-received_ms) % 60000 + 60000) % 60000, granted_ms, 60000)) AS minute_ms
  FROM g
)
SELECT request_key, minute_ms, count(*) AS waiting, count(DISTINCT client_id) AS waiting_clients,
       max(minute_ms - received_ms) AS oldest_wait_ms
FROM w GROUP BY request_key, minute_ms
"""

# Limiters at the end of each hour, and at each time when one more can become busy.
LIMITER_STATE_SIZE_SQL = DECIDED_CTE + """,
g AS (
  SELECT request_key, client_id, burst, received_ms, granted_ms + period_ms AS busy_until,
         (received_ms // 3600000 + 1) * 3600000 AS at_ms
  FROM decided WHERE outcome = 'granted'
),
hours AS (SELECT DISTINCT request_key, at_ms FROM g),
held AS (
  SELECT h.request_key, h.at_ms, client_id, least(max(burst), count(*)) AS stored, max(busy_until) AS busy_until
  FROM hours h JOIN g ON g.request_key = h.request_key AND g.received_ms < h.at_ms GROUP BY ALL
),
times AS (
  SELECT request_key, at_ms, received_ms AS t FROM g
  UNION SELECT request_key, at_ms, at_ms - 3600000 FROM hours
),
live AS (
  SELECT times.request_key, times.at_ms, t, count(DISTINCT client_id) AS live
  FROM times LEFT JOIN g ON g.request_key = times.request_key AND received_ms <= t AND busy_until >= t GROUP BY ALL
),
peaks AS (SELECT request_key, at_ms, max(live) AS peak_live FROM live GROUP BY ALL)
SELECT request_key, at_ms, count(*) AS pairs, sum(stored)::BIGINT AS stored_grants,
       count(*) FILTER (WHERE busy_until < at_ms) AS evictable, any_value(peak_live) AS peak_live
FROM held JOIN peaks USING (request_key, at_ms) GROUP BY request_key, at_ms
"""

PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS stored_rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM quota_messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM quota_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

OFFSET_LEDGER_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n FROM quota_messages GROUP BY ALL),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM o)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       (sum(n) - count(*))::BIGINT AS repeats
FROM r GROUP BY topic, "partition", run
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", min(epoch_us("timestamp")) AS us
  FROM quota_messages GROUP BY ALL
),
p AS (
  SELECT *, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM o
)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE us < before) AS late_records,
       coalesce(max(CASE WHEN us < before THEN (before - us) // 1000 END), 0) AS max_lateness_ms
FROM p GROUP BY topic, "partition"
"""

# The counts of the daily report by day of receipt; its peaks come from the per-minute reports.
DAILY_COUNTS_SQL = DECIDED_CTE + """
SELECT request_key, CAST(CAST(epoch_ms(received_ms) AS DATE) AS VARCHAR) AS day, count(*) AS requests,
       count(*) FILTER (outcome = 'expired') AS expired, count(*) FILTER (outcome = 'granted') AS granted,
       count(*) FILTER (wait_ms > 0) AS delayed,
       count(*) FILTER (outcome = 'granted' AND granted_ms::HUGEINT > expires_at_ms::HUGEINT + 5000) AS late_grants,
       count(DISTINCT client_id) AS clients, coalesce(sum(wait_ms), 0) AS total_wait_ms
FROM decided WHERE outcome IN ('granted', 'expired') GROUP BY 1, 2
"""
