"""One quota for both intakes, against a loop over each client's requests."""

from collections import defaultdict

import pytest

from tests.compare import rows_of_spark
from tollgate.plans import all_intakes, request_log, topic
from tollgate.session import new_run_dir
from tollgate.sources.tables import table_path


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sequential_loop(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    found = all_intakes.run_all_intakes(spark, tables_dir, new_run_dir(spark, "intakes-test")).collect()
    policies = {r.request_key: (r.burst, r.period_ms) for r in topic.policies_of(spark, tables_dir).collect()}
    grants = defaultdict(list)
    for r in request_log.saved_state(spark, tables_dir).collect():
        grants[r.request_key, r.client_id] = list(r.grant_times)
    # The topic's requests and the log's, each with the outcome it has alone.
    assert len(found) == (topic.topic_requests(spark, tables_dir).count()
                          + request_log.log_validation(spark, tables_dir).where("valid").count())
    for r in sorted(found, key=lambda r: (r.received_ms, r.intake, r.request_id if r.intake == "log" else 0,
                                          r.partition or 0, r.offset or 0)):
        if r.outcome != "granted":
            assert r.granted_ms is None and r.wait_ms is None
            continue
        burst, period = policies[r.request_key]
        queue = grants[r.request_key, r.client_id]
        queue.append(max(r.received_ms, queue[-burst] + period) if len(queue) >= burst else r.received_ms)
        assert (r.granted_ms, r.wait_ms) == (queue[-1], queue[-1] - r.received_ms)


def test_an_empty_topic_leaves_the_log_run(spark, sf001):
    root = new_run_dir(spark, "no-topic")
    for name in ("quota_messages", "quota_policies", "limiter_snapshot", "request_log"):
        rows = spark.read.parquet(table_path(sf001, name))
        (rows.limit(0) if name == "quota_messages" else rows).write.parquet(table_path(root, name))
    found = all_intakes.run_all_intakes(spark, root, f"{root}/out").select(*request_log.LOG_DECISION_COLUMNS)
    assert rows_of_spark(found) == rows_of_spark(request_log.carryover_decisions(spark, sf001))
