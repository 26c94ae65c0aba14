"""Jobs that write a table: what they return and what lies there afterwards."""

import pytest

from tests.compare import assert_same_rows, duck
from tollgate.plans import request_log_sql, topic_sql, written
from tollgate.session import new_run_dir
from tollgate.sources.tables import read_snapshot

CASES = {
    "replied": (written.write_topic_replies, topic_sql.TOPIC_REPLIES_SQL),
    "audit": (written.write_topic_audit, topic_sql.TOPIC_AUDIT_SQL),
    "quarantine": (written.write_topic_quarantine, topic_sql.TOPIC_QUARANTINE_SQL),
    "validation": (written.write_log_validation, request_log_sql.LOG_VALIDATION_SQL),
    "limiter_snapshot.parquet": (written.write_merged_state, request_log_sql.MERGED_STATE_SQL),
    "registry": (written.write_merged_registry, request_log_sql.MERGED_REGISTRY_SQL),
}


@pytest.mark.parametrize("table", sorted(CASES))
def test_written_table(spark, odd, table):
    job, sql = CASES[table]
    out = new_run_dir(spark, "written-test")
    job(spark, odd, out)
    result = job(spark, odd, out)
    con = duck(odd)
    assert_same_rows(result, con, sql, table)
    assert_same_rows(spark.read.parquet(f"{out}/{table}"), con, sql, table)
    if table == "replied":
        records = spark.read.parquet(f"{out}/replies")
        assert records.count() == result.count()
        assert records.where("value is not null or exists(headers, h -> h.value is null)").count() == 0
    if table == "validation":
        aside = spark.read.parquet(f"{out}/quarantine")
        assert {r.request_id for r in aside.collect()} == {r.request_id for r in result.where("not valid").collect()}
        assert aside.count() > 0
    if table == "limiter_snapshot.parquet":
        assert read_snapshot(spark, f"{out}/{table}").count() == result.count()
