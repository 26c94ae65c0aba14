"""Each request-log query against its reference SQL, on clean and on dirty tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tollgate.plans import request_log
from tollgate.plans import request_log_sql as sql

CASES = {
    "decisions": (request_log.log_decisions, sql.LOG_DECISIONS_SQL),
    "decisions_job": (request_log.request_log_job, sql.LOG_DECISIONS_SQL),
    "validation": (request_log.log_validation, sql.LOG_VALIDATION_SQL),
    "summary": (request_log.log_summary, sql.LOG_SUMMARY_SQL),
    "saved_state": (request_log.saved_state, sql.SAVED_STATE_SQL),
    "carryover": (request_log.carryover_decisions, sql.CARRYOVER_DECISIONS_SQL),
    "carryover_job": (request_log.daily_carryover_job, sql.CARRYOVER_DECISIONS_SQL),
    "export": (request_log.exported_state, sql.EXPORTED_STATE_SQL),
    "merge": (request_log.merged_state, sql.MERGED_STATE_SQL),
    "registry_merge": (request_log.merged_registry, sql.MERGED_REGISTRY_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    query, reference = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), reference, f"{name}@{tables}")
