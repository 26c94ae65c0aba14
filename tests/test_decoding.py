"""Payloads and request ids that look valid but are not; all are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tollgate.functions.columns import deadline_from_payload, decimal_long, floor_div

GOOD = {
    None: None, b"null": None, b" null\n": None, b"{}": None, b'{"requestExpiresAt": null}': None,
    b'{"requestExpiresAt":5}': 5, b' {\n"a": [1, {"b": "}"}], "requestExpiresAt" : -7 } \t': -7,
    b'{"requestexpiresat": 3}': None, b'{"requestExpiresAt":9223372036854775807}': 9223372036854775807}
BAD = [
    b"", b" ", b"{'requestExpiresAt': 5}", b'{"requestExpiresAt": 5} junk', b'{"requestExpiresAt": 5} {"a": 1}',
    b'{"requestExpiresAt": 5},{"a": 1}', b'{"requestExpiresAt": 5}}', b'{"requestExpiresAt": 5}]', b"[]", b"5", b'"x"',
    b'[{"requestExpiresAt": 5}]', b'{"requestExpiresAt": NaN}', b'{"a": NaN}', b'{"requestExpiresAt": "5"}',
    b'{"requestExpiresAt": 5.5}', b'{"requestExpiresAt": 9223372036854775808}', b'{"requestExpiresAt": 5', b"{x",
    b'{"requestExpiresAt": {}}', b"nullnull", b"true"]


def test_payloads(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*GOOD, *BAD])], "i int, value binary")
    valid, expires = deadline_from_payload(F.col("value"))
    found = rows.select("value", valid.alias("valid"), expires.alias("expires")).collect()
    for row in found:
        value = None if row.value is None else bytes(row.value)
        if value in GOOD:
            assert (row.valid, row.expires) == (True, GOOD[value]), value
        else:
            assert row.valid is False, value


@pytest.mark.parametrize("text,value", [("12", 12), ("-3", -3), ("1\n", None), ("", None), (" 1", None),
                                        ("9223372036854775808", None), ("9223372036854775807", 9223372036854775807)])
def test_request_ids(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(decimal_long(F.col("t"))).first()[0] == value


def test_division_is_exact(spark):
    values = [9223372036854775807, -9223372036854770000, -1, 0, 9007199254740993]
    found = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div(F.col("v"), 1000)).collect()
    assert all(q == v // 1000 for v, q in found)
