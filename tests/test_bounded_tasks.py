"""What one task or one step of a replay holds does not grow with the topic."""

from pyspark.sql import functions as F
from tollgate.sources import tables


def test_copies_are_removed_in_as_many_tasks_as_records_need(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_PER_TASK", 50)
    records = tables.read_records(spark, tables.table_path(sf001, "quota_messages"))
    distinct = tables.distinct_records(records.unionByName(records))
    per_task = distinct.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task <= 100
    assert distinct.count() == records.select("topic", "partition", "offset").distinct().count()
