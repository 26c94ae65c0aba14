"""The streaming service replayed over the stored topic, against the batch SQL."""

import os

import pytest
from tollgate.streaming import service


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_drain_raises_when_the_query_failed(spark):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 100).load()
    failing = rows.selectExpr("raise_error('made to fail')").writeStream.format("noop").start()
    with pytest.raises(Exception, match="made to fail"):
        service.drain(failing)
