"""Readers with fixed schemas.

The request topic can be read from a live Kafka topic or from stored
records (Parquet, or any file format of the same shape), in batch or as a
stream; every other table is a stored file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas

# Records that one task holds at a time while copies are removed.
RECORDS_PER_TASK = 250_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Read request-topic records with the fixed record schema.

    ``fmt="kafka"`` reads a live topic; ``options`` then carry
    ``kafka.bootstrap.servers`` and ``subscribe`` and headers are always
    included.  Any other format reads stored records at ``path`` with the
    record schema, so no schema is inferred.  Copies of a record are kept;
    see :func:`distinct_records`.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        options.setdefault("includeHeaders", "true")
        raw = reader.format("kafka").options(**options).load()
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in schemas.RECORD.fields])
    return reader.schema(schemas.RECORD).options(**options).format(fmt).load(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    A stored record can appear twice at the same position; the copies are
    equal, so any one of them stands for the record.  Producer retries sit at
    other offsets and are kept.

    Whole records are sorted to find the copies.  So they are dealt to as many
    tasks as their number asks for, and first sorted there.
    """
    tasks = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-records.count() // RECORDS_PER_TASK))
    return records.repartition(tasks, *schemas.RECORD_POSITION).dropDuplicates(schemas.RECORD_POSITION)


def read_request_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.REQUEST_LOG).parquet(path)


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POLICY).parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SNAPSHOT).parquet(path)
