"""Column functions that run plain Python over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Values turned into Python objects at a time, so that a batch of long texts is not held twice.
ROWS_AT_ONCE = 128


def map_slices(start: Callable[[], Callable[[list], list]], returns: str) -> Callable[[str | Column], Column]:
    """A function of one column.  ``start`` is called once per task and converts lists of values."""
    kind = to_arrow_type(DataType.fromDDL(returns))

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = start()
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array(convert(batch.slice(i, ROWS_AT_ONCE).to_pylist()), kind)

    # So marked, it runs once per row; else Spark repeats it for a filter on its result.
    return run.asNondeterministic()


def map_column(start: Callable[[], Callable], returns: str) -> Callable[[str | Column], Column]:
    """The same, where ``start`` gives a function of one value."""

    def start_slices() -> Callable[[list], list]:
        convert = start()
        return lambda values: [*map(convert, values)]

    return map_slices(start_slices, returns)


def set_aside(docs: DataFrame, names: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """Rename the columns that a step would replace; also give the columns that undo it."""
    renamed = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(renamed), [F.col(renamed.get(c, c)).alias(c) for c in docs.columns]
