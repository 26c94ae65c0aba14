"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Vectors are kept column by column in blocks of rows.  An anchor reads the columns in order of its
own components, largest magnitude first.  After a few columns, the least and most that the unread
ones can add bound every row's score, and rows that can no longer count are left out of the rest.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import work_root

ROWS_IN_BLOCK = 8192
ANCHORS_IN_BLOCK = 512
# Columns read between two looks at the bounds.
COLUMNS_AT_ONCE = 8
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score between these percentages of the positive's score.
BAND = (30, 90)
ANCHOR_STEP = 100


def whole_vectors(rows: DataFrame, vec_id: str, label: str, vector: str, scale: int) -> DataFrame:
    """Usable rows as id, label and whole-numbered vector, one per id."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    used = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.struct(F.col(label).cast("long").alias("label"),
                 F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector")).alias("row"))
    return used.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def pack_block(table: pa.Table) -> pa.Table:
    """One row that holds a block of rows: ids, labels, columns, and scores if there are any."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    columns = flat.reshape(table.num_rows, -1).T
    # Small numbers take fewer bytes, which count when blocks are sent around.
    narrow = np.result_type(*(np.min_scalar_type(x) for x in (flat.min(initial=-1), flat.max(initial=0))))
    parts = {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "columns": columns.astype(narrow)}
    if "scores" in table.column_names:
        scores = table["scores"].combine_chunks()
        parts |= {"scores": scores.flatten().to_numpy(), "ends": np.cumsum(scores.value_lengths().to_numpy())}
    packed = io.BytesIO()
    np.savez(packed, **parts)
    return pa.table({"width": table["width"][:1], "block": table["block"][:1],
                     "packed": pa.array([packed.getvalue()], pa.binary())})


def in_blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The rows packed into blocks of about ``size``, and the number of blocks."""
    blocks = -(-rows.count() // size) or 1
    placed = rows.withColumns({"width": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    return placed.groupBy("width", "block").applyInArrow(
        pack_block, "width int, block long, packed binary"), blocks


def scan_columns(anchor: np.ndarray, columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray],
                 rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may count, with their exact scores.

    ``keep`` gets the least and most that each remaining row can score and tells which ones stay.
    """
    ends = anchor * bounds[0], anchor * bounds[1]
    order = np.argsort(-np.abs(anchor), kind="stable")
    least, most = (np.concatenate([np.cumsum(pick(*ends)[order][::-1])[::-1], [0]]) for pick in (np.minimum, np.maximum))
    scores = np.zeros(len(rows), np.int64)
    for first in range(0, len(order), COLUMNS_AT_ONCE):
        if not len(rows):
            break
        for d in order[first:first + COLUMNS_AT_ONCE]:
            scores += anchor[d] * columns[d, rows]
        read = min(first + COLUMNS_AT_ONCE, len(order))
        stay = keep(scores + least[read], scores + most[read])
        rows, scores = rows[stay], scores[stay]
    return rows, scores


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:most]


def kth(values: np.ndarray, k: int) -> int:
    """The k-th largest value; with fewer values there is no bound."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else np.iinfo(np.int64).min


def find_positives(anchors: dict, block: dict, most: int) -> Iterator[tuple]:
    """The anchors' highest-scoring other rows of their label in one block."""
    bounds = block["columns"].min(1).astype(np.int64), block["columns"].max(1).astype(np.int64)
    of_label = {label: np.flatnonzero(block["labels"] == label) for label in np.unique(block["labels"])}
    for i, (vec_id, label) in enumerate(zip(anchors["ids"].tolist(), anchors["labels"].tolist())):
        rows = of_label.get(label, np.empty(0, np.int64))
        rows, scores = scan_columns(
            anchors["columns"][:, i].astype(np.int64), block["columns"], bounds, rows[block["ids"][rows] != vec_id],
            lambda low, high: high >= kth(low, most))
        for at in best(block["ids"][rows], scores, most):
            yield vec_id, 0, int(block["ids"][rows[at]]), int(scores[at])


def find_negatives(anchors: dict, block: dict, most: int, band: tuple[int, int]) -> Iterator[tuple]:
    """For each anchor and positive: the highest-scoring rows of other labels inside the band."""
    bounds = block["columns"].min(1).astype(np.int64), block["columns"].max(1).astype(np.int64)
    others = {label: np.flatnonzero(block["labels"] != label) for label in np.unique(anchors["labels"])}
    for i, (vec_id, label) in enumerate(zip(anchors["ids"].tolist(), anchors["labels"].tolist())):
        positive = anchors["scores"][anchors["ends"][i - 1] if i else 0:anchors["ends"][i]]
        windows = [*zip((-(-band[0] * positive // 100)).tolist(), (band[1] * positive // 100).tolist())]

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(low), bool)
            for bottom, top in windows:
                sure = low[(low >= bottom) & (high <= top)]
                stay |= (low <= top) & (high >= max(bottom, kth(sure, most)))
            return stay

        rows, scores = scan_columns(anchors["columns"][:, i].astype(np.int64), block["columns"], bounds,
                                    others[label], keep)
        for place, (bottom, top) in enumerate(windows, 1):
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            for at in inside[best(block["ids"][rows[inside]], scores[inside], most)]:
                yield vec_id, place, int(block["ids"][rows[at]]), int(scores[at])


def search(anchors: tuple[DataFrame, int], rows: tuple[DataFrame, int], find: Callable) -> DataFrame:
    """Run ``find`` on every block of anchors with every block of rows, each pair in one place."""
    spark = rows[0].sparkSession
    pairs = rows[1] * anchors[1]
    tasks = min(pairs, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def meet(blocks: DataFrame, own: str, other: str, others: int) -> DataFrame:
        spread = blocks.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
        return spread.select("width", F.col("block").alias(own), other, F.col("packed").alias(own + "_packed")).repartition(
            tasks, "width", "anchors", "rows")

    # Both sides were multiplied after Spark took their size, so neither is broadcast.
    both = meet(rows[0], "rows", "anchors", anchors[1]).hint("merge").join(
        meet(anchors[0], "anchors", "rows", rows[1]), ["width", "anchors", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["anchors_packed"], batch["rows_packed"]):
                found = [*find(*(dict(np.load(io.BytesIO(x.as_buffer()))) for x in (a, b)))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["anchor_id", "place", "vec_id", "score"])

    return both.select("anchors_packed", "rows_packed").mapInArrow(
        run, "anchor_id long, place long, vec_id long, score long")


def ranked(found: DataFrame, most: int, *keys: str) -> DataFrame:
    """The best of all blocks' finds for each key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        band: tuple[int, int] = BAND, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels inside the band.

    A score is the inner product of two vectors whose components are scaled and rounded down to whole
    numbers; ties go to the smaller id.  ``anchor`` tells by ``vec_id`` which rows are anchors.  An
    anchor's positives are its ``positives`` highest-scoring other rows of the same label; a negative's
    score lies between the ``band``'s percentages of the positive's.  Rows with a null id or label, or
    with a null, missing or non-finite component take no part, and of repeated ids one row does.  Only
    vectors of one length are compared.  Anchors without positives and positives without negatives give
    no rows.  Ids and labels are whole numbers, and scores must fit 64 bits.
    """
    work_root(rows.sparkSession)
    used = whole_vectors(rows, vec_id, label, vector, scale).checkpoint()
    blocks, count = in_blocks(used, ROWS_IN_BLOCK)
    stored = blocks.checkpoint(), count
    anchors = used.where(anchor)
    found = search(in_blocks(anchors, ANCHORS_IN_BLOCK), stored, lambda a, b: find_positives(a, b, positives))
    chosen = ranked(found, positives, "anchor_id").select(
        "anchor_id", F.col("rank").cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    close = search(in_blocks(anchors.join(scores, "vec_id"), ANCHORS_IN_BLOCK), stored,
                   lambda a, b: find_negatives(a, b, negatives, band))
    return ranked(close, negatives, "anchor_id", "place").join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
