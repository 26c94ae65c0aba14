"""Token ids of whole documents in compact binary files, and back.

A file is an uncompressed ``.npz`` archive of flat arrays, so any numpy reader opens it:

* ``doc_ids`` and ``has_id``: the documents in order, a null id as 0 without ``has_id``;
* ``lengths``: ids of each document, its end id included;
* ``by_rank``: the ids in use, the most frequent first;
* ``control``: two bits per id, one less than the bytes of its rank, four ids to a byte;
* ``data``: those bytes, lowest first.

The 256 most frequent ids of a file thus take one byte.  Each file ranks its own ids, so it can be
read alone and the corpus is encoded in one pass.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm.columns import ROWS_AT_ONCE
from tollgate.llm.word_bpe import share_file
from tollgate.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
IDS_IN_FILE = 1 << 22
# Ids coded or decoded at a time, a multiple of four.
IDS_AT_ONCE = 1 << 18

# For each control byte: which of the four bytes of its four ids are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None, None] >> 2 * np.arange(4)[:, None] & 3)
# A space before other text always begins a new piece, so what lies between is encoded alone.
UNIT_START = re.compile(r" (?=\S)")
# Units remembered per Python worker, in each of two generations, and encoded as one text.
REMEMBERED_UNITS = 400_000
UNITS_AT_ONCE = 100
FILES = "part int, place int, name string, docs long, ids long"


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays ``by_rank``, ``control`` and ``data`` of some ids."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    control, data = [], []
    for i in range(0, len(ids), IDS_AT_ONCE):
        coded = ranks[ids[i:i + IDS_AT_ONCE]]
        coded = np.concatenate([coded, np.zeros(-len(coded) % 4, "<u4")])
        extra = (coded > 0xFF).astype(np.uint8) + (coded > 0xFFFF) + (coded > 0xFFFFFF)
        control.append((extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8))
        data.append(coded.view(np.uint8).reshape(-1, 4, 4)[STORED[control[-1]]])
    return {"by_rank": by_rank, "control": np.concatenate(control), "data": np.concatenate(data)}


def unpack_ids(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids that :func:`pack_ids` packed."""
    ids, read = np.empty(4 * len(control), "<u4"), 0
    for i in range(0, len(control), IDS_AT_ONCE // 4):
        stored = STORED[control[i:i + IDS_AT_ONCE // 4]]
        coded, end = np.zeros(stored.shape, np.uint8), read + np.count_nonzero(stored)
        coded[stored] = data[read:end]
        read = end
        ids[4 * i:4 * i + 4 * len(stored)] = by_rank[coded.view("<u4").ravel()]
    return ids[:n]


class UnitEncoder:
    """Packs texts' ids, asking the tokenizer only for units of text that it has not met lately."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        space = self.library.encode(" ", add_special_tokens=False).tokens[0]
        self.opens = np.zeros(self.library.get_vocab_size(), bool)
        self.opens[[i for token, i in self.library.get_vocab().items() if token.startswith(space)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, units: set[str]) -> dict[str, bytes]:
        """The ids of units that are not known, encoded many at once.

        Each unit begins with the only one of its tokens that opens with a space.
        """
        fresh = {u: self.older[u] for u in units if u in self.older}
        new = [u for u in units if u not in fresh]
        fresh.update((u, self.encode(" " + u)) for u in new if " " in u)
        joined = [u for u in new if " " not in u]
        chunks = [joined[i:i + UNITS_AT_ONCE] for i in range(0, len(joined), UNITS_AT_ONCE)]
        found = self.library.encode_batch_fast([" " + " ".join(c) for c in chunks], add_special_tokens=False)
        for chunk, coded in zip(chunks, found):
            ids = np.array(coded.ids, "<u4")
            starts, packed = (4 * np.flatnonzero(self.opens[ids])).tolist(), ids.tobytes()
            fresh.update(zip(chunk, (packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)]))))
        if len(self.known) > REMEMBERED_UNITS:
            self.known, self.older = {}, self.known
        self.known |= fresh
        return fresh

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text has none."""
        split = [UNIT_START.split(text or "") for text in texts]
        coded = [[self.encode(first), *map(self.known.get, units)] for first, *units in split]
        missing = []
        for units, codes in zip(split, coded):
            at = -1
            for _ in range(codes.count(None)):
                at = codes.index(None, at + 1)
                missing.append((codes, at, units[at]))
        fresh = self.learn({unit for _, _, unit in missing})
        for codes, at, unit in missing:
            codes[at] = fresh[unit]
        return [*map(b"".join, coded)]


@functools.lru_cache(maxsize=2)
def unit_encoder(spec: str) -> UnitEncoder:
    """The encoder of a tokenizer file's content, kept by the Python worker from task to task."""
    # Each core has a task already, so the library's own threads would only compete with them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return UnitEncoder(spec)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, ids_in_file: int = IDS_IN_FILE) -> None:
    """Write the ids of each whole text, then ``end_id``, into files in ascending order of ``doc_id``.

    ``folder`` is on storage that all executors share.  ``folder/files`` lists the files; one that it
    does not name was left by a task that failed, and is never read.  Documents are not split over
    files, so only a longer document makes a file longer than ``ids_in_file``.  Null ids come first,
    and rows with equal ids are ordered by a hash of their text; null and empty texts have the end id alone.
    An empty table makes no files.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # The hash only splits rows that share an id over several tasks.
    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie").drop("tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = unit_encoder(spec.value), np.array([end_id], "<u4").tobytes()
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        part, place, held, doc_ids, coded = TaskContext.get().partitionId(), 0, 0, [], []

        def save() -> pa.RecordBatch:
            nonlocal place, held
            name = f"{part:06}-{place:06}-{uuid.uuid4().hex[:12]}.npz"
            ids = np.frombuffer(b"".join(coded), "<u4")
            with storage.open_output_stream(f"{root}/{name}") as file, pa.PythonFile(file, "w") as sink:
                np.savez(sink, doc_ids=np.array([x or 0 for x in doc_ids], "<i8"),
                         has_id=np.array([x is not None for x in doc_ids]),
                         lengths=np.array([len(x) // 4 for x in coded], "<i8"), **pack_ids(ids))
            row = pa.RecordBatch.from_pylist([{"part": part, "place": place, "name": name, "docs": len(coded),
                                               "ids": len(ids)}], pa.schema(
                [("part", pa.int32()), ("place", pa.int32()), ("name", pa.string()), ("docs", pa.int64()),
                 ("ids", pa.int64())]))
            doc_ids.clear()
            coded.clear()
            place, held = place + 1, 0
            return row

        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(i, ROWS_AT_ONCE)
                for key, packed in zip(some["doc_id"].to_pylist(), encoder.encode_all(some["text"].to_pylist())):
                    packed += end
                    if coded and held + len(packed) // 4 > ids_in_file:
                        yield save()
                    doc_ids.append(key)
                    coded.append(packed)
                    held += len(packed) // 4
        if coded:
            yield save()

    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files under ``folder``.

    ``start`` is the number of ids in all documents before it, and ``token_ids`` holds its own, the end
    id included, as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row per file, however many documents it holds.
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        for name, start in ((n, s) for b in batches for n, s in zip(*(c.to_pylist() for c in b.columns))):
            with storage.open_input_file(f"{root}/{name}") as file, np.load(file) as stored:
                doc_ids, has_id, lengths = stored["doc_ids"], stored["has_id"], stored["lengths"]
                ids = unpack_ids(stored["by_rank"], stored["control"], stored["data"], lengths.sum()).tobytes()
            ends = np.cumsum(lengths)
            for i in range(0, len(ends), ROWS_AT_ONCE):
                own, size = slice(i, i + ROWS_AT_ONCE), lengths[i:i + ROWS_AT_ONCE]
                first = ends[own] - size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[own], mask=~has_id[own]), pa.array(start + first), pa.array(size),
                     pa.array([ids[4 * a:4 * (a + n)] for a, n in zip(first.tolist(), size.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    return placed.repartition(max(1, files.count()), "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files and read them back: place, number and checksum of each one's ids."""
    folder = new_run_dir(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), path, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
