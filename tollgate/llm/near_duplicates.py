"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column
from tollgate.llm.components import component_roots
from tollgate.operators.route import join_small
from tollgate.session import work_root

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
# Shingle hashes whose bits are counted at a time, to bound memory on very long texts.
COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are separated by ASCII white space and A-Z are lowered.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(len(word) + 1 for word in words)]
    starts = [0, *ends[:max(0, len(words) - shingle_words)]]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(joined[a:b - 1], SEED)
                          for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + COUNTED_AT_ONCE].view(np.uint8))
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def segment_keys(prints: np.ndarray, max_distance: int, segments: int) -> Iterator[
        tuple[np.ndarray, np.ndarray]]:
    """Table keys of fingerprints, as (positions, keys) arrays.

    Two fingerprints within ``max_distance`` bits agree, up to ``max_distance // segments`` bits,
    in at least one segment.  Each fingerprint is filed under its own segment values and probes
    the Hamming ball around them.  Of two values that differ, only the one with a 0 in the lowest
    differing bit probes, so each pair meets once per segment.
    """
    width = BITS // segments
    for s in range(segments):
        radius = max_distance // segments - (s > max_distance % segments)
        if radius < 0:
            continue
        low = np.uint64(s * width)
        size = width if s < segments - 1 else BITS - s * width
        part = (prints >> low) & np.uint64((1 << size) - 1)
        yield np.arange(len(part)), part | np.uint64(s << size if s else 0)
        for flipped in range(1, radius + 1):
            for bits in combinations(range(size), flipped):
                at = np.flatnonzero((part >> np.uint64(bits[0])) & np.uint64(1) == 0)
                mask = np.uint64(sum(1 << b for b in bits))
                yield at, part[at] ^ mask | np.uint64(s << size if s else 0)


def linked(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_distance`` bits, as (positions, positions of roots).

    Searches outward from one fingerprint at a time among those not yet reached, so a dense group
    gives one link per member, not one per pair.
    """
    left, found, roots = np.arange(len(prints)), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_distance
            if near.any():
                found.append(left[near])
                roots.append(np.full(len(found[-1]), root))
                reached.extend(found[-1])
                left = left[~near]
    return (np.concatenate(found), np.concatenate(roots)) if found else (left[:0], left[:0])


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows sorted by key, cut so that no key is split: arrays of keys, fingerprints and nodes."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[c].to_numpy() for c in ("key", "fingerprint", "node")])
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if held and not last and held[0][0, 0] == rows[0, 0]:
            held.append(rows)
        else:
            yield np.concatenate([*held, rows[:, :last]], axis=1)
            held = [rows[:, last:]]
    if held:
        yield np.concatenate(held, axis=1)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      segments: int = SEGMENTS) -> DataFrame:
    """Links between distinct fingerprints within ``max_distance`` bits.

    ``prints`` has columns ``fingerprint`` and ``node``, one row per fingerprint.  Returns links
    (``node``, ``low``) that connect exactly what the full set of pairs would connect.  Distances
    are verified on all 64 bits.  A task holds one key's rows at a time: the distinct fingerprints
    that agree in one segment, however many documents share them.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            nodes = batch["node"].to_numpy()
            for at, key in segment_keys(values, max_distance, segments):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (key.view(np.int64), values[at].view(np.int64),
                                           nodes[at])], ["key", "fingerprint", "node"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches):
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, rows.shape[1])
            found = []
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                group = rows[1:, a:b][:, np.argsort(rows[2, a:b])]
                at, root = linked(group[0].view(np.uint64), max_distance)
                if len(at):
                    found.append(group[1][np.stack([at, root])])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in np.concatenate(found, axis=1)], ["node", "low"])

    return (prints.select("fingerprint", "node")
            .mapInArrow(keys, "key long, fingerprint long, node long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(links, "node long, low long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Returns one row per input row: the id (a whole number), ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links of at most ``max_distance`` bits, the
    document itself included.  A null text counts as empty; texts without words share fingerprint 0
    and are linked like any other.  Repeated rows give repeated rows.  A row without an id is in
    the group of its fingerprint, and has a null group if no row of that fingerprint has an id.
    """
    work_root(docs.sparkSession)
    fingerprint = map_column(lambda: lambda value: simhash(value, shingle_words), "long")
    hashed = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                         fingerprint(text).alias("fingerprint")).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = component_roots(fingerprint_links(prints.where("node is not null"), max_distance))
    groups = prints.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("low", "node").alias("component_id"))
    return hashed.join(groups, "fingerprint").select(
        F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with exactly one row left of each near-duplicate group.

    It is the row with the smallest id; one without an id stays only if its whole group has none.
    Rows are told apart by id and text, so an id that stands on two texts does no harm.  Of
    repeated rows one stays.  Columns stay as they are.
    """
    work_root(docs.sparkSession)
    fingerprint = map_column(lambda: lambda value: simhash(value, SHINGLE_WORDS), "long")
    text_hash = F.xxhash64(text)
    rows = docs.select(F.col(doc_id).alias("_id"), text_hash.alias("_hash"), fingerprint(text).alias("fingerprint")) \
        .groupBy("_id", "_hash", "fingerprint").agg(F.count("*").alias("_rows")).checkpoint()
    # Fingerprints are their own nodes here: ids may be missing or stand for several texts.
    best = rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("_id").isNull().alias("without"), "_id", "_hash")).alias("best"))
    roots = component_roots(fingerprint_links(best.select("fingerprint", F.col("fingerprint").alias("node"))))
    chosen = best.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .groupBy(F.coalesce("low", "fingerprint")).agg(F.min("best").alias("best")) \
        .select(F.col("best._id").alias("id"), F.col("best._hash").alias("hash"))
    is_chosen = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("hash"))
    marked = rows.join(chosen, is_chosen, "left").where("hash is null or _rows > 1") \
        .select("_id", "_hash", F.col("hash").isNotNull().alias("_repeated")).checkpoint()

    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))
    single = docs.join(marked, same, "left_anti")
    order = F.to_json(F.struct(*(c for c in docs.columns if c != text)))
    repeated = join_small(docs, marked.where("_repeated"), same, "inner").groupBy("_id", "_hash").agg(
        F.min_by(F.struct(*docs.columns), order).alias("row")).select("row.*")
    return single.union(repeated)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: SimHash of its three-word shingles and the near-duplicate group it is in."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
