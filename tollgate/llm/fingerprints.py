"""Document fingerprints by weighted SimHash, and the search for near fingerprints."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Letters beyond this no longer raise a word's weight.
LONGEST = 16
RADIUS = 3
# Blocks of a fingerprint; each table is keyed by those left when RADIUS of them may differ.
BLOCKS = 6


def signed(value: int) -> int:
    """The 64 bits of ``value`` as a signed whole number."""
    return value - (1 << 64) if value >> 63 else value


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """64-bit SimHash of each whole text.

    Returns ``keys`` and ``fingerprint`` (long), one row per distinct combination of keys and
    text.  Each word votes, with the square of its length, for the bits of its hash that are set
    and against the others; so rare long words outvote common short ones.  Case does not matter.
    A null text counts as empty; a text without words has fingerprint 0.  The votes are summed
    before the shuffle, so a text costs one row there, however long it is.
    """
    words = texts.select(
        *keys, F.xxhash64(text).alias("text_hash"),
        F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")).alias("word"))
    weight = F.least(F.length("word"), F.lit(LONGEST)).cast("long")
    votes = words.select(*keys, "text_hash", F.xxhash64("word").alias("hash"),
                         (weight * weight).alias("weight"))
    # One sum counts two bits: the lower half of the number for one, the upper for the other.
    half, pair = BITS // 2, F.lit(1 << BITS // 2 | 1)
    summed = votes.groupBy(*keys, "text_hash").agg(
        F.sum("weight").alias("weight"),
        *(F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(pair) * F.col("weight")).alias(f"v{i}")
          for i in range(half)))

    def bit(count: Column, place: int) -> Column:
        return F.when(2 * count > F.col("weight"), F.lit(signed(1 << place))).otherwise(F.lit(0))

    low = F.lit((1 << half) - 1)
    fingerprint = F.lit(0)
    for i in range(half):
        fingerprint = fingerprint.bitwiseOR(bit(F.col(f"v{i}").bitwiseAND(low), i))
        fingerprint = fingerprint.bitwiseOR(bit(F.shiftrightunsigned(f"v{i}", half), i + half))
    return summed.select(*keys, fingerprint.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def block_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """Bit masks of all but ``radius`` of the blocks, one for each choice of blocks."""
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = RADIUS,
                      blocks: int = BLOCKS) -> DataFrame:
    """Every stored fingerprint within ``radius`` bits of each query fingerprint.

    Both have a column ``fingerprint``, one row per value.  At most ``radius`` blocks of two such
    fingerprints differ, so they agree in one of the tables keyed by the other blocks.  Returns
    ``fingerprint`` and ``near``, each pair once: the first table in which two agree reports them.
    """
    masks = block_masks(radius, blocks)
    tables = F.array(*map(F.lit, masks))

    def keyed(prints: DataFrame, name: str) -> DataFrame:
        return prints.select(F.col("fingerprint").alias(name), F.posexplode(tables).alias("at", "mask")) \
            .select(name, "at", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    differ = F.col("fingerprint").bitwiseXOR(F.col("near"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(mask)) == 0, F.lit(i))
                         for i, mask in enumerate(masks)))
    a, b = keyed(queries, "fingerprint"), keyed(stored, "near")
    return a.join(b, (a["at"] == b["at"]) & (a["key"] == b["key"]) & (F.bit_count(differ) <= radius)
                  & (first == a["at"])).select("fingerprint", "near")
