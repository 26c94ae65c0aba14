"""Stretches of a text that repeat themselves word for word, and the text without the repeats.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal), at least
four periods and six words long, that cannot be made longer on either side.  Every run of period
``q`` holds two pairs of words ``q`` apart that stand on a grid of step ``2 q``, so a text of n
words has about n log n / 2 places to look at.  Few of them agree for a whole period; those are
extended both ways through :class:`CommonPrefixes`.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column
from tollgate.llm.common_prefixes import STEP, CommonPrefixes

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Grid places held at a time.
GRID_BLOCK = 1 << 18
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, in blocks: multiples of twice the period, for every period."""
    periods = np.arange(1, n // LEAST_PERIODS + 1)
    counts = (n - periods - 1) // (2 * periods) + 1
    ends = np.cumsum(counts)
    first = 0
    while first < len(periods):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GRID_BLOCK, "right")))
        period = np.repeat(periods[first:last], counts[first:last])
        place = np.arange(len(period)) - np.repeat(ends[first:last] - counts[first:last] - before, counts[first:last])
        yield 2 * period * place, period
        first = last


def likely_places(items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid places where the first words agree with those one period on."""
    padded = np.concatenate([items, np.full(STEP, -1)])
    for place, period in grid(len(items)):
        same = items[place] == items[place + period]
        for d in range(1, STEP):
            place, period = place[same], period[same]
            # More than a whole period agrees at the first grid place of a run.
            same = (d > period) | (padded[place + d] == padded[place + period + d])
        yield place[same], period[same]


def find_runs(items: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period."""
    n, found = len(items), np.empty((0, 3), np.int64)
    onward = backward = reach = None
    for place, period in likely_places(items) if n >= LEAST_WORDS else ():
        if reach is not None:
            # What lies two periods deep in a known run is that run again.
            new = reach[place] <= place + 2 * period
            place, period = place[new], period[new]
        if not len(place):
            continue
        onward = onward or CommonPrefixes(items)
        after = onward.at(place, place + period)
        keep = after > period
        place, period, after = place[keep], period[keep], after[keep]
        if not len(place):
            continue
        backward = backward or CommonPrefixes(items[::-1])
        before = np.where(place > 0, backward.at(n - np.maximum(place, 1), n - np.maximum(place, 1) - period), 0)
        start, length = place - before, before + after + period
        keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found = np.unique(np.concatenate([found, np.stack([start, length, period], 1)[keep]]), axis=0)
        # The same stretch also has the multiples of its smallest period.
        first = np.ones(len(found), bool)
        first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found = found[first]
        reach = np.zeros(n, np.int64)
        np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
        reach = np.maximum.accumulate(reach)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> Iterator[bytes]:
    """The words that stay when each run is cut down to its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return itertools.compress(words, np.cumsum(change)[:-1] == 0)


def text_runs(text: str | None) -> dict:
    """Runs and collapsed text of one whole text."""
    # As bytes, a text splits at the six ASCII white-space signs alone.
    words = (text or "").encode().split()
    numbers = defaultdict(itertools.count().__next__)
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return {"runs": [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
            "collapsed": b" ".join(collapse(words, runs) if len(runs) else words).decode()}


def collapse_repeats(docs: DataFrame, text: str = "text", runs: str = "runs",
                     collapsed: str = "collapsed") -> DataFrame:
    """Add every run of repeated words in each whole text, and the text with each cut to one period.

    ``runs`` lists start and length in words, numbered from 0, and the period.  A word goes if any
    run holds it after that run's first period.  A null or empty text has no runs and collapses to
    an empty text.  All rows and other columns stay; columns already named like the new ones are
    replaced.
    """
    fresh = "_repeats"
    while fresh in docs.columns:
        fresh += "_"
    found = docs.withColumn(fresh, map_column(lambda: text_runs, f"struct<{FOUND}>")(F.col(text)))
    return found.withColumns({runs: F.col(fresh)["runs"], collapsed: F.col(fresh)["collapsed"]}).drop(fresh)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: how many runs, the one with most periods, and digests of runs and collapsed text.

    Takes ``doc_id`` and the columns of :func:`collapse_repeats`.  Of equally periodic runs the one
    that starts first counts, then the one with the smallest period.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(
        r["length"] * top["period"] > top["length"] * r["period"], r).otherwise(top))
    hashed = lambda value: F.sha2(value.cast("binary"), 256)
    return (found.withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.col("_best")["start"].alias("start"), F.col("_best")["length"].alias("length"),
                    F.col("_best")["period"].alias("period"),
                    F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
                    hashed(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")).alias("runs_sha256"),
                    hashed(F.col("collapsed")).alias("collapsed_sha256")))
