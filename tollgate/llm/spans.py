"""Spans of a text as columns: arrays of structs with kind, start and end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """Spans written as kind:start:end, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def let(values: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a struct of values, each worked out once and not again per array element."""
    return F.transform(F.array(F.struct(*(value.alias(name) for name, value in values.items()))), use)[0]


def running_sums(numbers: Column) -> Column:
    """For each number of an array, the sum up to it, by adding neighbours 1, 2, 4 and so on apart."""
    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))))
    return F.aggregate(steps, numbers, lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(
        F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def count_less(ascending: Column, limit: Column) -> Column:
    """How many numbers of an ascending array are less than a limit, by halving."""
    steps = F.sequence(F.length(F.bin(F.size(ascending))), F.lit(0), F.lit(-1))

    def add(found: Column, k: Column) -> Column:
        more = found + F.call_function("shiftleft", F.lit(1), k)
        return F.when(F.get(ascending, more - 1) < limit, more).otherwise(found)

    return F.aggregate(steps, F.lit(0), add)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    sorted_ends = lambda name: F.array_sort(F.transform(others, lambda s: s[name]))
    # A span that ends before another begins also starts before that one ends; any more starts overlap.
    return let({"spans": spans, "starts": sorted_ends("start"), "ends": sorted_ends("end")}, lambda x: F.filter(
        x["spans"], lambda s: count_less(x["starts"], s["end"]) == count_less(x["ends"], s["start"] + 1)))


def found_spans(text: Column, pattern: str) -> Column:
    """Every match of a pattern from left to right, without overlaps.

    Start and end count characters, the end is exclusive.  The places follow from the lengths of
    the matches and of the text between them.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(
        value.alias("value"), (F.length(gap) + F.length(value)).alias("length"))), lambda p: p["value"].isNotNull())
    ends = let({"pieces": pieces}, lambda x: F.zip_with(
        x["pieces"], running_sums(F.transform(x["pieces"], lambda p: p["length"])), lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"))))
    return ends
