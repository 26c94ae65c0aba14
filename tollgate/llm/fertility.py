"""Quality rules from how well public tokenizers fit a text."""

from __future__ import annotations

import functools
import os
import unicodedata
from collections import Counter
from collections.abc import Callable

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column
from tollgate.operators.route import join_small
from tollgate.session import work_root

TOKENIZER = "piece_bpe_32k.model"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# A band reaches from the median this many times as far as the spread on that side, and no less
# than this far.  Short texts vary more, so for n words it is wider by NOISE / sqrt(n).
REACH = 4.0
LEAST_REACH = {"chars_per_token": 0.25, "byte_share": 0.05, "token_entropy": 1.5}
NOISE = {"chars_per_token": 2.0, "byte_share": 0.5, "token_entropy": 10.0}
# Languages with fewer texts have no band of their own.
LEAST_TEXTS = 30
COUNTS = "script: string, n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long"


@functools.lru_cache(maxsize=4)
def read_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file's content, built once per Python worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, window, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True,
                                  return_counts=True)
    repeated = np.zeros(len(words), bool)
    for shift in range(3):
        repeated[shift:len(words) - 2 + shift] |= counts[window] > 1
    return int(repeated.sum())


@functools.lru_cache(maxsize=1 << 16)
def script_of_letter(letter: str) -> str:
    """The script that a letter's Unicode name starts with, such as LATIN; empty for other signs."""
    return unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""


def main_script(text: str) -> str:
    """The script of most letters of a text."""
    if text.isascii():
        return "LATIN"
    scripts: Counter[str] = Counter()
    for letter, count in Counter(text).items():
        scripts[script_of_letter(letter)] += count
    del scripts[""]
    return max(scripts, key=lambda s: (scripts[s], s), default="LATIN")


def text_counts(text: str, words: list[bytes]) -> dict[str, int]:
    """Main script, words, their characters, symbols, lines seen before, and repeated words of a text."""
    seen, copies = set(), 0
    for line in text.split("\n"):
        if line in seen:
            copies += 1
        elif not line.isascii() or line.strip(" \t\r\x0b\f"):
            seen.add(line)
    blanks = sum(text.count(c) for c in " \t\n\x0b\f\r")
    return {"script": main_script(text), "n_words": len(words), "word_chars": len(text) - blanks,
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": copies,
            "n_repeat_words": repeated_words(words)}


def fit_of(pieces: sentencepiece.SentencePieceProcessor) -> Callable[[list[bytes]], dict[str, float]]:
    """A function from the words of a text to how well the vocabulary fits them."""
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])

    def fit(words: list[bytes]) -> dict[str, float]:
        text = b" ".join(words).decode()
        ids = np.array(pieces.encode(text, num_threads=1), np.int32)
        if not len(ids):
            return dict.fromkeys(MEASURES, 0.0)
        counts = np.bincount(ids)
        shares = counts[counts > 0] / len(ids)
        return {"chars_per_token": len(text) / len(ids), "byte_share": float(is_byte[ids].mean()),
                "token_entropy": float(-(shares * np.log2(shares)).sum())}

    return fit


def measure_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add the main script, counts of words, symbols and repeats, and the three measures of fit, per whole text.

    ``chars_per_token`` is the length of the average token, ``byte_share`` the share of tokens
    that stand for single bytes the vocabulary lacks, ``token_entropy`` the bits per token of the
    text's own distribution.  All are 0 for a null text or one without words.  Columns so named
    are replaced.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable[[str | None], dict]:
        fit = fit_of(read_pieces(shared.value))

        def measure(text: str | None) -> dict:
            words = (text or "").encode().split()
            return text_counts(text or "", words) | fit(words)

        return measure

    fields = f"struct<{COUNTS}, " + ", ".join(f"{m}: double" for m in MEASURES) + ">"
    names = [part.split(":")[0].strip() for part in COUNTS.split(",")] + [*MEASURES]
    kept = [c for c in docs.columns if c not in names]
    return docs.select(*kept, map_column(start, fields)(text).alias("measured")).select(*kept, "measured.*")


def middle(value: Column) -> Column:
    """The median of a group, halfway between the middle two values of an even number."""
    return (F.percentile_approx(value, 0.5, 1000) - F.percentile_approx(-value, 0.5, 1000)) / 2


def language_bands(measured: DataFrame, group: str, source: str) -> DataFrame:
    """The accepted range of each measure per language, from all texts long enough to judge.

    Each source has one vote, however many texts it holds, so one source of junk among three or
    more does not widen a band.  The middle is the median of the sources' medians.  The spread is the
    larger of the median distance to a source's own quartile and the median distance of the
    sources from the middle.  A language with few texts gets the range that the other languages
    of its script span together, or all languages if the script has none.  One row per language.
    """
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES]
    sources = measured.groupBy(F.col(group).alias("band_of"), source).agg(*quartiles, F.count("*").alias("n")).checkpoint()
    middles = sources.groupBy(F.col("band_of").alias("middle_of")).agg(
        *(middle(F.col(m)[1]).alias(f"{m}_middle") for m in MEASURES))
    same = F.col("band_of").eqNullSafe(F.col("middle_of"))

    def edge(m: str, side: int) -> Column:
        own = middle(F.abs(F.col(m)[1 + side] - F.col(m)[1]))
        between = middle(F.abs(F.col(m)[1] - F.col(f"{m}_middle")))
        return F.first(f"{m}_middle") + side * F.greatest(REACH * own, REACH * between, F.lit(LEAST_REACH[m]))

    sides = {f"{m}_{name}": (m, side) for m in MEASURES for side, name in ((-1, "low"), (1, "high"))}
    bands = join_small(sources, middles, same).groupBy("band_of").agg(
        F.sum("n").alias("n"), F.struct(*(edge(*sides[e]).alias(e) for e in sides)).alias("own"))
    scripts = measured.groupBy(F.col(group).alias("script_of")).agg(F.mode("script", True).alias("script"))
    bands = bands.join(scripts, F.col("band_of").eqNullSafe(F.col("script_of"))).checkpoint()
    span = F.struct(*((F.min if side < 0 else F.max)(f"own.{e}").alias(e) for e, (_, side) in sides.items()))
    frequent = bands.where(F.col("n") >= LEAST_TEXTS)
    spans = bands.join(frequent.groupBy("script").agg(span.alias("of_script")), "script", "left").join(
        F.broadcast(frequent.agg(span.alias("of_all"))))
    band = F.when(F.col("n") >= LEAST_TEXTS, F.col("own")).otherwise(F.coalesce(
        "of_script", F.when(F.col(f"of_all.{next(iter(sides))}").isNotNull(), F.col("of_all")), "own"))
    return spans.select("band_of", band.alias("band")).select("band_of", "band.*")


def judge_texts(docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang",
                doc_id: str = "doc_id", source: str | None = None) -> DataFrame:
    """Counts, measures and verdict for each document, by id.

    ``base_failed`` marks texts with fewer than 50 words or with most words in repeated passages.
    ``kept`` is true if the text passes that and each measure lies within the band of its language;
    a missing language is one of its own.  ``source`` names the column that says where a document
    is from; without it all are from one source.  Repeated rows give repeated rows.
    """
    work_root(docs.sparkSession)
    measured = measure_texts(docs.select(F.col(doc_id), F.col(lang).alias("language"), F.col(text).alias("text"),
                                         (F.col(source) if source else F.lit("")).alias("origin")), model_file).drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).checkpoint()
    bands = language_bands(measured.where("not base_failed"), "language", "origin").checkpoint()
    judged = join_small(measured, bands, F.col("language").eqNullSafe(F.col("band_of")), "left")
    wider = F.sqrt(F.greatest("n_words", F.lit(1)))
    fits = functools.reduce(Column.__and__, (
        F.col(m).between(F.col(f"{m}_low") - NOISE[m] / wider,
                         F.col(f"{m}_high") + NOISE[m] / wider) for m in MEASURES))
    return judged.select(*measured.columns, (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word and repeat counts, tokenizer fit, and whether it is fit for training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    judged = judge_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), source="source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *MEASURES)
