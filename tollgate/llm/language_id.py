"""Language identification by compression: the language whose text helps most wins."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column, set_aside

# Labelled documents sampled per language, and characters read of each, to make a dictionary.
SAMPLE_DOCS = 500
SAMPLE_CHARS = 2_000
DICTIONARY_BYTES = 250_000
LEVEL = 12
# Bytes compressed at a time, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 16_000
# Shorter texts are repeated up to this length; a block below it would be stored as it is.
LEAST_BYTES = 128
# A prediction is rejected unless the best size is smaller than the second by this share.
LEAST_MARGIN = 0.005
UNKNOWN = "und"
PREDICTION = ("lang_pred", "score", "rejected")
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Sample text of each language, the most frequent language first."""

    samples: dict[str, bytes]


def letters(text: str | None) -> bytes:
    """The lower-case words of a text without digits and signs; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def sample_documents(known: DataFrame, different: dict[str, int], doc_id: str = "doc_id", text: str = "text",
                     lang: str = "lang") -> DataFrame:
    """Language, beginning and hash of about ``SAMPLE_DOCS`` different documents per language.

    ``different`` says how many each language has.  They are chosen by a hash of id and text, so
    neither missing ids nor repeated rows make the sample larger.
    """
    share = F.coalesce(*(F.when(F.col(lang) == k, F.lit(SAMPLE_DOCS / n)) for k, n in different.items()))
    place = F.xxhash64(doc_id, text)
    return known.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < share).select(
        F.col(lang).alias("lang"), F.substring(text, 1, SAMPLE_CHARS).alias("sample"), place.alias("place")) \
        .dropDuplicates(["lang", "place"])


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageModel:
    """Dictionaries from documents with a known language.

    All labelled documents are counted; about ``SAMPLE_DOCS`` different ones per language are
    read.  Rows without text or language teach nothing.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = known.groupBy(F.col(lang).alias("lang")).agg(
        F.count("*").alias("count"), F.approx_count_distinct(F.xxhash64(doc_id, text)).alias("different")) \
        .orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return LanguageModel({})
    rows = sample_documents(known, {r["lang"]: r["different"] for r in counts}, doc_id, text, lang).collect()
    samples = {r["lang"]: bytearray() for r in counts}
    for language, sample, _ in sorted(rows, key=lambda r: (r["place"], r["sample"])):
        if len(samples[language]) < DICTIONARY_BYTES:
            samples[language] += letters(sample) + b"\n"
    return LanguageModel({k: bytes(v) for k, v in samples.items() if len(v) > 8})


def classifier(model: LanguageModel) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from text to language, score and whether the prediction is rejected."""
    encoders = {}
    for language, sample in model.samples.items():
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(sample), write_content_size=False,
            write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        encoders[language] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings).compress

    def classify(text: str | None) -> tuple[str, float, bool]:
        data = letters(text)
        if not data or not encoders:
            return UNKNOWN, 0.0, True
        data *= -(-LEAST_BYTES // len(data)) if len(data) < LEAST_BYTES else 1
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {k: sum(len(encode(block)) for block in blocks) for k, encode in encoders.items()}
        best = min(sizes, key=sizes.get)
        second = min((v for k, v in sizes.items() if k != best), default=len(data))
        margin = max(0.0, 1 - sizes[best] / second)
        return best, margin, margin < LEAST_MARGIN

    return classify


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` for each whole text; columns so named go.

    The text is compressed once per language, with a sample of that language as the dictionary;
    the smallest result wins, the more frequent language on ties.  ``score`` is the share by which
    it is smaller than the second, from 0 to 1.  A text that is null or has no letter is ``und``
    with score 0.  It is rejected, and so is a narrow win.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[str | None], dict]:
        classify = classifier(shared.value)
        return lambda value: dict(zip(PREDICTION, classify(value)))

    kept = [c for c in docs.columns if c not in PREDICTION]
    predict = map_column(start, "struct<lang_pred: string, score: double, rejected: boolean>")
    return docs.select(*kept, predict(text).alias("found")).select(*kept, "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that is kept for measuring and never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, columns as they are.

    Learns from the documents that name their language; a missing language is filled in.
    """
    renamed, as_they_were = set_aside(docs, PREDICTION)
    found = identify_languages(renamed, learn_languages(docs.where(~held_out())))
    return found.where("not rejected").withColumn("lang", F.coalesce("lang", "lang_pred")).select(as_they_were)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: predicted language and score, learnt from four fifths of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                                  "score", "rejected")
