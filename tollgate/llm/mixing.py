"""Mix document sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.columns import set_aside
from tollgate.operators.route import join_small
from tollgate.session import work_root

# Weights of the sources in name order, used again from the start when there are more.
WEIGHTS = (3, 1, 2)
# Words of the whole mix, and the most a source may give, in multiples of the words there are.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20_240
PLAN = ("size", "source_size", "target", "copies")
BLANKS = " \t\n\x0b\f\r"


def word_count(text: str) -> Column:
    """Words between ASCII white space in the whole text; 0 for null."""
    words = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(words != "", F.size(F.split(words, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``size``, one row per document.  The mix is ``share`` times all
    words, divided by weight; sources take the weights in name order, null last.  No target
    exceeds ``most`` times its source: what is above goes to the other sources by weight.  After
    the first sum there is one row per source, so ordering them in one task is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = summed.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # Sources reach their limit in order of room per weight.  One is full if the level that the
    # words left over would reach lies above its own limit.
    roomy = (weighed.withColumn("limit", most * F.col("source_size"))
             .withColumn("room", F.col("limit") / F.col("weight"))
             .withColumn("words", share * F.sum("source_size").over(everywhere))
             .withColumn("full", F.col("room") < (
                 F.col("words") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                 / (F.sum("weight").over(everywhere)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0)))))
    level = ((F.col("words") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everywhere))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere))
    return roomy.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                        .otherwise(F.col("weight") * level).alias("target"))


def plan_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words of its source) and ``copies``;
    columns of these names are replaced.  A source is repeated ``target / source_size`` times:
    each document is taken as many whole times, and once more with the fraction as probability,
    drawn from a hash of its id, so reruns agree.  Repeated rows, and rows without an id, draw
    alike.  Null sources are one source; a source without words is not taken.
    """
    work_root(docs.sparkSession)
    kept = [c for c in docs.columns if c not in PLAN]
    sized = docs.select(*kept, word_count(text).alias("size"))
    targets = source_targets(sized.select(F.col(source).alias("source"), "size"), weights, share,
                             most).withColumnRenamed("source", "mixed_source").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11) / float(1 << 53)
    return join_small(sized, targets, F.col(source).eqNullSafe(F.col("mixed_source"))).select(
        *kept, "size", "source_size", "target",
        (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns as they are."""
    renamed, as_they_were = set_aside(docs, PLAN)
    return (plan_copies(renamed, **options).where("copies > 0")
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(as_they_were))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target and the words taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
