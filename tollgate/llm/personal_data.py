"""Personal data in texts: fixed formats, and weak labelers that learn how far to trust each other.

Everything runs as DataFrame operations.  Several labelers vote on each candidate: it is personal,
it is not, or no opinion.  Expectation-maximisation over the counts of vote patterns finds how
reliable each labeler is, and the resulting probabilities train the classifier of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.spans import apart_from, found_spans, joined
from tollgate.session import work_root

NAME = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "other")
# What else may be personal: longer numbers in groups, and account numbers with a country code.
CANDIDATE = (r"(?<![A-Za-z0-9.+(-])(?:\(?[0-9][0-9().\x20/-]{5,40}[0-9](?![A-Za-z0-9])"
             r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))")
CONTEXT_CHARS = 30
ROUNDS = 40
THRESHOLD = 0.9
# Countries whose account numbers begin with their code.
ACCOUNT_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
PERSONAL_WORDS = (r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax|ssn|social security|"
                  r"passport|iban|account|konto|compte|cuenta|card|born|reach (?:me|us) at|contact)\W*(?:\w+\W+){0,2}$")
OTHER_WORDS = (r"(?i)\b(?:version|v|page|pages|isbn|issn|chapter|section|figure|fig|table|order|invoice|item|no|nr|"
               r"part|serial|population|total|sum|year|years|pp|vol)\W*$")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_spans(text: Column) -> Column:
    """The e-mail addresses, IP addresses, card and phone numbers of a text, by start, then kind.

    A quick test decides which texts are searched at all.
    """
    length = lambda value: F.length(digits(value))
    kinds = (
        (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]+\.[0-9]"),
         lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255)),
        (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"),
         lambda v: length(v).between(12, 19) & F.call_function("luhn_check", digits(v))),
        (PHONE, F.contains(text, F.lit("+")), lambda v: length(v).between(9, 15)))

    def of_kind(place: int, pattern: str, test: Column, holds: Callable[[Column], Column]) -> Column:
        spans = F.when(test, found_spans(text, pattern)).otherwise(F.array())
        return F.transform(F.filter(spans, lambda s: holds(s["value"])), lambda s: F.struct(
            s["start"], F.lit(place).alias("place"), s["end"], s["value"]))

    found = [of_kind(place, *kind) for place, kind in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def votes(value: Column, before: Column) -> list[Column]:
    """The labelers' opinions on a candidate and the text before it: 1 personal, -1 not, 0 none."""

    def vote(personal: Column, other: Column) -> Column:
        return F.when(personal, 1).when(other, -1).otherwise(0)

    number, count = digits(value), F.length(digits(value))
    formats = (rf"^(?:[{NAME}]+@.*|\+[0-9][0-9 ().-]+|\(?[0-9]{{3}}\)?[ .-][0-9]{{3}}[ .-][0-9]{{4}}|"
               r"[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4})$")
    dates = r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}.*|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{2,4}|[0-9]{4}\W+[0-9]{4})$"
    return [
        vote(value.rlike(formats), value.rlike(dates)),
        vote(F.substring(value, 1, 2).isin(ACCOUNT_COUNTRIES) | value.rlike(r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"),
             value.rlike(r"^(?:0|19|20)[0-9]{2}\b")),
        vote(before.rlike(PERSONAL_WORDS), before.rlike(OTHER_WORDS)),
        vote(count.between(12, 19) & F.call_function("luhn_check", number) | value.contains("@"),
             (count < 9) & ~value.contains("@"))]


def candidates(text: Column, known: Column) -> Column:
    """Possible personal data that no fixed format covers."""
    possible = text.rlike(r"[0-9][0-9().\x20/-]{5}|[A-Z]{2}[0-9]{2}")
    runs = F.when(possible, found_spans(text, CANDIDATE)).otherwise(F.array())
    return F.when(F.size(runs) > 0, apart_from(runs, known)).otherwise(runs)


def with_context(text: Column, spans: Column) -> Column:
    """Spans with the text just before them."""
    return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"], F.substring(
        text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
        F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before")))


def reliabilities(patterns: DataFrame, labelers: int, rounds: int = ROUNDS) -> DataFrame:
    """Add ``personal``, the probability that candidates with these votes are personal.

    ``patterns`` has ``votes`` and ``n``, a row per combination of votes, so at most three to the
    power of the labelers.  Each round takes the probabilities under the present reliabilities and
    sets each labeler's reliability to its agreement with them.
    """
    log, exp = F.log, F.exp
    everything = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("all"))
    # Chances of a yes from each labeler that has an opinion, for personal and for other
    # candidates, then the share of personal ones.
    start = F.array(*[F.lit(0.8)] * labelers, *[F.lit(0.2)] * labelers, F.lit(0.5))

    def probability(chances: Column, cast: Column) -> Column:
        odds = log(chances[2 * labelers] / (1 - chances[2 * labelers]))
        for j in range(labelers):
            yes, wrong = chances[j], chances[labelers + j]
            odds += F.when(cast[j] == 1, log(yes / wrong)).when(
                cast[j] == -1, log((1 - yes) / (1 - wrong))).otherwise(0.0)
        return 1 / (1 + exp(-odds))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda done, r: done + value(r))

    def learn(chances: Column, _: Column) -> Column:
        rows = F.transform(F.col("all"), lambda r: F.struct(
            r["votes"].alias("votes"), r["n"].cast("double").alias("n"), probability(chances, r["votes"]).alias("p")))
        # One candidate of each kind is taken as seen beforehand, so no chance becomes 0 or 1.
        share = lambda j, p: (
            (total(rows, lambda r: F.when(r["votes"][j] == 1, r["n"] * p(r)).otherwise(0.0)) + 1)
            / (total(rows, lambda r: F.when(r["votes"][j] != 0, r["n"] * p(r)).otherwise(0.0)) + 2))
        return F.array(*(share(j, lambda r: r["p"]) for j in range(labelers)),
                       *(share(j, lambda r: 1 - r["p"]) for j in range(labelers)),
                       (total(rows, lambda r: r["n"] * r["p"]) + 1) / (total(rows, lambda r: r["n"]) + 2))

    learnt = everything.select("all", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, learn).alias("chances"))
    return learnt.select("chances", F.inline("all")).select(
        "votes", "n", probability(F.col("chances"), F.col("votes")).alias("personal"))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on the labelers' votes: a weight for each yes and each no."""

    weights: tuple[float, ...]
    constant: float

    def probability(self, cast: list[Column]) -> Column:
        score = F.lit(self.constant)
        for vote, yes, no in zip(cast, self.weights[::2], self.weights[1::2]):
            score += F.when(vote == 1, yes).when(vote == -1, no).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def learn_personal(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Train the span classifier on every candidate of all documents.

    The candidates are counted by their votes before they are shuffled, so the rest works on a
    table of at most 81 rows.  Spans of the fixed formats take part as candidates.
    """
    work_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    known = docs.select(whole.alias("text"), fixed_spans(whole).alias("known"))
    every = F.concat(F.transform("known", lambda s: F.struct(s["start"], s["end"], s["value"])),
                     candidates(F.col("text"), F.col("known")))
    rows = known.select(F.explode(with_context(F.col("text"), every)).alias("c")).select("c.*")
    cast = votes(F.col("value"), F.col("before"))
    patterns = rows.select(F.array(*cast).alias("votes")).groupBy("votes").agg(F.count("*").alias("n"))
    judged = reliabilities(patterns, len(cast)).checkpoint()
    if judged.isEmpty():
        return SpanClassifier((0.0,) * 2 * len(cast), -10.0)
    opinions = F.flatten(F.transform("votes", lambda v: F.array((v == 1).cast("double"), (v == -1).cast("double"))))
    examples = judged.select(array_to_vector(opinions).alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("personal")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("personal"))).alias("weight")))).alias("side")
    ).select("features", "side.*").where("weight > 0").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(examples)
    return SpanClassifier(tuple(map(float, model.coefficients)), float(model.intercept))


def find_personal(docs: DataFrame, classifier: SpanClassifier, text: str = "text",
                  into: str = "personal") -> DataFrame:
    """Add the personal data of each whole text, an array of kind, start and end, by start.

    Positions count characters; the end is exclusive.  What has a fixed format always stays; other
    candidates are added when the classifier is sure enough.  A null or empty text has none.
    A column already named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c != into]
    held = F.struct(*kept).alias("row")
    known = docs.select(held, whole.alias("text"), fixed_spans(whole).alias("known"))
    added = F.filter(with_context(F.col("text"), candidates(F.col("text"), F.col("known"))),
                     lambda c: classifier.probability(votes(c["value"], c["before"])) >= THRESHOLD)
    both = F.array_sort(F.concat(
        F.transform("known", lambda s: F.struct(s["start"], s["place"], s["end"])),
        F.transform(added, lambda s: F.struct(s["start"], F.lit(len(KINDS) - 1).alias("place"), s["end"]))))
    names = F.array(*map(F.lit, KINDS))
    return known.select("row.*", F.transform(both, lambda s: F.struct(
        names[s["place"]].alias("kind"), s["start"], s["end"])).alias(into))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each format it has, and where all of it is."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal(docs, learn_personal(docs)).select("doc_id", "personal")
    of_kind = lambda *kinds: F.filter("personal", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(joined(of_kind(*KINDS[:4])).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("personal")).alias("spans"), F.size(of_kind("other")).cast("long").alias("n_other"))
