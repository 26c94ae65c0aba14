"""Find and remove credentials in texts: fixed patterns, and a character network for the rest."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.character_net import CharacterNet, train, windows
from tollgate.llm.columns import map_column
from tollgate.llm.spans import joined

ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# What else may be a credential: a long run of its characters with digits and letters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
                       r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "other")
# Documents whose findings are sampled for training, findings taken of each, and rows taken in all.
SAMPLE_DOCS = 6_000
FINDINGS_PER_DOC = 20
SAMPLE_ROWS = 12_000
# Made-up values per kind that show the network other alphabets and harmless look-alikes.
MADE_UP = 2_000
REPLACEMENT = "[secret]"
SPANS = "array<struct<kind: string, start: long, end: long, probability: double>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, each kind from left to right without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def other_candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Runs that may be credentials and that no pattern covers."""
    covers = sorted((start, end) for _, start, end in known)
    found, at, covered = [], 0, 0
    for run in CANDIDATE.finditer(text):
        while at < len(covers) and covers[at][0] < run.end():
            covered = max(covered, covers[at][1])
            at += 1
        if covered <= run.start():
            found.append(("other", *run.span()))
    return found


def identifier(rng: random.Random) -> str:
    """A value that looks random but names a thing: a UUID, a hardware address or a time with a number."""
    groups = rng.choice(((8, 4, 4, 4, 12), (8, 4, 4, 4, 12), (2,) * 6, (2,) * 8))
    value = "-".join("".join(rng.choices(string.hexdigits[:16], k=k)) for k in groups)
    if rng.random() < 0.2:
        value = (f"20{rng.randrange(100):02}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}T{rng.randrange(24):02}"
                 f"-{rng.randrange(60):02}-{rng.randrange(60):02}Z-{rng.randrange(10**6)}")
    return value.upper() if rng.random() < 0.3 else value


def made_up_findings(contexts: list[str], rng: random.Random) -> list[tuple[str, tuple[int, int], int]]:
    """Labelled values put into harmless text: random strings, and words, paths, numbers and identifiers."""
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_uppercase + string.digits, string.hexdigits[:16], string.hexdigits[:16].upper(),
                 string.ascii_letters + string.digits + "_-", string.ascii_letters + string.digits + "_-")
    words = [w for c in contexts for w in re.findall("[A-Za-z]{3,}", c)] or ["word"]
    made = []
    for i in range(2 * MADE_UP):
        if secret := i % 2:
            value = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(20, 56)))
        elif i % 8 == 0:
            value = rng.choice(("", "", "id-", "urn/uuid/", rng.choice(words) + "_")) + identifier(rng)
        else:
            value = rng.choice(("-", "_", "/", "", "=")).join(
                rng.choice((rng.choice(words), rng.choice(words), str(rng.randrange(10 ** rng.randrange(1, 9)))))
                for _ in range(rng.randrange(3, 8)))
        context = rng.choice(contexts) if contexts else ""
        cut = rng.randrange(len(context) + 1)
        before = context[:cut] + " " + rng.choice(("", "", "key ", "Bearer ", '"', "id=", "/")) * (i % 3 > 0)
        whole, start, end = before + value + " " + context[cut:], len(before), len(before) + len(value)
        # A scan may see a longer run, such as one with "id=" in front.
        seen = [(a, b) for _, a, b in other_candidates(whole, pattern_spans(whole)) if a < end and start < b]
        made.append((whole, seen[0] if seen else (start, end), secret))
    return made


def sample_findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``SAMPLE_ROWS`` pattern findings and text beginnings (of kind ``plain``).

    They come from about ``SAMPLE_DOCS`` different documents, chosen by a hash of id and text, and
    are those with the smallest hashes.  No document gives more than ``FINDINGS_PER_DOC`` findings.
    """
    place = F.xxhash64(doc_id, text)
    different = docs.agg(F.approx_count_distinct(place)).first()[0]

    def labelled(value: str | None) -> list[dict]:
        value = value or ""
        known = pattern_spans(value)
        if len(known) > FINDINGS_PER_DOC:
            known = random.Random(len(value)).sample(known, FINDINGS_PER_DOC)
        return [{"around": value[max(0, a - 30):a + 60], "start": min(a, 30), "size": b - a, "kind": kind}
                for kind, a, b in known] + [{"around": value[:90], "start": 0, "size": 0, "kind": "plain"}]

    kinds = "array<struct<around: string, start: int, size: int, kind: string>>"
    chosen = docs.select(F.col(text).alias("text"), place.alias("place")).where(
        F.shiftrightunsigned("place", 11) / float(1 << 53) < SAMPLE_DOCS / max(different, 1)).dropDuplicates(["place"])
    return chosen.select(F.explode(map_column(lambda: labelled, kinds)("text")).alias("found")) \
        .select("found.*").orderBy(F.xxhash64("around", "start", "size", "kind")).limit(SAMPLE_ROWS)


def learn_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> CharacterNet:
    """Train the network on labelled findings.

    Findings of the fixed patterns in a sample of the documents are examples.  Other long runs
    there may be credentials or not, so they teach nothing.  Made-up values add other alphabets
    and harmless look-alikes; those that no pattern finds set the threshold.
    """
    rows = sample_findings(docs, doc_id, text).collect()
    rows.sort(key=lambda r: (r.around, r.start, r.size, r.kind))
    examples = [(r.around, (r.start, r.start + r.size), 1) for r in rows if r.kind != "plain"]
    contexts = [CANDIDATE.sub(" ", r.around) for r in rows if r.kind == "plain" and r.around]
    made = made_up_findings(contexts, random.Random(1))
    judged = [False] * len(examples) + [
        ("other", *span) in other_candidates(whole, pattern_spans(whole)) for whole, span, _ in made]
    texts, spans, labels = zip(*examples, *made)
    return train(windows(texts, spans), np.array(labels, float), np.array(judged))


def scanner(net: CharacterNet) -> Callable[[str | None], list[dict]]:
    """A function from a whole text to its findings, by start and then kind."""

    def scan(text: str | None) -> list[dict]:
        known = pattern_spans(text or "")
        spans = known + other_candidates(text or "", known)
        if not spans:
            return []
        scores = net.score(text, [s[1:] for s in spans])
        found = [(start, KINDS.index(kind), end, score) for (kind, start, end), score in zip(spans, scores)
                 if kind != "other" or score >= net.threshold]
        return [{"kind": KINDS[k], "start": a, "end": b, "probability": p} for a, k, b, p in sorted(found)]

    return scan


def find_secrets(docs: DataFrame, net: CharacterNet, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the credentials found in each whole text, an array of kind, start, end and probability.

    Positions count characters; the end is exclusive.  Pattern findings always stay, with the
    network's probability beside them; other candidates are findings from its threshold on.  A
    null or empty text has none.  A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return docs.withColumn(into, map_column(lambda: scanner(shared.value), SPANS)(F.col(text)))


def remove_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every credential replaced by a mark, columns as they are.

    Overlapping findings get one mark.  ``n_chars`` follows the text; a null text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs))

    def start() -> Callable[[str | None], str | None]:
        scan = scanner(shared.value)

        def clean(text: str | None) -> str | None:
            parts, done = [], 0
            for found in scan(text):
                if found["start"] >= done:
                    parts += [text[done:found["start"]], REPLACEMENT]
                done = max(done, found["end"])
            return "".join([*parts, text[done:]]) if parts else text

        return clean

    cleaned = docs.withColumn("text", map_column(start, "string")(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: credentials found by each pattern, and all with their places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_secrets(docs)).drop("text")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(of_kind(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), F.size(of_kind("other")).cast("long").alias("n_other"))
