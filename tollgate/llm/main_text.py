"""The main text of web pages, by a graphical model over the tree of their elements."""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_slices
from tollgate.llm.labelled_pages import MAIN, labelled_page
from tollgate.llm.page_tree import BLOCKS, Node, read_tree

TRAINING_PAGES = 300
STEPS = 150
RATE = 0.1
SHRINK = 1e-4
TAGS = {tag: i for i, tag in enumerate(sorted(BLOCKS))}
# Words in class, id and role that tell what a part is for, one feature per line.
PURPOSES = [re.compile(rf"\b(?:{words})", re.I) for words in (
    r"ad\b|ads\b|advert|banner|promo|sponsor",
    r"nav|menu|breadcrumb|header|masthead|footer|toolbar|pager",
    r"sidebar|widget|related|share|social|tags",
    r"comment|reply|discussion|disqus",
    r"cookie|consent|notice|alert|popup|newsletter|subscri|login|search",
    r"article|content|entry|main|post|body|story|text")]
# Bounds of word counts and of shares, each a feature when passed.
LENGTHS = (1, 4, 10, 25, 60)
N_FEATURES = 1 + len(TAGS) + len(PURPOSES) + len(LENGTHS) + 3


def features(node: Node) -> np.ndarray:
    """What the model knows of a node by itself."""
    row = np.zeros(N_FEATURES)
    row[0] = row[1 + TAGS[node.tag]] = 1
    at = 1 + len(TAGS)
    if node.names:
        names = node.names.replace("_", " ").replace("-", " ")
        row[at:at + len(PURPOSES)] = [p.search(names) is not None for p in PURPOSES]
    at += len(PURPOSES)
    if node.texts:
        text = " ".join(node.texts)
        words = text.count(" ") + 1
        row[at:at + len(LENGTHS)] = [words >= n for n in LENGTHS]
        row[at + len(LENGTHS):] = (node.linked_chars > node.chars / 2, text[-1] in ".!?…:", "." in text)
    return row


@dataclass
class Forest:
    """The nodes of several pages side by side, parents before their children."""

    known: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray  # which of the pair potentials joins a node to its parent

    @functools.cached_property
    def levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])


def forest(trees: list[list[Node]]) -> Forest:
    known: dict[tuple, np.ndarray] = {}

    def row(node: Node) -> np.ndarray:
        if node.texts:
            return features(node)
        key = node.tag, node.names
        if key not in known:
            known[key] = features(node)
        return known[key]

    starts = np.cumsum([0, *map(len, trees)])
    return Forest(np.array([row(node) for tree in trees for node in tree]),
                  np.array([max(node.parent, 0) + start for start, tree in zip(starts, trees) for node in tree]),
                  np.array([node.depth for tree in trees for node in tree]),
                  np.array([int(bool(node.texts)) for tree in trees for node in tree]))


@dataclass
class ContentModel:
    """Weights of the node features, and potentials of parent and child by kind of child."""

    weights: np.ndarray
    pairs: np.ndarray  # kind, label of parent, label of child

    def marginals(self, pages: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each node is content, and that of each label pair with its parent.

        Sum-product on trees: messages go up level by level to the roots, then down again.
        """
        own = np.zeros((len(pages.parents), 2))
        own[:, 1] = pages.known @ self.weights
        joint = self.pairs[pages.kinds]
        up = np.zeros_like(own)
        for level in pages.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(joint[level] + own[level, None], axis=2)
            np.add.at(own, pages.parents[level], up[level])
        # Now own holds a node's evidence and that from below; the rest comes from above.
        total = own.copy()
        edges = np.zeros((len(own), 2, 2))
        for level in pages.levels[1:]:
            parent = total[pages.parents[level]] - up[level]
            pair = parent[:, :, None] + joint[level] + own[level, None]
            total[level] = np.logaddexp.reduce(pair, axis=1)
            edges[level] = np.exp(pair - np.logaddexp.reduce(pair, axis=(1, 2), keepdims=True))
        return np.exp(total[:, 1] - np.logaddexp.reduce(total, axis=1)), edges


def content_labels(nodes: list[Node]) -> np.ndarray:
    """Labels of a marked page: 1 for the smallest part with all main text and what is main in it."""
    main = np.array([any(text.startswith(MAIN) for text in node.texts) for node in nodes], int)
    below = main.copy()
    for i in range(len(nodes) - 1, 0, -1):
        below[nodes[i].parent] += below[i]
    labels = np.zeros(len(nodes))
    whole = max(i for i in range(len(nodes)) if below[i] == main.sum())
    for i in range(whole, len(nodes)):
        labels[i] = i == whole or below[i] > 0 and labels[nodes[i].parent]
    return labels


@functools.cache
def learn_content(pages: int = TRAINING_PAGES, seed: int = 1) -> ContentModel:
    """Fit the model to labelled pages by maximum likelihood."""
    rng = random.Random(seed)
    trees = [read_tree(labelled_page(rng))[0] for _ in range(pages)]
    labels = np.concatenate([content_labels(tree) for tree in trees]).astype(int)
    nodes = forest(trees)
    model = ContentModel(np.zeros(N_FEATURES), np.zeros((2, 2, 2)))
    inner = nodes.depths > 0
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (nodes.kinds[inner], labels[nodes.parents[inner]], labels[inner]), 1)
    weights = [model.weights, model.pairs]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        content, edges = model.marginals(nodes)
        expected = np.stack([edges[inner & (nodes.kinds == kind)].sum(axis=0) for kind in (0, 1)])
        slopes = [(content - labels) @ nodes.known / pages, (expected - seen) / pages]
        for w, slope, mean, square in zip(weights, slopes, means, squares):
            slope += SHRINK * w
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(model: ContentModel, pages: list[str | None]) -> list[str]:
    """The blocks that are more likely content than not, a line for each."""
    read = [read_tree(page or "") for page in pages]
    content = model.marginals(forest([nodes for nodes, _ in read]))[0] > 0.5
    texts, start = [], 0
    for nodes, blocks in read:
        texts.append("\n".join(text for node, text in blocks if content[start + node]))
        start += len(nodes)
    return texts


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each whole page: its article without menus, notices, adverts and such.

    A null or empty page, or one without main text, has an empty text.  All rows and columns stay;
    a column already named ``into`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(learn_content())

    def start() -> Callable[[list[str | None]], list[str]]:
        return functools.partial(main_texts, shared.value)

    return pages.withColumn(into, map_slices(start, "string")(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text and the length of that."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
