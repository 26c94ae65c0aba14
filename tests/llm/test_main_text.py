"""Main text of pages set aside, of odd pages, and the model's sums; pages are made up for the test."""

import itertools
import random
import time

import numpy as np
import pytest

from tollgate.llm import main_text as mt
from tollgate.llm.labelled_pages import MAIN, labelled_page
from tollgate.llm.page_tree import read_tree


@pytest.fixture(scope="module")
def model():
    return mt.learn_content()


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    parents, depths = np.array([0, 0, 1, 1, 0, 4, 6, 6]), np.array([0, 1, 2, 2, 1, 2, 0, 1])
    nodes = mt.Forest(rng.normal(size=(8, mt.N_FEATURES)), parents, depths, rng.integers(0, 2, 8))
    model = mt.ContentModel(rng.normal(size=mt.N_FEATURES) / 5, rng.normal(size=(2, 2, 2)))
    total, content, pairs = 0.0, np.zeros(8), np.zeros((8, 2, 2))
    for labels in itertools.product((0, 1), repeat=8):
        score = sum(model.weights @ nodes.known[i] for i in range(8) if labels[i])
        score += sum(model.pairs[nodes.kinds[i], labels[parents[i]], labels[i]] for i in range(8) if depths[i])
        total += np.exp(score)
        content += np.exp(score) * np.array(labels)
        for i in range(8):
            pairs[i, labels[parents[i]], labels[i]] += np.exp(score) * (depths[i] > 0)
    found, edges = model.marginals(nodes)
    assert np.allclose(found, content / total) and np.allclose(edges, pairs / total)


def test_pages_set_aside(model):
    rng = random.Random(77)
    pages = [labelled_page(rng) for _ in range(300)]
    expected = ["\n".join(t[1:] for _, t in read_tree(page)[1] if t.startswith(MAIN)) for page in pages]
    found = mt.main_texts(model, [page.replace(MAIN, "") for page in pages])
    assert sum(a == b for a, b in zip(found, expected)) >= 0.9 * len(pages)


def test_odd_markup(spark):
    text = "A long enough sentence stands here, so that it is clearly text. And one more."
    pages = [
        None, "", "<", "<!-- only a comment", "<script>if (a < b) '</p>'",
        f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Caf&eacute; &amp; t&#101;a</h1><p><b>{text}<br>"
        f"<p> One \n <i>two</i>three&nbsp;four. {text}</p><p>{text}</article><footer>&copy; Someone</footer>",
        "<article>" + f"<p>{text}</p>" * 20_000 + "</article>", "<div>" * 3_000 + text]
    docs = spark.createDataFrame([(i, p, i) for i, p in enumerate(pages)], "page_id int, html string, text int")
    found = [r.text for r in mt.extract_text(docs).orderBy("page_id").collect()]
    assert found[:5] == [""] * 5
    assert found[5] == f"Café & tea\n{text}\nOne twothree four. {text}\n{text}"
    assert found[6] == "\n".join([text] * 20_000)
    assert mt.extract_text(docs.limit(0)).count() == 0


@pytest.mark.parametrize("markup, shown", [
    ("<svg class='icon' aria-label='a > b'/>", ""), ("<svg/>", ""), ("<svg><text>drawn</text></svg>", ""),
    ("<video-js id=v></video-js>", ""), ("<audio-player src='a'>Listen</audio-player>", "Listen"),
    ("<video src=v>No video</video>", ""), ("<math/>", ""),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x = 2</annotation></math>", "x=2")])
def test_text_after_embedded_elements_stays(model, markup, shown):
    text = "A long enough sentence stands here, so that it is clearly text. And one more."
    page = f"<body><article><p>{text}</p><p>{text} {markup} {text}</p><p>{text}</p></article></body>"
    assert mt.main_texts(model, [page]) == ["\n".join([text, " ".join(f"{text} {shown} {text}".split()), text])]


@pytest.mark.parametrize("tag", ["p class=a title=it's", 'p class="a""', "p title='a > b'", "p data-x = \"1>2\" b=c'd"])
def test_quotes_in_tags(model, tag):
    text = "A long enough sentence stands here, and it isn't short. And one more."
    page = f"<body><article><p>{text}</p><{tag}>{text}</p><p>{text}</p></article></body>"
    assert mt.main_texts(model, [page]) == ["\n".join([text] * 3)]


@pytest.mark.parametrize("markup", ["<p class=x ", "<svg a=\"", "<!-- ", "<script ", "<a b=\"c"])
def test_unclosed_markup_is_read_once(markup):
    page = "<p>Text.</p>" + markup * (1_000_000 // len(markup))
    start = time.monotonic()
    assert [text for _, text in read_tree(page)[1]][0] == "Text."
    assert time.monotonic() - start < 20


def test_stored_pages(spark, sf001):
    """Most pages mark their article, which is then exactly what is taken."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()
    found = {r.page_id: r for r in mt.page_texts(spark, sf001).collect()}
    assert len(found) == len(pages)
    assert all(r.n_chars == len(r.text) for r in found.values())
    marked = [p for p in pages if p.html and p.html.count("<article") == 1]
    right = 0
    for page in marked:
        nodes, blocks = read_tree(page.html)
        inside = {i for i, node in enumerate(nodes) if node.tag == "article"}
        for i, node in enumerate(nodes):
            if node.parent in inside:
                inside.add(i)
        right += found[page.page_id].text == "\n".join(text for i, text in blocks if i in inside)
    assert right >= 0.9 * len(marked)
