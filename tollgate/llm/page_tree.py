"""The block elements of an HTML page as a tree, with the text that each holds."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Comments, elements whose content is not shown text, tags, and declarations.  Of the elements that
# hide their content, only those of drawings and formulas can be closed in their own tag.
# A quote opens a value only right after the equals sign; elsewhere it is part of a name or value.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?!(?:svg|annotation|annotation-xml)(?=[\s/]){ATTRIBUTES}(?<=/)>)"
    r"(script|style|title|template|textarea|noscript|iframe|svg|annotation|annotation-xml|object|canvas|audio|video)"
    r"(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
# Markup that the page's end cuts off.  Once ended, it is searched once, not again from every sign in it.
UNENDED = re.compile(r"<[a-z/!?]", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset(["hr"])
# Elements that end when one of the same kind starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Node:
    """One block element: its place in the tree, its names and what it holds itself."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    chars: int = 0
    linked_chars: int = 0
    texts: list[str] = field(default_factory=list)


def read_tree(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Nodes in page order, parents first, and the text blocks as (node, text) in page order.

    White space in a block becomes single spaces and character references are decoded.  Missing
    end tags are put in where the next element implies them.
    """
    if UNENDED.search(page, page.rfind(">") + 1):
        page += ">"
    nodes = [Node("html", -1, 0)]
    blocks: list[tuple[int, str]] = []
    open_nodes, pieces, links, at = [0], [], 0, 0

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            nodes[open_nodes[-1]].texts.append(text)
            blocks.append((open_nodes[-1], text))

    def add_text(text: str) -> None:
        if text:
            pieces.append(html.unescape(text) if "&" in text else text)
            node = nodes[open_nodes[-1]]
            node.chars += len(text)
            node.linked_chars += len(text) * (links > 0)

    for found in MARKUP.finditer(page):
        add_text(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            links = 0 if found[2] else 1
        elif tag == "br":
            pieces.append("\n")
        elif tag not in BLOCKS:
            continue
        elif found[2]:
            end_block()
            place = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == tag), 0)
            if place:
                del open_nodes[place:]
        else:
            end_block()
            ended = ENDED_BY.get(tag, ())
            while nodes[open_nodes[-1]].tag == "p" or nodes[open_nodes[-1]].tag in ended:
                open_nodes.pop()
            names = " ".join(x.strip("\"'") for x in NAMES.findall(found[4])).lower() if found[4] else ""
            nodes.append(Node(tag, open_nodes[-1], len(open_nodes), names))
            if tag not in EMPTY:
                open_nodes.append(len(nodes) - 1)
    add_text(page[at:])
    end_block()
    return nodes, blocks
