"""Word-level byte-pair merging, as a public tokenizer file describes it.

The file is the JSON of a lower-casing tokenizer with word ends: text is put in
NFC, split into letters, single digits and runs of other signs, written as bytes,
and merged within each piece.  White space is dropped.  The tokens of a piece do not
depend on its neighbours, so they can be remembered.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Pieces remembered per Python worker, in each of two generations.
REMEMBERED_PIECES = 150_000
# Bits for the second id in the key of a pair of ids.
PAIR_BITS = 20
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Merge ranks and vocabulary of one tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        self.ranks = {vocab[a] << PAIR_BITS | vocab[b]: rank
                      for rank, (a, b) in enumerate(model["merges"])}
        self.made = [vocab[a + b] for a, b in model["merges"]]
        self.bytes = [vocab[c] for c in byte_characters()]
        self.last_bytes = [vocab[c + model["end_of_word_suffix"]] for c in byte_characters()]
        self.special_text = regex.compile(
            "(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None

    def parts(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """Special tokens by id, and the pieces of each stretch of text between them."""
        split = self.special_text.split(text) if self.special_text and "<" in text else [text]
        for part in split:
            if part in self.special:
                yield self.special[part], []
            else:
                # Letters are lowered one by one, so a final sigma stays a plain sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield None, PIECES.findall(part)

    def symbols(self, piece: str) -> list[int]:
        """The starting symbols of a piece: one per byte, the last with the word end."""
        data = piece.encode()
        return [self.bytes[b] for b in data[:-1]] + [self.last_bytes[data[-1]]]

    def merge(self, symbols: list[int]) -> tuple[list[int], list[int], int]:
        """Merge the lowest-ranked neighbours until none is left.

        The symbols form a doubly linked list; a heap holds the possible merges by
        rank, then position.  An entry whose symbols have changed since is stale and is
        skipped.  Returns the symbols, the links to each next one and the number of merges.
        """
        end, rank_of = len(symbols), self.ranks.get
        heap = [rank * end + i for i in range(end - 1)
                if (rank := rank_of(symbols[i] << PAIR_BITS | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merged = 0
        while heap:
            rank, i = divmod(heapq.heappop(heap), end)
            j = after[i]
            if j == end or rank_of(symbols[i] << PAIR_BITS | symbols[j]) != rank:
                continue
            made = symbols[i] = self.made[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            merged += 1
            if k < end:
                before[k] = i
                if (rank := rank_of(made << PAIR_BITS | symbols[k])) is not None:
                    heapq.heappush(heap, rank * end + i)
            if (h := before[i]) >= 0 and (
                    rank := rank_of(symbols[h] << PAIR_BITS | made)) is not None:
                heapq.heappush(heap, rank * end + h)
        return symbols, after, merged


class Remembered(dict):
    """What ``make`` returns per piece.  When full, only pieces used since the last time stay."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, piece: str):
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        made = self.older.get(piece)
        if made is None:
            made = self.make(piece)
        self[piece] = made
        return made


def share_file(spark: SparkSession, path: str) -> Broadcast[str]:
    """Send a vocabulary file, a few MB whatever the corpus, to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=4)
def read_bpe(spec: str) -> WordBpe:
    """The tokenizer of a file's content, built once per Python worker."""
    return WordBpe(spec)
