"""Find passages of benchmark questions and answers inside documents.

Every ten consecutive words of a benchmark item form a window. One Aho-Corasick
automaton over the windows reads each document once, word by word; the hit words
are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import alnum_word_spans, alnum_words
from quotelake.session import checkpoint_root

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text that one automaton holds (about 1.5 million words).
AUTOMATON_BYTES = 8_000_000

FOUND = "struct<n_words:bigint,n_hit:bigint,words:array<struct<first:bigint,last:bigint>>," \
        "chars:array<struct<first:bigint,last:bigint>>,items:array<string>>"
_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("words", pa.list_(_SPAN)),
                    ("chars", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


class Matcher:
    """The automaton over the windows of some items, given as (item id or None, text)."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        self.codes: dict[bytes, int] = {}
        for item, text in items:
            words = tuple(self.codes.setdefault(w, len(self.codes) + 1) for w in alnum_words(text))
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners[words[at:at + window]].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, own in owners.items():
            self.automaton.add_word(words, (len(words), own))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (first, last + 1) of every window that occurs, and the items they belong to."""
        ranges, items = [], set()
        if words and not self.empty:
            code = self.codes.get
            for end, (length, own) in self.automaton.iter(tuple([code(w, 0) for w in words])):
                ranges.append((end + 1 - length, end + 1))
                items |= own
        return ranges, items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges that touch or overlap."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _char_ranges(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges as code point offsets of the original text."""
    spans, out, byte, char = alnum_word_spans(text), [], 0, 0
    for first, last in ranges:
        at = []
        for edge in (spans[first][0], spans[last - 1][1]):
            char += len(text[byte:edge].decode())
            byte = edge
            at.append(char)
        out.append({"first": at[0], "last": at[1]})
    return out


def _scanner(items, window: int):
    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = Matcher(items.value, window)
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                text, before = text.as_py() or b"", before.as_py()
                words = alnum_words(text)
                ranges, own = matcher.scan(words)
                if before:
                    ranges += [(r["first"], r["last"]) for r in before["words"]]
                    own = own.union(before["items"])
                ranges = merge_ranges(ranges)
                rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in ranges),
                             "words": [{"first": a, "last": b} for a, b in ranges],
                             "chars": _char_ranges(text, ranges) if ranges else [], "items": sorted(own)})
            yield pa.array(rows, _FOUND)

    return scan.asNondeterministic()  # keeps a later filter from running the scan a second time


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_texts: tuple[str, ...] = ("text",), into: str = "benchmark_text",
                        window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add the struct column ``into`` to every document: the benchmark passages that it holds.

    Fields: ``n_words``, ``n_hit`` (words inside any occurrence), ``words`` and ``chars`` (the hit
    ranges, end exclusive, in words and in code points of the original text) and ``items`` (sorted ids).
    ``item_texts`` names the question and answer columns; each is cut into windows of its own. An item
    of fewer than ``window`` words is one window; one without words is never found. A null text has no
    words. An item without an id marks words but isn't listed; items that share an id count as one.
    A column already named ``into`` is replaced; all other columns and rows stay as they are.

    A benchmark of more than ``automaton_bytes`` is split over several automata. The documents are then
    read once for each, with a checkpoint between, so that a task never holds more than one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.explode(F.array(
        *[F.col(c).cast("string").cast("binary") for c in item_texts])).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / automaton_bytes))
    found = docs.withColumn(into, F.lit(None).cast(FOUND))
    for part in range(parts):
        if part:
            checkpoint_root(spark)
            found = found.checkpoint()
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        held = spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in own.toLocalIterator()])
        found = found.withColumn(into, _scanner(held, window)(F.col(text).cast("binary"), F.col(into)))
    return found
