"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text's bytes into intervals. Overlapping intervals are coalesced into groups: tokens are
sorted by where they start, and a group ends where the next start reaches the furthest end so far. Tokens of one
group are linked, and links are counted over the whole corpus to find each token's usual counterpart.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from quotelake.session import new_work_dir

#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster tokenizer can't split a run of white space of this length; such texts take the slower one.
LONG_SPACE = re.compile(r"\s{5000}")
#: Texts are aligned together until they have so many bytes.
BATCH_BYTES = 1 << 20
#: Counts of so many pairs of ids are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
ID_BITS = 20

ALIGNED = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,"
           "links:array<struct<a:int,b:int,n:bigint>>>")


def byte_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevelTokens:
    """Byte-level BPE from the contents of a ``tokenizers`` file; strings of special tokens are ordinary text."""

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        special = {t["id"] for t in content.get("added_tokens", [])}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in entry): own for entry, own in content["model"]["vocab"].items() if own not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(vocabulary.decode())
        self.slow.encode_special_tokens = True
        self.pieces = [b""] * (1 + max(ranks.values()))
        for piece, own in ranks.items():
            self.pieces[own] = piece

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A ``sentencepiece`` model with byte fallback."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = self.model.id_to_piece
        self.pieces = [bytes([int(piece(k)[3:-1], 16)]) if self.model.is_byte(k) else piece(k).replace("▁", " ").encode()
                       for k in range(self.model.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def coalesce_intervals(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: overlapping ones share a group, and groups are numbered from the left."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    return group


class Aligner:
    """Aligns texts between a byte-level and a piece tokenizer."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.tokenizers = (ByteLevelTokens(vocabulary), PieceTokens(model))
        self.lengths = [np.array([len(p) for p in t.pieces], np.int64) for t in self.tokenizers]
        # How an id is written after each of the separators.
        self.written = [f"{mark}{k}" for mark in ",;|" for k in range(max(map(len, self.lengths)))]

    def encode(self, text: bytes) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers; none where either doesn't give back the text after one space."""
        string = text.decode("utf-8", "replace")
        ids = [t.encode(s) for t, s in zip(self.tokenizers, (" " + string, string))] if text else []
        whole = b" " + text
        if all(b"".join(map(t.pieces.__getitem__, own)) == whole for t, own in zip(self.tokenizers, ids)) and ids:
            return ids[0], ids[1]
        return [], []

    def align(self, texts: list[bytes]) -> pa.StructArray:
        """One ``ALIGNED`` row for each text; they are coalesced side by side in one pass."""
        encoded = [self.encode(t) for t in texts]
        count = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(-1, 2)
        side = np.repeat([0, 1], count.sum(0))
        text = np.concatenate([np.repeat(np.arange(len(texts)), count[:, k]) for k in (0, 1)])
        token = np.fromiter(chain.from_iterable(own[k] for k in (0, 1) for own in encoded), np.int64)
        length = np.concatenate([self.lengths[k][token[side == k]] for k in (0, 1)])
        end = np.concatenate([np.cumsum(length[side == k]) for k in (0, 1)])
        group = coalesce_intervals(end - length, end)

        by_group = np.argsort(2 * group + side, kind="stable")
        slot, owner = (2 * group + side)[by_group], text[by_group]
        opens = np.diff(slot, prepend=-1) != 0
        mark = np.where(opens, 1 + slot % 2, 0)
        width = len(self.written) // 3
        parts = list(map(self.written.__getitem__, (mark * width + token[by_group]).tolist()))
        bound = np.concatenate([[0], np.cumsum(count.sum(1))])
        digests = [hashlib.sha256("".join(parts[a:b])[1:].encode()).hexdigest() if b > a else ""
                   for a, b in zip(bound.tolist(), bound[1:].tolist())]
        n_groups = np.bincount(owner[opens & (slot % 2 == 0)], minlength=len(texts))

        a, b, n, of = self.links(group, side, token, text)
        n_links = np.bincount(of, n, minlength=len(texts)).astype(np.int64)
        starts = np.searchsorted(of, np.arange(len(texts) + 1))
        links = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n, pa.int64())], ["a", "b", "n"]))
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (count[:, 0], count[:, 1], n_groups, n_links)] + [pa.array(digests, pa.string()), links],
            ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    @staticmethod
    def links(group: np.ndarray, side: np.ndarray, token: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct linked pairs (a, b, occurrences, text) by text.

        Equal tokens of a group are counted before its pairs are formed, so a long group of few ids stays small.
        """
        mask = (1 << ID_BITS) - 1
        (a, n_a), (b, n_b) = (np.unique(group[side == k] << ID_BITS | token[side == k], return_counts=True) for k in (0, 1))
        if not len(a):
            return (np.zeros(0, np.int64),) * 4
        owner = np.zeros(group[-1] + 1, np.int64)
        owner[group] = text
        first, last = (np.searchsorted(b >> ID_BITS, a >> ID_BITS, where) for where in ("left", "right"))
        pick = np.repeat(np.arange(len(a)), last - first)
        other = np.arange(len(pick)) + np.repeat(first - np.cumsum(last - first) + (last - first), last - first)
        # Texts come in order of their groups, so sorting by pair within each text keeps them apart.
        pair = (owner[a[pick] >> ID_BITS] << 2 * ID_BITS) | (a[pick] & mask) << ID_BITS | (b[other] & mask)
        order = np.argsort(pair)
        begin = np.flatnonzero(np.diff(pair[order], prepend=-1))
        n = np.add.reduceat((n_a[pick] * n_b[other])[order], begin)
        pair = pair[order][begin]
        return pair >> ID_BITS & mask, pair & mask, n, pair >> 2 * ID_BITS


@lru_cache(maxsize=1)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def align_texts(docs: DataFrame, vocabulary: str, model: str, text: str = "text", into: str = "aligned") -> DataFrame:
    """Add the struct column ``into``: numbers of tokens, groups and links, the digest of the groups, and linked pairs.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file, ``model`` that of a ``sentencepiece`` model; both are
    read here and sent to the tasks. Groups are written as ``a1,a2|b1;a3|b2,b3`` to be hashed. A text that is null
    or empty, or that a tokenizer doesn't give back byte for byte, has no tokens: zeros, no links and an empty digest.
    A column already named ``into`` is replaced.
    """
    with open(vocabulary, "rb") as first, open(model, "rb") as second:
        held = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _aligner(*held.value)
        for texts in batches:
            out, some, size = [], [], 0
            for value in texts:
                some.append(value.as_py() or b"")
                size += len(some[-1])
                if size > BATCH_BYTES:
                    out.append(own.align(some))
                    some, size = [], 0
            yield pa.concat_arrays([*out, own.align(some)])

    return docs.withColumn(into, align.asNondeterministic()(F.col(text).cast("binary")))


def count_links(links: DataFrame) -> DataFrame:
    """For each pair (a, b) the number of texts that link it, and whether no other b is linked to a in more texts."""
    counts = links.groupBy("a", "b").agg(F.count("*").alias("texts"))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a")))


def align_corpus(docs: DataFrame, vocabulary: str, model: str, doc_id: str = "doc_id", text: str = "text",
                 broadcast_pairs: int = BROADCAST_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align every text and weigh its links by how common they are in the corpus.

    Returns the texts (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) and the pairs
    (a, b, texts, best). ``n_best`` are the links to a token's commonest counterparts, ``count_sum`` is the sum
    of ``texts`` over all links. Rows that share an id are texts of their own.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "alignment")
    align_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), vocabulary, model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "aligned.*").write.parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.inline("links"))
    pairs = count_links(links).checkpoint()
    weights = F.broadcast(pairs) if pairs.count() <= broadcast_pairs else pairs
    sums = links.join(weights, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("texts")).alias("count_sum"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("links").join(sums, "row", "left").select(
        F.col("doc_id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "groups_sha256", none("n_best"),
        none("count_sum")), pairs
