"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Each distinct fingerprint is filed under each of its four 16-bit segments. Of two
fingerprints that differ in at most three bits, one half differs in at most one bit, so
they agree on one segment and differ by at most one bit in its neighbour. Tables on
that pair of segments are therefore probed with a small Hamming ball, and what they
return is verified on all 64 bits. Tasks hand on a spanning forest of the links, never
all pairs of a group, and the forests are joined by a distributed component search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.components import local_components, star_components
from quotelake.session import checkpoint_root

HASH_SEED = 42
MOST_BITS = 3
#: Shingles whose bits are counted at once, and table matches that are verified at once.
BLOCK = 1 << 16
MATCHES = 1 << 21
#: Matches for each fingerprint from which a group is flooded instead.
DENSE = 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the shingles of whitespace-separated words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    starts, ends = starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    for at in range(0, last, BLOCK):
        hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                     shingle_words: int = 3) -> DataFrame:
    """Add each document's fingerprint as a signed 64-bit number; a null text counts as an empty one."""
    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts],
                                    np.uint64).view(np.int64))

    return docs.withColumn(into, prints.asNondeterministic()(F.col(text).cast("binary")))


def _flood(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of near fingerprints to its first member.

    Each fingerprint reached is compared only with those not reached yet, so a dense group
    costs little more than one pass over it.
    """
    left, member, leader = np.arange(len(prints)), [], []
    while left.size:
        start, left = left[0], left[1:]
        reached = [start]
        while reached and left.size:
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            member.append(found)
            leader.append(np.full(len(found), start))
    return np.concatenate([*member, [0]]).astype(np.int64), np.concatenate([*leader, [0]]).astype(np.int64)


def near_links(prints: np.ndarray, segment: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and the leader of each one's group, among rows that hold whole segment tables.

    ``prints`` (unsigned) stands once for each segment number in ``segment`` by which it is filed here.
    """
    shift = segment.astype(np.uint64) * np.uint64(16)
    low = np.uint64(0xFFFF)
    own, beside = prints >> shift & low, prints >> (shift ^ np.uint64(16)) & low
    key = segment.astype(np.uint64) << np.uint64(32) | own << np.uint64(16) | beside
    order = np.argsort(key, kind="stable")
    key, prints = key[order], prints[order]
    known, node = np.unique(prints, return_inverse=True)
    row = np.arange(len(key))

    def matches(flip: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows after each row that its probe returns, as ranges (start, end)."""
        probe = key ^ np.uint64(flip)
        start, end = np.searchsorted(key, probe, "left"), np.searchsorted(key, probe, "right")
        start = np.maximum(start, row + 1)
        return start, np.maximum(start, end)

    ball = [0] + [1 << bit for bit in range(16) if max_bits > 1]
    table = np.concatenate(([0], np.cumsum(np.diff(key >> np.uint64(16)) != 0))) if len(key) else row
    total = sum(end - start for start, end in map(matches, ball))
    dense = np.bincount(table, total) > DENSE * np.bincount(table) if len(key) else np.zeros(0, bool)
    links = []
    for t in np.flatnonzero(dense):
        rows = np.flatnonzero(table == t)
        links.append(tuple(node[rows[x]] for x in _flood(prints[rows], max_bits)))
    for flip in ball:
        start, end = matches(flip)
        count = np.where(dense[table], 0, end - start)
        edge = np.cumsum(count)
        for part in np.split(row, np.searchsorted(edge, np.arange(MATCHES, edge[-1] if len(edge) else 0, MATCHES))):
            n = count[part]
            a = np.repeat(part, n)
            b = np.repeat(start[part] - (np.cumsum(n) - n), n) + np.arange(len(a))
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            links.append((node[a[near]], node[b[near]]))
    leader = local_components(len(known), np.concatenate([x for x, _ in links]), np.concatenate([x for _, x in links]))
    member = np.flatnonzero(leader != np.arange(len(known)))
    return known[member], known[leader[member]]


def fingerprint_links(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fingerprint``) at most ``max_bits`` apart.

    They span every component but don't list every pair.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False))
                for b in batches]
        if rows:
            member, leader = near_links(np.concatenate([r[0] for r in rows]).view(np.uint64),
                                        np.concatenate([r[1] for r in rows]), max_bits)
            for at in range(0, len(member), BLOCK):
                yield pa.record_batch({"a": member[at:at + BLOCK].view(np.int64),
                                       "b": leader[at:at + BLOCK].view(np.int64)})

    filed = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("segment"))
    value = F.expr("shiftrightunsigned(fingerprint, segment * 16) & 65535")
    return filed.repartition("segment", value).mapInArrow(links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = MOST_BITS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included. Copies share a
    fingerprint and are linked as one. Null and wordless texts have fingerprint 0. Repeated rows come
    back repeated; rows without an id get the group's smallest id, or null if no member has one.
    """
    checkpoint_root(docs.sparkSession)
    printed = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                               shingle_words=shingle_words).drop("text").checkpoint()
    first = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = star_components(fingerprint_links(first, max_bits))
    named = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    ids = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return printed.join(named.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_bits: int = MOST_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Where several texts share that id, the least one by its hash stays. Rows without an id all stay.
    """
    kept = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits).where(
        "doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    own = lambda c: F.col("doc").getField(c)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    same = Window.partitionBy("kept").orderBy(F.xxhash64(own(text)), own(text), F.xxhash64("doc"))
    named = rows.join(kept, own(doc_id) == F.col("kept")).withColumn("row", F.row_number().over(same)).where("row = 1")
    # Rows without an id stay out of the join and the window, which would gather them in one task.
    return named.select("doc.*").union(docs.where(F.col(doc_id).isNull()))
