"""Find toxic passages, and score each text by the evidence in them.

Every word has a log-odds of standing in a toxic text, from counts with Dirichlet priors: words fall back on
their stem, stems on the share of toxic texts. In one scan over a text the maximum-scoring segments of these
log-odds are its candidate passages. High scores also come about by chance, the more so in long texts, so
scores are judged against the extreme-value distribution that ordinary texts follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

#: Words and stems are counted in so many buckets each, so a model has one size for every corpus.
BUCKET_BITS = 18
STEM_BYTES = 5
#: Texts that a stem's own prior, and a word's prior from its stem, count for.
PRIOR_TEXTS = 2.0
#: Taken from each word's log-odds, so that ordinary words end a passage.
WORD_COST = 0.5
#: One in so many labelled texts is kept from the word counts, and at most so many of these calibrate the scores.
ASIDE = 5
CALIBRATION_DOCUMENTS = 20_000
#: So many labels are sent to every task; more are joined to the texts by a shuffle.
BROADCAST_LABELS = 1_000_000
#: Words that are longer than this many bytes count as several.
CHUNK_BYTES = 1 << 18

SCORED = "struct<score:double,passages:array<struct<first:int,last:int,evidence:double>>>"
_SCORED = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("first", pa.int32()), ("last", pa.int32()), ("evidence", pa.float64())])))])
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
#: Powers of an odd number and of its inverse: a word's polynomial hash is the difference of two running sums.
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.full(CHUNK_BYTES + 1, b, np.uint64), dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_buckets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets (first, last) of each word, and the buckets of its stem and of the whole word."""
    text, at, parts = text.translate(_WORD_BYTES), 0, []
    while at < len(text):
        end = len(text) if len(text) - at <= CHUNK_BYTES else text.rfind(b" ", at, at + CHUNK_BYTES) + 1 or at + CHUNK_BYTES
        own = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(own != 32, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * _POWERS[:len(own)], dtype=np.uint64)])
        buckets = []
        for stop in (np.minimum(last, first + STEM_BYTES), last):
            code = (sums[stop] - sums[first]) * _INVERSES[first]
            code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            buckets.append((code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        parts.append((first + at, last + at, *buckets))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4


def best_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (first, last, score), in one scan.

    These are the segments that the best one, then the best ones to its left and right, and so on would give.
    Each candidate holds the running sums before and after it. Of equally good segments the shortest counts.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low = at, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((first, at + 1, low, total))
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
    return [(first, last, high - low) for first, last, low, high in found]


@dataclass
class ToxicityModel:
    """Counts of ordinary and toxic texts by bucket, the extreme-value law of ordinary texts, and the calibration.

    By that law a text of n words has ``often * n * exp(-decay * s)`` segments of a score above s by chance.
    """

    stems: np.ndarray
    words: np.ndarray
    share: float
    decay: float = 1.0
    often: float = 1.0
    slope: float = 0.0
    shift: float = 0.0

    def __post_init__(self):
        ordinary, toxic = self.stems
        self.stem_share = (toxic + PRIOR_TEXTS * self.share) / (ordinary + toxic + PRIOR_TEXTS)

    def log_odds(self, stem: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How much likelier each word is in toxic texts than in ordinary ones, less the cost of a word."""
        ordinary, toxic = self.words[:, word]
        share = (toxic + PRIOR_TEXTS * self.stem_share[stem]) / (ordinary + toxic + PRIOR_TEXTS)
        return np.log(share / (1 - share)) - np.log(self.share / (1 - self.share)) - WORD_COST

    def segments(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words, and byte offsets (first, last) and score of each maximum-scoring segment."""
        first, last, stem, word = word_buckets(text)
        if not len(first):
            return 0, first, last, np.zeros(0)
        scores = self.log_odds(stem, word)
        # A segment never ends within a run of words of one sign, so runs are scanned instead of words.
        runs = np.flatnonzero(np.diff(scores > 0, prepend=scores[0] <= 0))
        found = best_segments(np.add.reduceat(scores, runs).tolist())
        begin, end, score = np.array(found).reshape(-1, 3).T
        ends = np.append(runs, len(scores))
        return len(first), first[ends[begin.astype(int)]], last[ends[end.astype(int)] - 1], score

    def passages(self, text: bytes) -> list[tuple[int, int, float]]:
        """Passages that chance explains less than once in a text of this length, with their evidence.

        The evidence is minus the logarithm of that expected number.
        """
        n, first, last, score = self.segments(text)
        evidence = self.decay * score - np.log(self.often * max(1, n))
        return [(int(a), int(b), float(e)) for a, b, e in zip(first, last, evidence) if e > 0]

    def score(self, passages: list[tuple[int, int, float]]) -> float:
        return float(1 / (1 + np.exp(-self.slope * np.log1p(sum(e for *_, e in passages)) - self.shift)))


def fit_extremes(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """The (decay, often) under which the ``best`` scores of ordinary texts of so many ``words`` are likeliest."""
    def often(decay: float) -> float:
        return len(best) / np.sum(words * np.exp(-decay * best))

    def likelihood(decay: float) -> float:
        return len(best) * np.log(decay * often(decay)) - decay * best.sum()

    decay = max(np.geomspace(0.02, 5, 400), key=likelihood)
    return float(decay), float(often(decay))


def fit_probability(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from the logarithm of the evidence to the chance that a text is toxic."""
    x, weights = np.stack([np.log1p(evidence), np.ones(len(evidence))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        weights = weights - np.linalg.solve(curve, x.T @ (p - toxic) + 0.01 * weights)
    return float(weights[0]), float(weights[1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many ordinary and toxic texts hold each bucket; stems come first."""
    counts = np.zeros((2, 2 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            *_, stem, word = word_buckets(text.as_py() or b"")
            counts[toxic, np.unique(stem)] += 1
            counts[toxic, np.unique(word) + (1 << BUCKET_BITS)] += 1
    seen = np.flatnonzero(counts.any(0))
    yield pa.record_batch({"bucket": seen.astype(np.int32), "ordinary": counts[0, seen], "toxic": counts[1, seen]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", calibration_documents: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Learn from every document with a label of 0 or 1.

    Four fifths of them are counted, however many they are; at most ``calibration_documents`` of the others,
    chosen by hash, calibrate. Documents without an id and labels other than 0 and 1 are left out; where an id
    has both labels, it counts as toxic. Without texts of both kinds every score is the share of toxic texts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("own_id")).agg(
        F.max(label).cast("int").alias("own_label"))
    texts = docs.select(F.col(doc_id).alias("own_id"), F.col(text).cast("binary").alias("own_text"))
    draw = F.pmod(F.xxhash64("own_id", F.lit("aside")), F.lit(1 << 30))
    aside = draw % ASIDE == 0

    n = {r.own_label: r["count"] for r in known.groupBy("own_label").count().collect()}
    counted = known.where(~aside)
    counts = np.zeros((2, 2 << BUCKET_BITS))
    table = texts.join(F.broadcast(counted) if sum(n.values()) <= BROADCAST_LABELS else counted, "own_id").select("own_text", "own_label").mapInArrow(
        _count_words, "bucket int, ordinary bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    counts[:, table["bucket"].to_numpy()] = table["ordinary"].to_numpy(), table["toxic"].to_numpy()
    share = (n.get(1, 0) + 1) / (sum(n.values()) + 2)
    model = ToxicityModel(*np.split(counts, 2, 1), share, shift=np.log(share / (1 - share)))

    drawn = known.where(aside).where(draw < calibration_documents * ASIDE / max(1, sum(n.values())) * (1 << 30))
    sample = texts.join(F.broadcast(drawn), "own_id").select("own_text", "own_label").checkpoint()

    def measure(of: Callable[[ToxicityModel, bytes], tuple[float, float]]) -> pa.Table:
        held = spark.sparkContext.broadcast(model)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array([of(held.value, t.as_py() or b"") for t in batch.column(0)], float).reshape(-1, 2)
                yield pa.record_batch({"toxic": batch.column(1), "a": found[:, 0], "b": found[:, 1]})

        return sample.mapInArrow(rows, "toxic int, a double, b double").toArrow()

    def extremes(own: ToxicityModel, value: bytes) -> tuple[float, float]:
        n_words, *_, score = own.segments(value)
        return n_words, score.max(initial=0.0)

    best = measure(extremes)
    toxic, words, top = (best[c].to_numpy() for c in ("toxic", "a", "b"))
    if len(np.unique(toxic)) < 2 or not np.any(own := (toxic == 0) & (words > 0)):
        return model
    model.decay, model.often = fit_extremes(words[own], top[own])
    evidence = measure(lambda own, value: (sum(e for *_, e in own.passages(value)), 0))
    model.slope, model.shift = fit_probability(evidence["a"].to_numpy(), evidence["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the struct column ``into``: the chance that a text is toxic, and its passages (first, last, evidence).

    Offsets are code points, the end exclusive. Texts without words, null ones too, have no passages and the
    score of such a text. A column already named ``into`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                value = value.as_py() or b""
                found = held.value.passages(value)
                points = np.cumsum((np.frombuffer(value, np.uint8) & 0xC0) != 0x80) if found else None
                rows.append({"score": held.value.score(found), "passages": [
                    {"first": int(points[a]) - 1, "last": int(points[b - 1]), "evidence": e} for a, b, e in found]})
            yield pa.array(rows, _SCORED)

    return docs.withColumn(into, score.asNondeterministic()(F.col(text).cast("binary")))
