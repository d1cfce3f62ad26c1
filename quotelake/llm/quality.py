"""Document quality by co-training two views: what a text looks like, and what is known about its page.

Each view learns from the labelled documents. Over several rounds it looks through all other
documents for those that it is sure of, for the other view to learn from. Both are then calibrated on
labelled documents kept aside, and their evidence is added up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.session import new_work_dir

#: At most so many labelled documents are used for fitting.
FIT_DOCUMENTS = 20_000
ROUNDS = 4
SURE = 0.97
#: In each round a view teaches the other by so many documents that it is sure of.
TAUGHT_DOCUMENTS = 1_000
#: Only documents that are very likely bad are rejected.
KEEP_SCORE = 0.1
METADATA = ("source", "lang", "n_chars")
METADATA_BUCKETS = 128
#: Words and pairs of neighbouring words are counted in so many buckets.
WORD_BITS = 7

#: Kinds of bytes whose neighbourhoods describe a text's look.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?",
          "'\"()", "-/_", "|<>{}[]\\=+")
_KIND = bytes(next((i for i, own in enumerate(_KINDS) if chr(b) in own), 12 if b >= 0x80 else 11) for b in range(256))
_N = len(_KINDS) + 2
CONTENT_FEATURES = _N * _N + (1 << WORD_BITS) + 7
CHUNK_BYTES = 1 << 20


def content_features(text: bytes) -> np.ndarray:
    """Shares of neighbouring character kinds, of words and pairs of words, and how words and lines repeat."""
    kinds = np.frombuffer(text.translate(_KIND), np.uint8)
    pairs = np.zeros(_N * _N)
    for at in range(0, len(kinds) - 1, CHUNK_BYTES):
        part = kinds[at:at + CHUNK_BYTES + 1].astype(np.int16)
        pairs += np.bincount(part[:-1] * _N + part[1:], minlength=_N * _N)
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    again = sum(map(bytes.__eq__, words[1:], words))
    lines = text.count(b"\n") + 1
    own = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    grams = np.concatenate([own, own[:-1] * np.uint32(31) ^ own[1:]]) * np.uint32(2654435761)
    grams = np.bincount(grams >> np.uint32(32 - WORD_BITS), minlength=1 << WORD_BITS)
    return np.concatenate([np.sqrt(pairs / max(1, len(kinds))), np.sqrt(grams / (2 * n)), [
        np.log1p(n) / 10, len(counts) / n, max(counts.values(), default=0) / n, again / n,
        len(text) / n / 10, np.log1p(n / lines) / 5, 1.0]]).astype(np.float32)


def metadata_features(row: dict) -> np.ndarray:
    """Hashed values of a page's metadata; numbers count by their order of magnitude."""
    out = np.zeros(METADATA_BUCKETS, np.float32)
    for name, value in row.items():
        if isinstance(value, (int, float)):
            value = int(value).bit_length()
        out[zlib.crc32(f"{name}={value}".encode()) % (METADATA_BUCKETS - 1)] = 1
    out[-1] = 1
    return out


def _logit(p):
    return np.log(p) - np.log1p(-p)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x, weights = x.astype(np.float64), np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


@dataclass
class QualityModel:
    """Weights of both views, their calibration (slope, shift), and the logit of the share of good documents."""

    content: np.ndarray
    metadata: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]
    prior: float

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each view's calibrated probability that a document is good, and the combined one."""
        a, b = (c[0] * (x @ w) + c[1] for x, w, c in
                zip((content, metadata), (self.content, self.metadata), self.calibration))
        return _sigmoid(a), _sigmoid(b), _sigmoid(a + b - self.prior)


#: For each view the documents that the other one is sure of: (content, metadata, quality).
Taught = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def co_train(content: np.ndarray, metadata: np.ndarray, quality: np.ndarray,
             find_sure: Callable[[tuple[np.ndarray, np.ndarray], float], Taught], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on labelled documents and those that ``find_sure`` finds; every fourth labelled one calibrates.

    ``find_sure`` takes the weights of both views and the share of good documents.
    """
    aside = np.arange(len(quality)) % 4 == 0
    if len(np.unique(quality[~aside])) < 2 or len(np.unique(quality[aside])) < 2:
        share = (quality.sum() + 1) / (len(quality) + 2)
        flat = np.array([0.0, _logit(share)])
        return QualityModel(np.zeros(content.shape[1]), np.zeros(metadata.shape[1]), (flat, flat), _logit(share))
    views, known = (content, metadata), quality[~aside]
    weights = tuple(fit_logistic(x[~aside], known) for x in views)
    for _ in range(rounds):
        taught = find_sure(weights, float(known.mean()))
        weights = tuple(fit_logistic(np.concatenate([x[~aside], more[k]]), np.concatenate([known, more[2]]))
                        for k, (x, more) in enumerate(zip(views, taught)))
    calibration = tuple(fit_logistic(np.stack([x[aside] @ w, np.ones(aside.sum())], 1), quality[aside], 0.01)
                        for x, w in zip(views, weights))
    return QualityModel(*weights, calibration, _logit(np.mean(quality[aside])))


def _features(table: pa.Table | pa.RecordBatch, names: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    rows = table.select(list(names)).to_pylist()
    return (np.array([content_features(t.as_py() or b"") for t in table.column("text")]).reshape(len(rows), -1),
            np.array([metadata_features(r) for r in rows]).reshape(len(rows), METADATA_BUCKETS))


def _arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views' features of stored rows."""
    return tuple(np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(len(rows), width).astype(np.float32)
                 for name, kind, width in (("content", np.float16, CONTENT_FEATURES), ("metadata", np.uint8, METADATA_BUCKETS)))


def sure_documents(stored: DataFrame, weights: tuple[np.ndarray, np.ndarray], share: float,
                   most: int = TAUGHT_DOCUMENTS) -> Taught:
    """Up to ``most`` documents for each view that the other one is sure of, good and bad ones by their ``share``.

    All rows of ``stored`` are scored. Those with the same metadata take turns, so rare kinds of pages are
    among the documents chosen however few they are.
    """
    quota = {1: max(1, round(most * share)), 0: max(1, round(most * (1 - share)))}
    held = stored.sparkSession.sparkContext.broadcast(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, (x, w) in enumerate(zip(_arrays(batch), held.value)):
                good = _sigmoid(x @ w)
                sure = np.flatnonzero((good >= SURE) | (good <= 1 - SURE))
                yield pa.record_batch({
                    "own_id": batch.column("own_id").take(pa.array(sure)), "draw": batch.column("draw").take(pa.array(sure)),
                    "view": np.full(len(sure), 1 - view, np.int32), "label": (good[sure] > 0.5).astype(np.int32),
                    "kind": pa.array([zlib.crc32(batch.column("metadata")[k].as_py()) for k in sure.tolist()], pa.int64())})

    limit = F.when(F.col("label") == 1, quota[1]).otherwise(quota[0])
    sure = stored.mapInArrow(find, "own_id string, draw bigint, view int, label int, kind bigint").distinct()
    turn = Window.partitionBy("view", "label", "kind").orderBy("draw", "own_id")
    rank = Window.partitionBy("view", "label").orderBy("turn", "draw", "own_id")
    chosen = sure.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= max(quota.values())).withColumn(
        "rank", F.row_number().over(rank)).where(F.col("rank") <= max(quota.values())).where(F.col("rank") <= limit)
    # At most 2 * most rows.
    found = stored.join(F.broadcast(chosen.select("own_id", "view", "label")), "own_id").groupBy("own_id", "view", "label").agg(
        F.min(F.struct("content", "metadata")).alias("own")).select("own_id", "view", "label", "own.*").toArrow().sort_by("own_id")
    return [(*_arrays(own), own["label"].to_numpy().astype(float))
            for view in (0, 1) for own in [found.filter(pa.compute.equal(found["view"], view))]]


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", metadata: tuple[str, ...] = METADATA,
                  fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit the classifier on at most ``fit_documents`` labelled documents, chosen by hash, and on all others.

    The features of every document are stored once; each round reads them all. Rows that share an id count as one
    document, documents without one are left out.
    """
    spark = docs.sparkSession

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, page = _features(batch, metadata)
            yield pa.record_batch({"own_id": batch.column("own_id"), "draw": batch.column("draw"),
                                   "content": pa.array([x.tobytes() for x in content.astype(np.float16)], pa.binary()),
                                   "metadata": pa.array([x.tobytes() for x in page.astype(np.uint8)], pa.binary())})

    path = new_work_dir(spark, "quality")
    docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("string").alias("own_id"), F.xxhash64(F.col(doc_id), F.lit("fit")).alias("draw"),
        F.col(text).cast("binary").alias("text"), *metadata).mapInArrow(
        features, "own_id string, draw bigint, content binary, metadata binary").write.parquet(path)
    stored = spark.read.parquet(path)

    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).cast("string").alias("own_id")).agg(
        F.max(label).cast("double").alias("own_quality"), F.first(F.xxhash64(F.col(doc_id), F.lit("fit"))).alias("own_draw"))
    share = min(1.0, fit_documents / max(1, known.count()))
    chosen = F.broadcast(known.where(F.pmod("own_draw", F.lit(1 << 30)) < share * (1 << 30)).drop("own_draw"))
    # About fit_documents rows of an id and a number.
    rows = stored.join(chosen, "own_id").groupBy("own_id", "own_quality").agg(
        F.min(F.struct("content", "metadata")).alias("own")).select("own_id", "own_quality", "own.*").toArrow().sort_by("own_id")
    others = stored.join(chosen, "own_id", "left_anti")
    return co_train(*_arrays(rows), rows["own_quality"].to_numpy(), lambda weights, good: sure_documents(others, weights, good))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", metadata: tuple[str, ...] = METADATA,
                  into: str = "quality_scores") -> DataFrame:
    """Add the struct column ``into``: (content, metadata, score), the chance that a document is good by each view and both.

    Null and empty texts are scored by their looks like any other; null metadata is a value of its own.
    A column already named ``into`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<content:double,metadata:double,score:double>")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            content, page = _features(pa.record_batch(list(columns), names=["text", *metadata]), metadata)
            yield pa.StructArray.from_arrays([pa.array(x.astype(np.float64)) for x in held.value.scores(content, page)],
                                             ["content", "metadata", "score"])

    return docs.withColumn(into, score.asNondeterministic()(F.col(text).cast("binary"), *metadata))
