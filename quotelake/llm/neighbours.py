"""Approximate nearest neighbours by balanced posting lists.

Vectors are filed under the centroid nearest to them; those near a boundary are also filed under
the next ones. A query searches the centroids through an in-memory graph, keeps the lists whose
centroid is not much farther than the nearest ones, and is compared with every vector in them.
The more lists there are, the more of them hold a query's neighbours, so their number grows with the table.
Lists that outgrow a block are dealt over several, so no task holds a whole crowded list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

LIST_VECTORS = 256
#: Centroids are fitted on at most SAMPLE_PER_LIST * MOST_LISTS vectors, however large the table.
MOST_LISTS = 8192
SAMPLE_PER_LIST = 24
BLOCK_VECTORS = 4096
GRAPH_LINKS = 24
#: Lists searched for a query: this power of the number of lists, and no fewer than LEAST_SEARCHED.
#: Vectors spread evenly over a sphere of 64 dimensions need about that many for 95% of the neighbours.
SEARCH_POWER = 2 / 3
LEAST_SEARCHED = 48
#: Centroids kept during a search: for a query so many times the lists wanted, for a vector to be filed so many.
SEARCH_MARGIN = 4 / 3
FILING_WIDTH = 12
LEAST_LISTS = 8


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """K-means centroids of distinct sample vectors; an empty cluster restarts at a random vector."""
    sample = np.unique(sample, axis=0)
    rnd = np.random.default_rng(seed)
    centroids = sample[rnd.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        own = np.concatenate([_distances(part, centroids).argmin(1)
                              for part in np.array_split(sample, len(sample) // 4096 + 1)])
        count = np.bincount(own, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, own, sample)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None],
                             sample[rnd.integers(len(sample), size=len(centroids))])
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few random ones, searched from a fixed start."""

    def __init__(self, centroids: np.ndarray, links: int = GRAPH_LINKS, seed: int = 0):
        self.centroids = centroids
        near = min(links, len(centroids))
        self.links = np.concatenate([
            np.concatenate([np.argpartition(_distances(part, centroids), near - 1, axis=1)[:, :near]
                            for part in np.array_split(centroids, len(centroids) // 1024 + 1)]),
            np.random.default_rng(seed).integers(len(centroids), size=(len(centroids), 4))], axis=1)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the ``width`` nearest centroids found, nearest first, and their distances.

        Follows the links of the nearest centroids not yet visited until all that are kept were visited.
        """
        n, width = len(vectors), min(width, len(self.centroids))
        rows = np.arange(n)[:, None]
        start = np.linspace(0, len(self.centroids) - 1, width).astype(int)
        kept = np.tile(start, (n, 1))
        away = _distances(vectors, self.centroids[start])
        done = np.zeros_like(kept, bool)
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[:, start] = True
        while not done.all():
            nearest = np.argsort(np.where(done, np.inf, away), axis=1)[:, :width // 64 + 1]
            done[rows, nearest] = True
            new = np.sort(self.links[kept[rows, nearest]].reshape(n, -1), axis=1)
            known = seen[rows, new]
            known[:, 1:] |= new[:, 1:] == new[:, :-1]
            row, at = np.nonzero(~known)
            gap = np.full(new.shape, np.inf)
            gap[row, at] = ((self.centroids[new[row, at]] - vectors[row]) ** 2).sum(1)
            seen[row, new[row, at]] = True
            kept, away = np.concatenate([kept, new], 1), np.concatenate([away, gap], 1)
            done = np.concatenate([done, known], 1)
            best = np.argsort(away, axis=1, kind="stable")[:, :width]
            kept, away, done = kept[rows, best], away[rows, best], done[rows, best]
        return kept, np.sqrt(away)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filed(vectors: DataFrame, graph, ratio: float, most: int, width: int, least: int = 1) -> DataFrame:
    """(id, vector, list) for each of the lists within ``ratio`` times the distance of the ``least``-th nearest centroid.

    The nearest one may have a short list, or lie on the vector, and would then say nothing about the others.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                lists, away = graph.value.search(_matrix(part.column(1)), width)
                lists, away = lists[:, :most], away[:, :most]
                row, rank = np.nonzero(away <= ratio * away[:, :least][:, -1:])
                yield pa.record_batch([*part.take(pa.array(row)).columns, pa.array(lists[row, rank].astype(np.int32))],
                                      names=["id", "vector", "list"])

    return vectors.mapInArrow(file, f"id bigint, vector {vectors.schema['vector'].dataType.simpleString()}, list int")


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector) of rows that can be compared: finite, not null, not all zero, of the commonest length."""
    good = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual.n if usual else 0))


def sample_vectors(vectors: DataFrame, rows: int, wanted: int) -> pa.Table:
    """About ``wanted`` of the ``rows`` vectors, drawn evenly by a hash of their ids.

    Rows that share an id are drawn together, so the limit bounds what a much repeated one adds.
    """
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30))
    return vectors.where(draw < min(1.0, wanted / max(rows, 1)) * (1 << 30)).select("vector").limit(2 * wanted).toArrow()


def nearest_neighbours(table: DataFrame, queries: str, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", list_ratio: float = 1.35, query_lists: int | None = None,
                       boundary_ratio: float = 1.1, copies: int = 4) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row.

    ``queries`` is a SQL condition on the column ``id`` that selects the query rows; every other row is a
    candidate. ``score`` is the Euclidean distance in double precision, computed on the stored vectors; ties go
    to the smaller id. At most ``query_lists`` posting lists are searched for a query; by default their number grows
    with the table, so that it finds as many of the neighbours in a large one. Rows without an id, and vectors that are null, zero or hold null or non-finite
    components, take no part. Repeated rows count once.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    vectors = usable_vectors(table, vec_id, vector)
    rows = vectors.count()
    lists = max(1, min(MOST_LISTS, math.ceil(rows / LIST_VECTORS)))
    sample = sample_vectors(vectors, rows, lists * SAMPLE_PER_LIST)
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], empty)
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(_matrix(sample.column(0)), lists)))

    query_lists = query_lists or max(LEAST_SEARCHED, math.ceil(lists ** SEARCH_POWER))

    posted = _filed(vectors, graph, boundary_ratio, copies, FILING_WIDTH).checkpoint()
    asked = _filed(vectors.where(queries), graph, list_ratio, query_lists, math.ceil(SEARCH_MARGIN * query_lists),
                   LEAST_LISTS).checkpoint()

    def blocks(filed: DataFrame, name: str) -> DataFrame:
        return filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))

    # One row for each list, so at most MOST_LISTS rows.
    dealt = F.broadcast(blocks(posted, "parts").join(blocks(asked, "query_parts"), "list"))
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    posted = posted.join(dealt, "list").select("list", "id", "vector", part(F.col("parts")).alias("part"),
                                               each("query_parts").alias("query_part"))
    asked = asked.join(dealt, "list").select("list", "id", "vector", part(F.col("query_parts")).alias("query_part"),
                                             each("parts").alias("part"))

    def compare(own: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(questions):
            ids, stored = own["id"].to_numpy(), _matrix(own["vector"])
            size = (stored * stored).sum(1)
            for query, at in zip(questions["id"].to_numpy(), _matrix(questions["vector"])):
                # Products are quick but round off; whatever may be among the nearest is then measured in full.
                rough = size - 2 * (stored @ at)
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    slack = 1e-12 * (size.max() + at @ at)
                    others = others[~(rough[others] > np.partition(rough[others], k - 1)[k - 1] + slack)]
                score = np.sqrt(((stored[others] - at) ** 2).sum(1))
                best = np.lexsort((ids[others], score))[:k]
                found.append((np.full(len(best), query), ids[others[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["list", "part", "query_part"]
    found = posted.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        compare, "query_id bigint, vec_id bigint, score double").groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
