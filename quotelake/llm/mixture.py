"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times, Poisson distributed around the rate that its
source needs. The number comes from inverting the distribution at a hash of the document, so a
rerun or a lost executor draws the same one. High rates are drawn as a sum: a sum of Poisson distributed
numbers is Poisson distributed itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources whose rates are broadcast; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: The highest rate that is drawn at once, so that its table of chances stays short.
MOST_AT_ONCE = 16


def target_rates(docs: DataFrame, source: str = "source", weights: DataFrame | None = None,
                 temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """(source, rate): how often each source's documents are repeated on average.

    ``weights`` (source, weight) are relative shares of the mix; a source without a weight, or with one that
    isn't positive, is left out. Without ``weights``, a source counts by its number of documents to the power
    ``temperature``. The mix has ``size`` times as many documents as the input. A null source is a source of its own.
    """
    counted = docs.groupBy(F.col(source).alias("source")).count()
    if weights is None:
        weighed = counted.withColumn("weight", F.pow("count", F.lit(temperature)))
    else:
        own = weights.where("weight > 0").groupBy(F.col("source").alias("own")).agg(F.sum("weight").alias("weight"))
        weighed = counted.join(own, F.col("source").eqNullSafe(F.col("own"))).drop("own")
    total = weighed.agg(F.sum("weight").alias("w")).first().w or 1.0
    documents = counted.agg(F.sum("count").alias("n")).first().n or 0
    return weighed.select("source", (F.col("weight") / total * documents * size / F.col("count")).alias("rate"))


def _with_chances(rates: DataFrame) -> DataFrame:
    """Replace ``rate`` by ``draws``, the number of draws, and their ``chances``.

    For k = 0, 1, ... these are the Poisson probabilities of at most k events, until they are 1 to 15 digits.
    """
    part = F.col("rate") / F.col("draws")
    return rates.withColumn("draws", F.ceil(F.col("rate") / MOST_AT_ONCE).cast("int")).withColumn("rate", part).withColumn(
        "chances", F.expr("""
        aggregate(sequence(1, int(rate + 12 * sqrt(rate)) + 20),
                  struct(-rate AS log_term, array(exp(-rate)) AS chances),
                  (so_far, k) -> struct(so_far.log_term + ln(rate / k) AS log_term,
                                        concat(so_far.chances, array(element_at(so_far.chances, -1)
                                               + exp(so_far.log_term + ln(rate / k)))) AS chances),
                  so_far -> so_far.chances)""")).drop("rate")


def _uniform(*key: Column) -> Column:
    """A number between 0 and 1 from a hash of ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 17, into: str = "copy") -> DataFrame:
    """Repeat each document a Poisson distributed number of times and put all copies in a random global order.

    ``rates`` (source, rate) gives the mean number of copies; documents of a source without a rate go. ``into``
    numbers a document's copies from 1 and replaces a column of that name. The draw and the order depend only on
    ``seed`` and the document's id (its text if it has none), so rows that repeat an id are drawn alike.
    """
    chances = _with_chances(rates.where("rate > 0").select("source", "rate"))
    if chances.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        chances = F.broadcast(chances)
    # The document is carried as one column, so its own columns may have any names.
    columns = [c for c in docs.columns if c != into]
    own = lambda c: F.col("doc").getField(c)
    key = F.coalesce(own(doc_id).cast("string"), own(text))
    # One hash stands for the document in all draws; a one-element array works each number out once.
    drawn = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("doc")).join(
        chances, own(source).eqNullSafe(F.col("source"))).withColumn("key", F.xxhash64(key, F.lit(seed)))
    one = lambda k: F.element_at(F.transform(F.array(_uniform(F.col("key"), k)), lambda u: F.size(
        F.filter("chances", lambda c: c < u))), 1)
    copies = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), lambda n, k: n + one(k))
    numbered = drawn.withColumn("copies", copies).where("copies > 0").select(
        "doc", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64("key", "copy", F.lit(seed + 1))
    return numbered.withColumn("order", order).repartition("order").sortWithinPartitions("order").select(
        *[own(c).alias(c) for c in columns], F.col("copy").alias(into))
