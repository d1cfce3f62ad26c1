"""Remove lines that stand on many sites.

A HyperLogLog sketch for each line counts the sites that carry it; sketches merge by partial
aggregation, so a line that every page repeats costs no more than another. Lines whose estimate
lies near the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

LEAST_SITES = 5
SKETCH_BITS = 10
#: Three standard errors of a sketch of 2**SKETCH_BITS buckets.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _counts(line: Column) -> Column:
    """Whether a line has letters or digits; closing brackets and rules say nothing."""
    return line.rlike(r"[\p{L}\p{N}]")


def _line_hashes(text: Column) -> Column:
    """Distinct hashes of the lines that count."""
    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), _counts), _line_hash))


def _all_lines_hash(hashes: Column) -> Column:
    """One hash for a set of lines; documents with the same lines share it."""
    return F.xxhash64(F.lit("all lines"), F.array_sort(hashes))


def spread_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                 least_sites: int = LEAST_SITES) -> DataFrame:
    """Where lines that stand on at least ``least_sites`` sites occur: (doc_id, line, keeper).

    ``line`` is a hash of the trimmed line and ``keeper`` the smallest id of a document that has it. All lines of a
    document together count as one more line, which is spread when copies of the document are.
    """
    checkpoint_root(docs.sparkSession)
    hashes = F.col("hashes")
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.col(site).cast("string").alias("site"),
                        _line_hashes(F.col(text)).alias("hashes")).where(F.size(hashes) > 0).select(
        "doc_id", "site", F.explode(F.array_append(hashes, _all_lines_hash(hashes))).alias("line"))
    counted = lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
                                        F.min("doc_id").alias("keeper"))
    margin = max(1.0, SKETCH_ERROR * least_sites)
    candidates = counted.select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites")).where(
        F.col("sites") >= least_sites - margin).checkpoint()
    found = lines.join(candidates, "line").checkpoint()
    exact = found.where(F.col("sites") <= least_sites + margin).groupBy("line").agg(
        F.count_distinct("site").alias("exact_sites")).where(F.col("exact_sites") < least_sites)
    return found.join(exact, "line", "left_anti").select("doc_id", "line", "keeper")


def remove_spread_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                        least_sites: int = LEAST_SITES, into: str = "lines_removed") -> DataFrame:
    """Cut lines that stand on at least ``least_sites`` different sites out of ``text``; add their number as ``into``.

    The document with the smallest id keeps its copy of each line, so no text is lost altogether. Lines without
    letters or digits stay. A document that would lose every line is left whole for the deduplication of documents if
    it is a copy: the first document with one of its lines has them all, or documents with just these lines
    stand on ``least_sites`` sites themselves. A null site counts as no site and a null text
    stays null. Rows that share an id count as one document. A column already named ``into`` is replaced.
    """
    removed = spread_lines(docs, doc_id, text, site, least_sites).where(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"), (F.min("keeper") == F.max("keeper")).alias("one_keeper"))
    # The document is carried as one column, so its own columns may have any names.
    columns = [c for c in docs.columns if c != into]
    own = lambda c: F.col("doc").getField(c)
    joined = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("doc")).join(
        removed, own(doc_id).eqNullSafe(F.col("doc_id")), "left")
    lines = F.split(own(text), "\n")
    kept = F.filter(lines, lambda x: ~_counts(x) | ~F.array_contains("lines", _line_hash(x)))
    cleaned = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept)).withColumn(
        "text", F.array_join("kept", "\n"))
    copy = F.col("one_keeper") | F.array_contains("lines", _all_lines_hash(_line_hashes(own(text))))
    use = F.exists("kept", _counts) | ~copy
    return cleaned.select(*[F.when(use, F.col("text")).otherwise(own(c)).alias(c) if c == text else own(c).alias(c) for c in columns],
                          F.when(use, F.size(lines) - F.size("kept")).otherwise(0).alias(into))
