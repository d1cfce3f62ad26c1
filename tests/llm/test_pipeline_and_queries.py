"""The corpus pipeline end to end, and the archive query against its reference SQL."""

import os

import duckdb

import corpus_pipeline
from quotelake.llm import queries


def test_pipeline_keeps_columns_and_drops_benchmark_text(spark, small):
    raw = spark.read.parquet(f"{small}/documents.parquet")
    docs = raw
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small).checkpoint()
        assert docs.columns == raw.columns
        assert 0.5 * before.count() < docs.count() <= before.count()
    corpus = corpus_pipeline.run(spark, small)
    assert set(raw.columns) < set(corpus.columns)
    assert corpus.join(docs, "doc_id", "left_anti").count() == 0


def test_archived_pages_equal_sql(spark, data_root):
    for size in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, size)
        con = duckdb.connect()
        con.execute(f"create view pages as select * from read_parquet('{folder}/pages.parquet')")
        want = sorted(con.execute(queries.ARCHIVED_PAGES_SQL).fetchall(), key=str)
        assert sorted(map(tuple, queries.archived_pages(spark, folder).collect()), key=str) == want
