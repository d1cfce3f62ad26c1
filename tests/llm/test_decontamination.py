"""Benchmark passages in documents, against a plain search of every window."""

import re

import pytest

from quotelake.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = "what is the Capital city of the old northern kingdom beyond the Great river today"
SHORT = "Où est la gare?"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, question in items:
        asked = words(question)
        for at in range(max(1, len(asked) - 9) if asked else 0):
            window = asked[at:at + 10]
            for k in range(len(own) - len(window) + 1):
                if own[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


ITEMS = [("1", LONG), ("10", SHORT), ("2", LONG + " and tomorrow"), ("3", None), ("4", "?!"), (None, "exactly two")]
TEXTS = [None, "", "?", "où est LA gare", "Now: " + LONG.upper() + "! " + SHORT, " ".join(LONG.split()[2:12]),
         " ".join(LONG.split()[2:11]), "exactly two " * 3, "é-" * 50_000 + LONG, LONG + " " + LONG, LONG + " and tomorrow"]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_equals_plain_search(spark, automaton_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, None, "x")],
                                 "doc_id long, text string, benchmark_text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = find_benchmark_text(docs, items, automaton_bytes=automaton_bytes).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        found = row.benchmark_text
        assert (found.n_words, found.n_hit, found["items"]) == plain(row.text, ITEMS), row.text
        assert sum(len(words(row.text[s.first:s.last])) for s in found.chars) == found.n_hit


def test_questions_and_answers_are_separate_windows(spark):
    docs = spark.createDataFrame([(1, "it is green indeed"), (2, "what colour green")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "what colour", "green indeed")], "item_id long, q string, a string")
    found = find_benchmark_text(docs, items, item_texts=("q", "a")).orderBy("doc_id").collect()
    assert [r.benchmark_text.n_hit for r in found] == [2, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert find_benchmark_text(docs, items.limit(0)).first().benchmark_text.n_hit == 0
    assert find_benchmark_text(docs.limit(0), items).count() == 0
