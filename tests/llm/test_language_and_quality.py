"""Held-out accuracy of the language and quality models on small invented texts."""

import random

import numpy as np

from quotelake.llm import language, quality

WORDS = {"aa": "kolo mira tosi vendu rako", "bb": "schrift wurz pfeil ächt glück", "cc": "ouest jeune façon êtes voix"}


def sentence(lang, n, rnd):
    return " ".join(rnd.choices(WORDS[lang].split(), k=n))


def test_languages(spark):
    rnd = random.Random(1)
    rows = [(i, sentence(lang, rnd.randint(3, 40), rnd), lang) for i in range(90) for lang in WORDS]
    model = language.learn_languages(spark.createDataFrame(rows[:180] + [(0, None, "aa"), (1, "x", None)],
                                                           "doc_id long, text string, lang string"))
    assert model.languages == list(WORDS)
    mixed = sentence("aa", 60, rnd) + " " + sentence("bb", 30, rnd)
    odd = [(-1, None, None), (-2, "", None), (-3, "12 + 3 = ? ½ ² ① Ⅷ", None), (-4, mixed, None), (-5, sentence("cc", 400_000, rnd), None)]
    docs = spark.createDataFrame(rows[180:] + odd, "doc_id long, text string, language string")
    got = [(r.doc_id, r.language) for r in language.identify_languages(docs, model).collect()]
    right = [found.lang == row[2] for (key, found), row in zip(got, rows[180:]) if key >= 0]
    assert np.mean(right) > 0.97
    special = {key: found for key, found in got if key < 0}
    assert [(special[k].lang, special[k].score) for k in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert [x.lang for x in special[-4].languages] == ["aa", "bb"] and 0.5 < special[-4].score < 0.8
    assert special[-5].lang == "cc"
    none = language.learn_languages(docs.limit(0).withColumn("lang", docs.language))
    assert {r.language.lang for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_quality(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        good = i % 4 > 0
        text = sentence("aa", 40, rnd) + ". " + sentence("aa", 9, rnd) + "."
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "aa", "good" if good and i % 3 else "any", len(text)))
    docs = spark.createDataFrame(rows + [(-1, None, None, None, None), (-2, "", "aa", "any", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(1, None), (0, 0), (9999, 1)],
                                   "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    got = {r.doc_id: r.quality_scores.score for r in quality.score_quality(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(1, 400, 2)]) > 0.97
    again = quality.learn_quality(docs.union(docs.where("doc_id < 9").crossJoin(spark.range(50)).drop("id")), labels)
    assert np.allclose(again.content, model.content) and np.allclose(again.metadata, model.metadata)
    untaught = quality.score_quality(docs, quality.learn_quality(docs, labels.limit(0)))
    assert {round(r.quality_scores.score, 6) for r in untaught.collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.learn_quality(docs.limit(0), labels)).count() == 0


def test_every_kind_of_page_teaches(spark):
    rnd = random.Random(3)
    text = lambda good: (sentence("aa", 40, rnd) + ".") if good else sentence("aa", 40, rnd).upper().replace(" ", "!! ")
    rows = [(i, text(i % 2), "aa", "any", 200) for i in range(3000)] + [(5000 + i, text(0), "aa", "rare", 200) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    chosen = []
    original = quality.sure_documents

    def watched(*given):
        chosen.append(original(*given, most=20))
        return chosen[-1]

    quality.sure_documents = watched
    try:
        quality.learn_quality(docs, labels)
    finally:
        quality.sure_documents = original
    rare = quality.metadata_features({"source": "rare", "lang": "aa", "n_chars": 200})
    assert len(chosen) == quality.ROUNDS
    content, metadata, label = chosen[0][1]  # what the content view teaches the other
    assert len(label) == 20 and any((row == rare).all() for row in metadata[label == 0])
