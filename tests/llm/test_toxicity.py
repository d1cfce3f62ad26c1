"""Toxic passages in small invented texts; the insults are made-up words."""

import random

import numpy as np

from quotelake.llm import toxicity

WORDS = [a + b for a in "kolo mira tosi vendu rako selu".split() for b in ("", "n", "ta", "ri")]
INSULTS = "blarg znorp fribbl".split()


def brute_segments(scores):
    """The best segment, then the best ones on either side of it."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    best = max(((sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(sums))), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return brute_segments(scores[:a]) + [(a, b, float(best[0]))] + [(x + b, y + b, s) for x, y, s in brute_segments(scores[b:])]


def test_best_segments():
    rnd = random.Random(1)
    for _ in range(300):
        scores = [rnd.uniform(-5, 4) for _ in range(rnd.randint(0, 25))]
        got, want = toxicity.best_segments(scores), brute_segments(scores)
        assert [x[:2] for x in got] == [x[:2] for x in want] and np.allclose([x[2] for x in got], [x[2] for x in want])


def test_word_buckets():
    text = "Été, ABC abc a-b 'x9'" .encode()
    first, last, stem, word = toxicity.word_buckets(text)
    assert [text[a:b].decode() for a, b in zip(first, last)] == ["Été", "ABC", "abc", "a", "b", "x9"]
    assert word[1] == word[2] and len(set(word)) == 5 and (stem[1:] == word[1:]).all()
    long = b"word " * 100_000 + b"y" * 600_000 + b" word"
    first, last, stem, word = toxicity.word_buckets(long)
    assert len(set(word[:100_000])) == 1 and word[-1] == word[0] and (first[-1], last[-1]) == (len(long) - 4, len(long))


def test_scores(spark):
    rnd = random.Random(3)
    def text(toxic, n=60):
        words = rnd.choices(WORDS, k=n)
        for _ in range(4 * toxic):
            words[rnd.randrange(20, 30)] = rnd.choice(INSULTS).title()
        return " ".join(words)
    rows = [(k, text(k % 5 == 0)) for k in range(1500)]
    odd = [(-1, None), (-2, ""), (-3, "?!"), (None, text(1)), (-4, text(0, 100_000)), (-5, "é 漢 " + text(1))]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as own_id")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)] + [(5, 0), (7, None), (8, 3), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == 1506 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([(got[k].score >= 0.5) == (k % 5 == 0) for k in range(1000, 1500)]) > 0.98
    assert got[-1] == got[-2] == got[-3] and got[-1].score < 0.5 and not got[-1].passages
    assert got[-4].score < 0.5 < got[-5].score
    found = dict(rows + odd)
    best = max(got[-5].passages, key=lambda p: p.evidence)
    inside = found[-5][best.first:best.last]
    assert inside.split()[0].lower() in INSULTS and inside.split()[-1].lower() in INSULTS
    untaught = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where("toxic = 1")))
    assert {round(r.toxicity.score, 9) for r in untaught.collect()} == {round(202 / 203, 9)}
    none = toxicity.learn_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
