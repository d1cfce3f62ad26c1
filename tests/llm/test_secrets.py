"""Random-looking tokens among ordinary names. All names and secrets are made up for the test."""

import random
import string
import time

from quotelake.llm import secrets

WORDS = "Update Schools Guide Garden River Yellow Paper Window Travel Summer Coffee Bridge Camera Doctor Planet Winter".split()


def found(spark, texts):
    """Which texts have a token that looks random."""
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id for r in rows if any(s.kind == secrets.RANDOM for s in r.secrets)}


def test_names_and_addresses_are_not_reported(spark):
    rnd = random.Random(1)
    name = lambda: "".join(rnd.sample(WORDS, 4)) + str(rnd.randrange(100))
    url = lambda: "https://example.com/" + "/".join(rnd.sample(WORDS, 3)).lower() + f"/{rnd.randrange(2000)}-" + "-".join(rnd.sample(WORDS, 3)).lower()
    keys = ["".join(rnd.choices(signs, k=40)) for signs in (string.ascii_letters, string.ascii_lowercase, string.ascii_letters + string.digits)
            for _ in range(20)]
    texts = [f"See {name()} or" for _ in range(300)] + [f"at {url()} ." for _ in range(300)] + [f"key {k}" for k in keys]
    got = found(spark, texts)
    assert len([k for k in got if k < 600]) < 0.05 * 600
    assert len([k for k in got if k >= 600]) > 0.8 * len(keys)  # those of letters only, too
    assert len(found(spark, texts[:600])) < 0.05 * 600


def test_long_tokens_and_many_matches(spark):
    rnd = random.Random(2)
    image = "".join(rnd.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    begin = time.time()
    many = "é token=abcdef, " * 60_000
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame(
        [(0, f"<img src='data:{image}'>"), (1, many)], "doc_id long, text string")).collect()}
    assert time.time() - begin < 60
    assert [s.kind for s in rows[0] if s.last - s.first > 1000] == [secrets.RANDOM]
    assert len(rows[1]) == 60_000 and [(s.first, s.last) for s in rows[1][-1:]] == [(16 * 59_999 + 2, 16 * 59_999 + 14)]
