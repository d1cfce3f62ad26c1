"""Fingerprints and near-duplicate groups, against all pairs of a small set."""

import random

import numpy as np
import pytest
import xxhash

from quotelake.llm import simhash
from quotelake.llm.components import local_components, star_components


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(keys, prints, bits=3):
    leader = list(range(len(keys)))

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for i in range(len(keys)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                leader[find(i)] = find(j)
    least = {}
    for i, k in enumerate(keys):
        least[find(i)] = min(k, least.get(find(i), k))
    return {k: least[find(i)] for i, k in enumerate(keys)}


@pytest.mark.parametrize("text", ["", "one", "one two", "One  two\tthree", "é É x y z w " * 9, "a b c " * 30_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("dense", [0, 256])
@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_equal_all_pairs(monkeypatch, dense, bits):
    monkeypatch.setattr(simhash, "DENSE", dense)
    monkeypatch.setattr(simhash, "MATCHES", 50)
    rnd = random.Random(bits)
    prints = set()
    for _ in range(40):
        at = rnd.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            at ^= sum({1 << rnd.randrange(64) for _ in range(rnd.randint(1, 5))})
    prints = sorted(prints)
    known = np.array(prints, np.uint64)
    member, leader = simhash.near_links(np.tile(known, 4), np.repeat(np.arange(4), len(known)), bits)
    found = local_components(len(prints), np.searchsorted(known, member), np.searchsorted(known, leader))
    assert {i: int(x) for i, x in enumerate(found)} == plain_groups(range(len(prints)), prints, bits)


def test_groups(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choices("abcdefghijklmnop", k=90)) for _ in range(12)]
    texts = [None, "", " ", "word", "Word"] + base + base[:3] + [
        b.replace(b[30:33], "q z", 1) for b in base] + [base[0] + " tail"]
    docs = spark.createDataFrame([(100 - i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(list(prints), list(prints.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chains_and_hubs_become_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 190)] + [(7, 7), (3, 2), (300, 301)]
    roots = {r.node: r.root for r in star_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 190)}, 200: 100, 301: 300}
