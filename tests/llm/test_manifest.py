"""Merkle manifests against a plain version that hashes whole trees."""

import hashlib
import random

from pyspark.sql import functions as F

from quotelake.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at):
    """The root over ``nodes``, and the siblings of the one at ``at`` as (left, right) by level."""
    path = []
    while len(nodes) > 1:
        run = nodes[at - at % 3:at - at % 3 + 3]
        path.append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
        nodes, at = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], at // 3
    return nodes[0], path


def plain(rows):
    """(row_id, digest, subroot, root, proof, folded) of rows (source, id, digest, found)."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, *r[1:])) for s in sources}
    subroots = [climb([r[2] for r in trees[s]], 0)[0] for s in sources]
    out = []
    for k, s in enumerate(sources):
        root, upper = climb(subroots, k)
        for at, (_, own, digest, found) in enumerate(trees[s]):
            path = climb([r[2] for r in trees[s]], at)[1] + upper
            for left, right in path:
                found = h(left, found, right)
            out.append((own, digest, subroots[k], root, h(*(a + b for a, b in path)), found))
    return out


def test_equals_whole_trees(spark):
    rnd = random.Random(1)
    sizes = {None: 1, "": 2, "one": 1, "é": 3, "z": 4, "hot": 2200, "block": 729, "more": 730, **{f"s{i}": 1 for i in range(5)}}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            own = rnd.randrange(10**9)
            rows.append((source, own, h(str(own)), h(str(own) if rnd.random() < 0.5 else "changed")))
    rows += [("hot", None, h("x"), h("x")), rows[20], rows[20]]
    rnd.shuffle(rows)
    given = spark.createDataFrame(rows, "source string, id long, digest string, found string").withColumn("tree", F.lit("clash"))
    key = lambda r: [str(x) for x in r]
    assert sorted(map(tuple, manifest.check_rows(given, "source", "id").collect()), key=key) == sorted(plain(rows), key=key)
    lone = given.where("source = 'one'")
    row = manifest.check_rows(lone, "source", "id").first()
    assert row.root == row.subroot == row.digest and row.proof == h()
    assert manifest.check_rows(given.limit(0), "source", "id").count() == 0


def test_row_digest(spark):
    rows = spark.createDataFrame([(1, "é"), (None, None), (12, "")], "a long, b string")
    assert [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()] == [
        h("1:12:é"), h("--"), h("2:120:")]
