"""License, boilerplate, mixing and secret operators against plain Python. All texts and secrets are made up."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quotelake.llm import boilerplate, licenses, mixture, secrets, simhash

DOCS = "doc_id long, text string, source string"


def test_licenses(spark):
    rnd = random.Random(1)
    filler = lambda n: " ".join("w" + str(rnd.randrange(10**6)) for _ in range(n))
    mit = next(t for name, t in licenses.NOTICES if name == "MIT" and len(t) > 100)
    edited = mit.replace("granted", "given", 1)
    texts = [filler(300) + " " + mit.upper() + "! " + filler(50), mit, "released under the MIT license", edited + filler(9),
             " ".join(mit.split()[:12]), filler(30), "", None, "MIT license", filler(40_000) + " Licensed under CC BY 4.0."]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(2, texts[2], "s")], DOCS)
    got = {(r.doc_id, r.license): r.contained for r in licenses.find_licenses(docs, licenses.license_templates(spark)).collect()}
    assert set(got) == {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "MIT"), (9, "CC-BY-4.0")}
    assert got[0, "MIT"] == got[1, "MIT"] == 1 and 0.8 <= got[3, "MIT"] < 1
    assert licenses.find_licenses(docs.limit(0), licenses.license_templates(spark)).count() == 0


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation{} either version {} of the License, or (at your option) any later version. It comes without warranty.")
    bsd = ("Redistribution and use in source and binary forms are permitted. 2. Redistributions in binary form must reproduce the above "
           "copyright notice in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY "
           "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    texts = {"GPL-3.0": gnu.format("General Public License", ",", "3"), "GPL-2.0": gnu.format("General Public License", ";", "2"),
             "AGPL-3.0": gnu.format("Affero General Public License", ",", "3"),
             "LGPL-3.0": gnu.format("Lesser General Public License", ",", "3"),
             "LGPL-2.1": gnu.format("Lesser General Public License", ";", "2.1"),
             "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(third),
             "Unlicense": "This is free and unencumbered software released into the public domain."}
    both = texts["AGPL-3.0"] + " " + texts["GPL-3.0"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts.values(), both])], DOCS)
    want = {(i, name) for i, name in enumerate(texts)} | {(len(texts), "AGPL-3.0"), (len(texts), "GPL-3.0")}
    templates = licenses.license_templates(spark)
    for most in (licenses.MOST_MINIMA, 100):  # the second takes several passes
        assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs, templates, most_minima=most).collect()} == want


def test_many_notices_in_one_text_take_linear_time(spark):
    notice = "This work is licensed under a Creative Commons Attribution 4.0 International License and w{} more. "
    docs = spark.createDataFrame([(1, "".join(notice.format(i) for i in range(20_000)), "s")], DOCS)
    found = licenses.find_licenses(docs, licenses.license_templates(spark)).collect()
    assert [tuple(r) for r in found] == [(1, "CC-BY-4.0", 1.0, 1)]


def test_boilerplate(spark):
    shared, near, own = "Read our cookie policy here", "This line is on four sites only", "Some text of page number "
    rows = [(i, f"{own}{i}\n{shared}\n{own}{i} again, and more of it" + (f"\n{near}" if i < 4 else ""), f"s{i % 6}") for i in range(40)]
    copy = "\n".join(f"A copied story, line {n}" for n in range(5))
    rows += [(100 + i, copy, f"s{i}") for i in range(6)] + [(200, None, "s1"), (201, "", None), (202, shared, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lines_removed", F.lit("clash"))
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.remove_spread_lines(docs).collect()}
    want = {i: (t, 0) for i, t, _ in rows} | {i: (t.replace("\n" + shared, ""), 1) for i, t, _ in rows[1:40]}
    assert got == want  # the first page keeps the line, copies stay whole
    assert boilerplate.remove_spread_lines(docs.limit(0)).count() == 0


def test_boilerplate_of_short_pages(spark):
    head, foot = "A long header that stands on every site of the network", "A long footer that stands on every site, too"
    rows = [(0, head, "s0"), (1, foot, "s1")] + [(i, f"{head}\nOwn text of page {i}\n{foot}", f"s{i % 6}") for i in range(2, 20)]
    rows += [(30, f"{foot}\n{head}", "s1")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: (head, 0), 1: (foot, 0), 30: ("", 2)} | {i: (f"Own text of page {i}", 2) for i in range(2, 20)}


def test_short_boilerplate(spark):
    rows = [(i, f"Own text {i} {{\nLog in\n}}\n---\nПодробнее", f"s{i % 6}") for i in range(12)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: (rows[0][1], 0)} | {i: (f"Own text {i} {{\n}}\n---", 2) for i in range(1, 12)}


def test_poisson_mix(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "a" if i % 4 else "b") for i in range(4000)] + [(None, "x", None)], DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 5.0)], "source string, weight double")
    rates = mixture.target_rates(docs, weights=weights)
    mixed = mixture.mix_sources(docs, rates).collect()
    count = Counter(r.source for r in mixed)
    for source, expected in (("a", 1000), ("b", 3000)):
        assert abs(count[source] - expected) < 5 * math.sqrt(expected)
    copies = Counter(Counter(r.doc_id for r in mixed if r.source == "b").values())
    for k in range(1, 7):  # the counts follow the Poisson distribution around a rate of 3
        expected = 1000 * math.exp(-3) * 3**k / math.factorial(k)
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected)
    assert sorted(mixed) == sorted(mixture.mix_sources(docs, rates).collect())
    assert {r.source for r in mixture.mix_sources(docs, mixture.target_rates(docs)).collect()} <= {"a", "b", None}
    assert mixture.mix_sources(docs.limit(0), mixture.target_rates(docs.limit(0))).count() == 0


def test_secrets(spark):
    rnd = random.Random(4)
    base64 = ["".join(rnd.choices(secrets.ENCODINGS[-1][1], k=40)) for _ in range(30)]
    wordy = ["thisIsTheLongNameOfSomeMethodNumber" + str(i) for i in range(30)]
    texts = [None, "", "é password: 'hunter22' secret=token:abcdefgh", "AKIA" + "B" * 15, "x AKIA" + "B" * 16 + " y",
             "ab" * 12 + " " + "ab" * 11, "API_KEY=abcde apikey = 'abcdef'", "𝒳 token=" + "0f" * 20, "token=abcdef " * 300,
             *base64, *wordy]
    forms = [(kind, re.compile(p.replace("(?i)", ""), re.I if "(?i)" in p else 0), g, n) for kind, p, g, n in secrets.FORMS]
    random_found = {}
    for row in secrets.find_secrets(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)).collect():
        text = texts[row.doc_id] or ""
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, p, g, n) in enumerate(forms)
                      for m in p.finditer(text) if len(m.group(g)) >= n)
        assert [tuple(s) for s in row.secrets if s.kind != secrets.RANDOM] == want, text
        random_found[row.doc_id] = any(s.kind == secrets.RANDOM for s in row.secrets)
    assert sum(random_found[i] for i in range(9, 39)) >= 27
    assert sum(random_found[i] for i in range(39, 69)) <= 3


def test_any_other_columns(spark):
    rows = [(k, f"Own text {k}\nA line on all of the sites", f"s{k % 6}") for k in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    names = ["_id", "id", "lines", "doc", "kept", "key", "copies", "chances", "_source", "draws", "order", "rate", "a.b", "one_keeper"]
    clash = docs.withColumns({name: F.lit(name) for name in names})
    for result, added in ((boilerplate.remove_spread_lines(clash), "lines_removed"),
                          (mixture.mix_sources(clash, mixture.target_rates(clash, size=3.0)), "copy"),
                          (simhash.drop_near_duplicates(clash), None)):
        assert result.columns == clash.columns + [added] * bool(added)
        found = result.collect()
        assert found and all(r[name] == name for r in found for name in names)


def test_high_rates(spark):
    docs = spark.createDataFrame([(k, "t", "big" if k else "small") for k in range(40)], DOCS)
    rates = spark.createDataFrame([("big", 400.0), ("small", 1_000_000.0)], "source string, rate double")
    count = {r.doc_id: r["count"] for r in mixture.mix_sources(docs, rates).groupBy("doc_id").count().collect()}
    assert abs(count.pop(0) - 1_000_000) < 5_000
    mean = sum(count.values()) / 39
    assert abs(mean - 400) < 5 * 20 / math.sqrt(39) and 100 < sum((n - mean)**2 for n in count.values()) / 38 < 1000
