"""Find license notices in documents.

Texts and templates are compared by shingles of five words. A text is cut into windows of twice a template's
length that overlap by half, so one of them holds any copy of it whole. A template is retrieved where a window
has the same MinHash in one of 20 bands; a window that holds a copy shares at least two fifths of its
shingles and is missed once in 25,000 times. What is retrieved is verified by the exact share of the template's shingles.

A band can only collide at a shingle that is one of the template's own minima. Windows are therefore formed
around such shingles only, which finds the same collisions as hashing every window.

Notices of related licenses share most of their words. Where several match the same words of a text, the one
that is contained best counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.words import alnum_word_array

SHINGLE_WORDS = 5
BANDS = 20
LEAST_CONTAINED = 0.8
#: About how many template minima are compared with every shingle at once; more take another pass over the texts.
MOST_MINIMA = 200_000

#: Short names and usual notices of common licenses.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    # The two BSD licenses differ in what follows the second clause.
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS "
                     "PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "has dedicated all copyright and related and neighboring rights to this software to the public domain "
                "worldwide"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license, text)."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _shingles(words: Column) -> Column:
    """A hash of every five consecutive words; of all words if there are fewer.

    Word hashes are shifted by their place and combined: first two words, then four, then five.
    """
    def beside(a: Column, b: Column, places: int) -> Column:
        n = F.size(a) - places
        return F.zip_with(F.slice(a, 1, n), F.slice(b, places + 1, n), lambda x, y: x.bitwiseXOR(F.shiftleft(y, places)))

    def bound(value: Column, use) -> Column:
        # A one-element array evaluates a value once, however often it is used.
        return F.element_at(F.transform(F.array(value), use), 1)

    def hashes(own: Column) -> Column:
        fours = bound(beside(own, own, 1), lambda twos: beside(twos, twos, 2))
        return F.when(F.size(own) >= SHINGLE_WORDS, F.zip_with(
            F.slice(fours, 1, F.size(own) - 4), F.slice(own, 5, F.size(own) - 4),
            lambda x, y: x.bitwiseXOR(F.shiftleft(y, 4)))).when(
            F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<bigint>"))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _minhash(shingles: Column, band: Column) -> Column:
    """The shingle that comes first in the band's order."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("at"), s.alias("s"))))["s"]


def _matches(hashed: DataFrame, minima: DataFrame, least_contained: float) -> DataFrame:
    """Windows that hold a template: (doc_id, license, template, contained, places of the shared shingles)."""
    known = [r.shingle for r in minima.select("shingle").distinct().collect()]
    longest = max((r.length for r in minima.select("length").distinct().collect()), default=0)
    # Only the surroundings of a hit that its windows can reach go on with it, not the whole text.
    reach = lambda at: F.greatest(at - 2 * longest, F.lit(0))
    hits = hashed.select("doc_id", F.explode(F.transform(
        F.filter(F.transform("all", lambda s, i: F.when(s.isin(known), F.struct(i.alias("at"), s.alias("shingle")))),
                 lambda x: x.isNotNull()),
        lambda hit: F.struct(hit["at"].alias("at"), hit["shingle"].alias("shingle"), reach(hit["at"]).alias("from"),
                             F.slice("all", reach(hit["at"]) + 1, 4 * longest + 1).alias("near")))).alias("hit")).select(
        "doc_id", "hit.*")
    # Windows start at every multiple of the template's length; each shingle lies in two of them.
    windows = hits.join(F.broadcast(minima), "shingle").withColumn("start", F.explode(F.array_distinct(F.transform(
        F.array(F.lit(1), F.lit(0)), lambda back: F.greatest(F.floor(F.col("at") / F.col("length")) - back, F.lit(0))
        * F.col("length"))))).withColumn("window", F.slice(
            "near", (F.col("start") - F.col("from") + 1).cast("int"), 2 * F.col("length")))
    collided = windows.where(_minhash(F.col("window"), F.col("band")) == F.col("shingle"))
    contained = F.size(F.array_intersect("own", "window")) / F.size("own")
    places = F.filter(F.transform("window", lambda s, i: F.when(F.array_contains("own", s), F.col("start") + i)),
                      lambda place: place.isNotNull())
    return collided.withColumn("contained", contained).where(F.col("contained") >= least_contained).select(
        "doc_id", "license", "template", "start", "contained", places.alias("places"))


def find_licenses(docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  least_contained: float = LEAST_CONTAINED, most_minima: int = MOST_MINIMA) -> DataFrame:
    """Return (doc_id, license, contained, notices), a row for each license that a document mentions.

    ``templates`` has (license, text). ``contained`` is the largest share of a template's shingles found in one
    window, and ``notices`` how many templates of the license were found. A template counts only if it is the best
    contained one at some word of the text; ties all count. Null and empty texts hold none, templates without
    words are never found, and repeated rows count once.
    """
    own = templates.select("license", F.xxhash64("license", "text").alias("template"),
                           F.array_distinct(_shingles(alnum_word_array(F.col("text")))).alias("own"),
                           F.size(_shingles(alnum_word_array(F.col("text")))).alias("length")).where("length > 0")
    minima = own.distinct().withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))).withColumn(
        "shingle", _minhash(F.col("own"), F.col("band")))
    hashed = docs.select(F.col(doc_id).alias("doc_id"), _shingles(alnum_word_array(F.col(text))).alias("all"))
    groups = max(1, -(-minima.select("shingle").distinct().count() // most_minima))
    matches = reduce(DataFrame.union, [
        _matches(hashed, minima.where(F.pmod("template", F.lit(groups)) == group), least_contained) for group in range(groups)])
    best = F.max("contained").over(Window.partitionBy("doc_id", "place"))
    return (matches.dropDuplicates(["doc_id", "template", "start"])
            .select("doc_id", "license", "template", "contained", F.explode("places").alias("place"))
            .withColumn("best", best).where("contained = best")
            .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.count_distinct("template").alias("notices")))
