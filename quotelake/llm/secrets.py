"""Find secrets in texts: known forms, and strings that look random.

Long tokens are tested for randomness in the alphabet of the encoding they seem to be in: chi-squared for even use
of the alphabet, runs above and below its middle, and serial correlation. Names made of ordinary words fail these
tests, the longer they are the more clearly. How often they pass all the same is measured for each length class on
made-up names, and tokens are reported only while ordinary ones stay a small share of those reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.session import checkpoint_root

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group that counts, and the fewest characters it must have.
FORMS = (("assign", ASSIGNED, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Encodings in the order in which they are tried: the characters of a token, and the alphabet.
#: Letters stand in the order of their frequency in words, so that words use its quarters unevenly.
#: The last one is also met with - and _ for + and /.
_COMMON, _RARE = "etaoinsrhldcumfp", "gwybvkxjqz"
ENCODINGS = (
    ("[0-9]+", "0123456789"),
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[a-z]+", _COMMON + _RARE),
    ("[A-Z]+", (_COMMON + _RARE).upper()),
    ("[A-Z2-7]+", (_COMMON + _RARE).upper() + "234567"),
    ("[0-9a-z]+", _COMMON + _RARE + "0123456789"),
    ("[0-9A-Z]+", (_COMMON + _RARE).upper() + "0123456789"),
    ("[A-Za-z]+", _COMMON + _RARE + (_COMMON + _RARE).upper()),
    (".+", _COMMON + _RARE + "0123456789+/" + (_COMMON + _RARE).upper()),
)
#: Ordinary names are made of these common words; so many are made for each of these lengths.
WORDS = ("the update school guide name list user page file time get set new data group text value test type count "
         "view index order report service client server message public private number system project default "
         "config result error state table line image link search first last next open close start end small "
         "market house water power country people world life work part case week company question student "
         "family government night point home mother area money story fact month right study book job word "
         "business issue side kind head").split()
NAMES = 3000
NAME_LENGTHS = (20, 23, 32, 46, 64)
FALSE_DISCOVERIES = 0.05
#: Matches are numbered in groups of this size.
GROUP = 256
#: P-values are compared in so many steps for each power of ten, down to LEAST_P.
P_STEPS = 20
LEAST_P = 1e-12

_SPANS = "array<struct<first:int,last:int,token:string>>"


def _matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """(first, last, token) of the leftmost matches whose ``group`` has ``least`` characters.

    Offsets are code points, the end exclusive. They add up from the matches and what stands between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("token"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"))
    none = F.array().cast(_SPANS)

    def add(state: Column, row: Column) -> Column:
        first = state["at"] + F.length(row["gap"])
        last = first + F.length(row["token"])
        own = F.array(F.struct(first.alias("first"), last.alias("last"), row["token"].alias("token")))
        return F.struct(last.alias("at"), F.when(
            F.length(row["counted"]) >= least, F.concat(state["found"], own.cast(_SPANS))).otherwise(
            state["found"]).alias("found"))

    # Adding to an array copies it, so matches are added up in small groups, which are then joined.
    def grouped(rows: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / GROUP).cast("int")),
                             lambda k: F.slice(rows, k * GROUP + 1, GROUP))
        size = lambda rows: F.aggregate(rows, F.lit(0), lambda n, r: n + F.length(r["gap"]) + F.length(r["token"]))
        begins = F.aggregate(F.transform(groups, size), F.array(F.lit(0)),
                             lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
        return F.flatten(F.zip_with(groups, begins, lambda own, begin: F.aggregate(
            F.coalesce(own, F.slice(rows, 1, 0)), F.struct(begin.alias("at"), none.alias("found")), add, lambda s: s["found"])))

    return F.when(F.regexp_like(text, F.lit(pattern)), _bound(rows, grouped)).otherwise(none)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once: a one-element array binds it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _beyond(z: Column) -> Column:
    """The chance that a standard normal number exceeds ``z``, to about three decimals."""
    return _bound(z, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """P-value under which a token isn't random in its encoding: three tests, the smallest counted three times."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for form, own in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(f"^{form}$"), own).otherwise(alphabet)

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def sums(of: Column) -> Column:
        """What the tests need of the codes, each in one pass."""
        code, size, n = of["code"], of["size"], F.size(of["code"])
        pairs = F.zip_with(F.slice(code, 1, n - 1), F.slice(code, 2, n - 1), lambda a, b: F.struct(
            ((a * 2 >= size) != (b * 2 >= size)).cast("double").alias("change"), ((a - of["mean"]) * (b - of["mean"])).alias("product")))
        quarters = F.array(*[F.size(F.filter(code, lambda c: (c >= F.ceil(q * size / 4)) & (c < F.ceil((q + 1) * size / 4))))
                             for q in range(4)])
        return F.struct(
            n.alias("n"), size.alias("size"), quarters.alias("quarters"),
            F.size(F.filter(code, lambda c: c * 2 >= size)).alias("high"),
            total(F.transform(code, lambda c: (c - of["mean"]) * (c - of["mean"]))).alias("varied"),
            F.aggregate(pairs, F.struct(F.lit(0.0).alias("change"), F.lit(0.0).alias("product")), lambda s, p: F.struct(
                (s["change"] + p["change"]).alias("change"), (s["product"] + p["product"]).alias("product"))).alias("pairs"))

    def tests(of: Column) -> Column:
        n, size, high = of["n"], of["size"], of["high"]
        expected = lambda q: n * (F.ceil((q + 1) * size / 4) - F.ceil(q * size / 4)) / size
        even = sum((F.pow(of["quarters"][q] - expected(q), F.lit(2)) / expected(q) for q in range(4)), F.lit(0.0))
        spread = 2 / (9 * 3)  # Wilson and Hilferty's normal form of chi-squared with 3 degrees of freedom
        uneven = _beyond((F.pow(even / 3, F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread))

        runs = _bound(2.0 * high * (n - high) / n, lambda mean: F.when(mean * (mean - 1) > 0, 2 * _beyond(
            F.abs(of["pairs"]["change"] - mean) / F.sqrt(mean * (mean - 1) / (n - 1)))).otherwise(0.0))
        linked = F.when(of["varied"] > 0, 2 * _beyond(F.abs(of["pairs"]["product"] / of["varied"]) * F.sqrt(n))).otherwise(0.0)
        return F.least(F.lit(1.0), 3 * F.least(uneven, runs, linked))

    codes = lambda of: F.transform(F.split(of["letters"], ""), lambda c: F.instr(of["alphabet"], c) - F.lit(1.0))
    given = F.struct(alphabet.alias("alphabet"), F.translate(token, "-_", "+/").alias("letters"))
    coded = lambda of: F.struct(codes(of).alias("code"), F.length(of["alphabet"]).alias("size"))
    centred = lambda of: F.struct(of["code"], of["size"], (total(of["code"]) / F.size(of["code"])).alias("mean"))
    for step in (coded, centred, sums, tests):
        given = _bound(given, step)
    return given


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length) * 2).cast("int")


def _class_of(length: int) -> int:
    return math.floor(math.log2(length) * 2)


def _step(p: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p, F.lit(LEAST_P))) * P_STEPS).cast("int")


def ordinary_names(spark: SparkSession) -> DataFrame:
    """Made-up names (token) of common words: joined, with capitals, underscores or slashes, and often a number."""
    words = F.array(*map(F.lit, WORDS))
    pick = lambda k: F.element_at(words, (F.pmod(F.xxhash64("id", k), F.lit(len(WORDS))) + 1).cast("int"))
    style = F.col("id") % 4
    word = lambda k: F.when(style == 0, F.initcap(pick(k))).when(style == 1, F.concat(pick(k), F.lit("_"))).when(
        style == 2, F.concat(pick(k), F.lit("/"))).otherwise(F.when(k == 1, pick(k)).otherwise(F.initcap(pick(k))))
    number = F.pmod(F.xxhash64("id"), F.lit(3000)).cast("string")
    return spark.range(NAMES).select("id", F.explode(F.array(*map(F.lit, NAME_LENGTHS))).alias("length")).select(F.concat(
        F.substr(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(max(NAME_LENGTHS) // 2)), word), ""), F.lit(1),
                 F.col("length") - F.length(number)), number).alias("token"))


def reporting_steps(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class the last step of p that is reported, so that at most a share of ``rate`` are ordinary names.

    Takes (length, p). The number of ordinary tokens up to a step is at most what it would be if all tokens were ordinary.
    Counts for each class and step are all that is gathered, so it grows with neither tokens nor texts.
    """
    classes = [_class_of(n) for n in NAME_LENGTHS]
    own = F.least(_length_class(F.col("length")), F.lit(classes[-1]))  # longer names look no more random
    counted = tokens.groupBy(own.alias("class"), _step(F.col("p")).alias("step")).agg(
        F.count("*").alias("found"), F.lit(0).cast("long").alias("names"))
    names = ordinary_names(tokens.sparkSession).groupBy(
        _length_class(F.length("token")).alias("class"), _step(randomness(F.col("token"))).alias("step")).agg(
        F.lit(0).cast("long").alias("found"), F.count("*").alias("names"))
    by_class = Window.partitionBy("class")
    upto = by_class.orderBy("step").rangeBetween(Window.unboundedPreceding, 0)
    totals = counted.unionByName(names).select(
        "class", "step", F.sum("found").over(by_class).alias("all"), F.sum("found").over(upto).alias("reported"),
        (F.sum("names").over(upto) / F.sum("names").over(by_class)).alias("passing"))
    met = F.col("passing") * F.col("all") <= rate * F.col("reported")
    return {r["class"]: r.step for r in totals.where(met & (F.col("reported") > 0)).groupBy("class").agg(
        F.max("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Return (doc_id, secrets) for every row; a null text counts as an empty one.

    ``secrets`` is an array of (first, rank, kind, last) in the order of the text: code point offsets, the end
    exclusive. Kinds are assign, access and hex for known forms, and random for other tokens that look random
    and don't overlap one of those.
    """
    checkpoint_root(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(F.col(doc_id).alias("doc_id"), *[
        _matches(value, pattern, group, least).alias(kind) for kind, pattern, group, least in FORMS],
        _matches(value, TOKEN).alias("tokens"))
    span = lambda kind, rank: lambda t: F.struct(t["first"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), t["last"])
    known = F.concat(*[F.transform(kind, span(kind, rank)) for rank, (kind, *_) in enumerate(FORMS)])
    apart = lambda t: ~F.exists("known", lambda k: (k["first"] < t["last"]) & (t["first"] < k["last"]))
    found = scanned.select("doc_id", known.alias("known"), "tokens").select("doc_id", "known", F.transform(
        F.filter("tokens", apart), lambda t: F.struct(t["first"], t["last"], (t["last"] - t["first"]).alias("length"),
                                                     randomness(t["token"]).alias("p"))).alias("tested")).checkpoint()
    steps = reporting_steps(found.select(F.inline("tested")), rate)
    own = lambda t: F.least(_length_class(t["length"]), F.lit(_class_of(NAME_LENGTHS[-1])))
    limit = lambda t: F.coalesce(*[F.when(own(t) == k, step) for k, step in steps.items()], F.lit(-1))
    random = F.filter("tested", lambda t: _step(t["p"]) <= limit(t))
    return found.select("doc_id", F.array_sort(F.concat(
        "known", F.transform(random, span(RANDOM, len(FORMS))))).alias("secrets"))
