"""From provider responses to one typed bar per symbol and day.

``flatten_quotes`` turns each response into one text row per bar element,
``cleanse_bars`` types the values, and ``latest_bars`` keeps one bar per
symbol and day from the latest-landed response. The deduplicated bars are
the input of every analytic (trend features, Markov matrices, checks).

Scale: flattening is a narrow map over the responses (no shuffle). The only
shuffle is the deduplication on ``(symbol, date)``; a partial top-1 runs on
the map side first, so a symbol fetched every day (many copies of the same
bar) is reduced before it is shuffled and spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.hashing import is_json
from quotelake.functions.parsing import parse_bar_date, parse_price, parse_volume

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")

# Shape of one element of data.tradesTable.rows; every value is text.
BAR_ELEMENT_TYPE = "struct<date:string,open:string,high:string,low:string,close:string,volume:string>"
# The part of a bar-provider response the bars are read from; other keys are skipped.
PAYLOAD_SCHEMA = "data struct<symbol:string, tradesTable:struct<rows:array<{element}>>>"


def flatten_payload(body: Column) -> tuple[Column, Column]:
    """Symbol and bar-element array of a JSON body.

    Parsing with a declared schema streams through the text and skips every
    field it does not name, which is far cheaper than building the whole
    value. It does not reject text after the value, so callers check
    validity separately (``is_json``). One element that isn't an object makes
    the whole array unreadable at once; its elements are then read one by one,
    and only the bad one has NULL values.
    """
    parsed = F.from_json(body, PAYLOAD_SCHEMA.format(element=BAR_ELEMENT_TYPE))["data"]
    texts = F.from_json(body, PAYLOAD_SCHEMA.format(element="string"))["data"]
    one_by_one = F.transform(texts["tradesTable"]["rows"], lambda e: F.from_json(e, BAR_ELEMENT_TYPE))
    return F.coalesce(parsed["symbol"], texts["symbol"]), F.coalesce(parsed["tradesTable"]["rows"], one_by_one)


def flatten_quotes(responses: DataFrame, body: str = "body", id_col: str = "response_id",
                   keep: Sequence[str] = (), validated: bool = False) -> DataFrame:
    """One text row per element of ``data.tradesTable.rows`` of each valid JSON body.

    ``position`` is the 0-based index in the array; repeated elements are
    kept. A missing or empty array, or ``"data": null``, gives no rows. Only
    ``date`` is typed here (``M/D/YYYY`` or ``YYYY-MM-DD``); the other values
    stay text, NULL where the key is missing. ``keep`` names extra columns
    of ``responses`` to carry along. ``validated`` skips the validity check
    for bodies already known to be valid JSON (landed payloads).
    """
    symbol, rows = flatten_payload(F.col(body))
    valid = responses if validated else responses.where(is_json(F.col(body)))
    parsed = valid.select(id_col, *keep, symbol.alias("symbol"), rows.alias("_rows"))
    exploded = parsed.select(id_col, *keep, "symbol",
                             F.posexplode("_rows").alias("position", "_e"))
    return exploded.select(
        id_col, *keep,
        F.col("position").cast("int").alias("position"),
        "symbol",
        parse_bar_date("_e.date").alias("date"),
        *[F.col(f"_e.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def cleanse_prices(flat: DataFrame) -> DataFrame:
    """Turn the four price texts into ``decimal(13,4)`` (see ``parse_price``)."""
    return flat.select("response_id", "position", "symbol", "date",
                       *[parse_price(c).alias(c) for c in PRICE_COLUMNS])


def cleanse_volume(flat: DataFrame) -> DataFrame:
    """Turn the volume text into ``bigint`` (see ``parse_volume``)."""
    return flat.select("response_id", "position", parse_volume("volume").alias("volume"))


def cleanse_bars(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bars: prices as ``decimal(13,4)`` and volume as ``bigint``, in one projection."""
    return flat.select("response_id", "position", *keep, "symbol", "date",
                       *[parse_price(c).alias(c) for c in PRICE_COLUMNS],
                       parse_volume("volume").alias("volume"))


def cleansed_bars(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten and cleanse in one narrow pass over the responses."""
    return cleanse_bars(flatten_quotes(responses, keep=keep), keep=keep)


def latest_bars(cleansed: DataFrame, order_col: str = "response_id") -> DataFrame:
    """One bar per ``(symbol, date)``: from the greatest ``response_id``, then the lowest position.

    Rows with a NULL symbol or date are dropped; NULL values of the kept row
    stay NULL.
    """
    w = Window.partitionBy("symbol", "date").orderBy(F.col(order_col).desc(), F.col("position").asc())
    return (cleansed
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1")
            .select(*BAR_COLUMNS))


def bar_revisions(cleansed: DataFrame) -> DataFrame:
    """Symbol-days whose values differ between responses.

    ``versions`` counts distinct ``(open, high, low, close, volume)`` tuples
    (NULL equal to NULL), ``responses`` distinct response ids.
    """
    values = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "volume")])
    return (cleansed
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.count_distinct(values).alias("versions"),
                 F.count_distinct("response_id").alias("responses"))
            .where("versions >= 2"))


def bad_columns(columns: Sequence[str] = BAR_COLUMNS) -> Column:
    """Names of the NULL columns among ``columns``, in that order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                    lambda x: x.isNotNull())


def quarantine_bad_bars(cleansed: DataFrame) -> DataFrame:
    """Bars with a missing or unparseable field, naming the bad fields."""
    return (cleansed
            .select("response_id", "position", bad_columns().alias("bad_columns"))
            .where(F.size("bad_columns") > 0))


def good_bars(cleansed: DataFrame) -> DataFrame:
    """Bars with every field present and parsed."""
    cond = F.lit(True)
    for c in BAR_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cleansed.where(cond)


def bar_versions(cleansed: DataFrame) -> DataFrame:
    """Every version of each bar, with the responses that began and ended it.

    Responses count in landing order (``response_id``), each with its row of lowest position. A version
    begins where a value differs from the row before (NULL equals NULL), so values that return after a
    change begin a new one. The bars as known once response N had landed are the rows with
    ``from_response_id`` <= N whose ``to_response_id`` is NULL or greater than N.
    """
    values = ("open", "high", "low", "close", "volume")
    landed = Window.partitionBy("symbol", "date").orderBy("response_id", "position")
    in_order = Window.partitionBy("symbol", "date").orderBy("response_id")
    first_of_response = ~F.lag("response_id").over(landed).eqNullSafe(F.col("response_id"))
    same = F.lag(F.struct(*values)).over(in_order).eqNullSafe(F.struct(*values))
    return (cleansed
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .withColumn("_first", first_of_response).where("_first")
            .withColumn("_same", same).where("NOT _same")
            .select("symbol", "date", F.row_number().over(in_order).alias("version"), *values,
                    F.col("response_id").alias("from_response_id"),
                    F.lead("response_id").over(in_order).alias("to_response_id")))
