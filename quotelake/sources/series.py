"""Daily series of the second provider, flattened into one row per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import parse_iso_date, second_word

# Key of the day-indexed object in a series body.
SERIES_KEY = "Time Series (Daily)"
# Declared shape of that object: day -> field header ('1. open', ...) -> decimal text.
SERIES_TYPE = "map<string,map<string,string>>"
DAILY_QUOTES_COLUMNS = ("response_id", "symbol", "date", "open", "high", "low", "close", "volume")


def _series(series_key: str):
    path = "$['" + series_key.replace("'", "\\'") + "']"
    return F.try_variant_get(F.try_parse_json("body"), path, SERIES_TYPE)


def flatten_series(responses: DataFrame, series_key: str = SERIES_KEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per day of every body holding an object under ``series_key``.

    Each field is named by the second word of its header ('1. open' gives
    open); values parse as double (prices) and bigint (volume), NULL when
    missing or unparseable. Overlapping responses keep all their rows. ``keep``
    names further columns of ``responses`` to carry along.
    """
    days = (responses
            .select("response_id", "symbol", *keep, F.explode(_series(series_key)).alias("day", "fields")))
    return days.select(
        "response_id", "symbol", parse_iso_date("day").alias("date"),
        *[field(c).try_cast("double").alias(c) for c in ("open", "high", "low", "close")],
        field("volume").try_cast("bigint").alias("volume"), *keep)


def field(name: str, fields: str = "fields"):
    """The value of the first header whose second word is ``name`` ('4. close' for close)."""
    matching = F.map_filter(fields, lambda k, v: second_word(k) == F.lit(name))
    return F.try_element_at(F.map_values(matching), F.lit(1))


def bodies_without_series(responses: DataFrame, series_key: str = SERIES_KEY) -> DataFrame:
    """Responses whose body holds no series object: rate-limit notes, errors, invalid JSON."""
    return responses.where(_series(series_key).isNull()).select("response_id", "symbol", "received_at", "body")
