"""Column expressions that turn provider text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(13,4)"

# Month-first dates as the bar provider writes them, and ISO dates.
BAR_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

# After removing '$' and ',': optional sign, at most nine integer digits, an
# optional fraction. Anchored at both ends; no surrounding space is allowed.
PRICE_PATTERN = r"^[+-]?[0-9]{1,9}(\.[0-9]+)?\z"
VOLUME_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str) -> Column:
    """Currency text such as ``$1,002.50`` to ``decimal(13,4)``; NULL if it does not parse.

    More than four decimals round half up; ``N/A``, empty text and values
    of ten or more integer digits give NULL.
    """
    text = F.translate(_col(c), "$,", "")
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_volume(c: Column | str) -> Column:
    """Grouped digits such as ``12,345,678`` to ``bigint``; ``N/A`` counts as 0."""
    c = _col(c)
    digits = F.translate(c, ",", "")
    return (F.when(c == F.lit("N/A"), F.lit(0).cast("bigint"))
            .when(digits.rlike(VOLUME_PATTERN), digits.try_cast("bigint")))


def parse_bar_date(c: Column | str) -> Column:
    """``M/D/YYYY`` or ``YYYY-MM-DD`` to midnight as ``timestamp_ntz``; NULL for other
    forms and for days that do not exist."""
    c = _col(c)
    parsed = [F.try_to_date(c, fmt) for fmt in BAR_DATE_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` to midnight as ``timestamp_ntz``."""
    return F.try_to_date(_col(c), "yyyy-MM-dd").cast("timestamp_ntz")


def second_word(c: Column | str) -> Column:
    """The second space-separated word of a header such as ``1. open``."""
    return F.trim(F.split_part(_col(c), F.lit(" "), F.lit(2)))
