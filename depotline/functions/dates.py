"""Date part expressions and date filters that support Parquet predicate pushdown."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from depotline.functions.sql_text import quoted
from depotline.sources.schemas import TIMESTAMP

# Default as-of date for reports.
REPORTING_DAY = date(2025, 1, 1)

# Month names in calendar order, keyed by language code.
MONTH_NAMES = {
    "en": (
        "January",
        "February",
        "March",
        "April",
        "May",
        "June",
        "July",
        "August",
        "September",
        "October",
        "November",
        "December",
    ),
    "tr": (
        "Ocak",
        "Şubat",
        "Mart",
        "Nisan",
        "Mayıs",
        "Haziran",
        "Temmuz",
        "Ağustos",
        "Eylül",
        "Ekim",
        "Kasım",
        "Aralık",
    ),
}

# Session config key that sets the language of month names in all views and reports.
LANGUAGE_CONFIG_KEY = "spark.depotline.language"


def timestamp(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def name_at_position(names: Sequence[str], position: Column | str) -> Column:
    """Look up a name by its 1-based position."""
    position_col = F.col(position) if isinstance(position, str) else position
    return F.element_at(F.lit(list(names)), position_col)


def session_language(spark: SparkSession) -> str:
    return spark.conf.get(LANGUAGE_CONFIG_KEY, "en")


def month_names(language: str) -> Sequence[str]:
    if language not in MONTH_NAMES:
        raise ValueError(
            f"the language must be one of {list(MONTH_NAMES)}, not {language!r}"
        )
    return MONTH_NAMES[language]


def month_name(spark: SparkSession, month: Column | str = "month") -> Column:
    """Return the month name in the session's language (English by default)."""
    return name_at_position(month_names(session_language(spark)), month).alias(
        "month_name"
    )


def month_name_sql(language: str, month: str = "month") -> str:
    return f"elt({month}, {', '.join(map(quoted, month_names(language)))})"


def year_month(column: str) -> list[Column]:
    return [F.year(column).alias("year"), F.month(column).alias("month")]


def quarter_of(month: str = "month") -> Column:
    return F.ceil(F.col(month) / 3).cast("int").alias("quarter")


def month_index(column: str) -> Column:
    """Return the number of months since year 0, so consecutive months get consecutive indices."""
    return F.year(column) * 12 + F.month(column) - 1


def year_month_of_index(index: str) -> list[Column]:
    """Convert a :func:`month_index` value back to year and month columns."""
    year = F.floor(F.col(index) / 12)
    month = F.col(index) % 12 + 1
    return [year.cast("int").alias("year"), month.cast("int").alias("month")]


def year_start(year: int) -> Column:
    return timestamp(date(year, 1, 1))


def in_years(column: str, years: Iterable[int]) -> Column:
    """Check whether a timestamp falls in ``years``, using ranges to allow predicate pushdown."""
    timestamp_col = F.col(column)
    ranges = [
        (timestamp_col >= year_start(year)) & (timestamp_col < year_start(year + 1))
        for year in years
    ]
    return reduce(or_, ranges, F.lit(False))
