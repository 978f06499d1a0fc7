"""Build the date dimension used by the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.dates import name_at_position
from depotline.sources.store import Append, Store
from depotline.sources.tables import Tables

CALENDAR_TABLE = "date_dimension"

# Turkish month and weekday names in plain ASCII, starting with January and Monday.
MONTH_NAMES = (
    "Ocak",
    "Subat",
    "Mart",
    "Nisan",
    "Mayis",
    "Haziran",
    "Temmuz",
    "Agustos",
    "Eylul",
    "Ekim",
    "Kasim",
    "Aralik",
)
DAY_NAMES = ("Pazartesi", "Sali", "Carsamba", "Persembe", "Cuma", "Cumartesi", "Pazar")


def build_date_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extend ``date_dimension`` to cover every year in the order date range and return it."""
    store = Store(spark, source, target)
    year_range = F.sequence(F.year(F.min("order_date")), F.year(F.max("order_date")))
    years_df = Tables(spark, source)["order_headers"].agg(year_range.alias("years"))
    years_df = years_df.select(F.explode("years").alias("year"))
    store.commit(Append(CALENDAR_TABLE, build_missing_calendar_rows(store, years_df)))
    return store[CALENDAR_TABLE]


def build_missing_calendar_rows(tables: Tables, years_df: DataFrame) -> DataFrame:
    """Build rows for the dates in each ``year`` that are missing from the date dimension."""
    day = F.col("calendar_day")
    weekday = F.weekday("calendar_day") + 1
    days_of_year = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    days = years_df.withColumn("calendar_day", F.explode(days_of_year)).select(
        (F.col("year") * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias(
            "date_key"
        ),
        "calendar_day",
        "year",
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        name_at_position(MONTH_NAMES, F.month(day)).alias("month_name"),
        F.weekofyear(day).alias("iso_week"),
        weekday.alias("weekday_no"),
        name_at_position(DAY_NAMES, weekday).alias("day_name"),
        (weekday <= 5).alias("is_weekday"),
    )
    return (
        days.join(tables[CALENDAR_TABLE], "date_key", "left_anti")
        if CALENDAR_TABLE in tables
        else days
    )
