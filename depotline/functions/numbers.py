"""Exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.sources.schemas import MONEY_SUM, QUANTITY_SUM


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def quantity_sum(value: Column | str) -> Column:
    """Sum quantities, returning null if there are none."""
    return F.sum(value).cast(QUANTITY_SUM)


def money_sum(value: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are none."""
    return F.sum(value).cast(MONEY_SUM)


def round_to_two_places(value: Column | str) -> Column:
    """Round half away from zero and cast to the decimal type used by the snapshot tables."""
    return F.round(value, 2).cast("decimal(18,2)")


def to_thousandths(quantity: Column) -> Column:
    """Convert a quantity to integer thousandths, treating null as 0."""
    return (coalesce_zero(quantity).cast("decimal(19,3)") * 1000).cast("bigint")


def from_thousandths(column: str) -> Column:
    return (F.col(column).cast("decimal(19,0)") * Decimal("0.001")).cast(QUANTITY_SUM)


def line_value() -> Column:
    """Return ``quantity * unit_price`` rounded to four decimal places, or 0 if either is null."""
    return coalesce_zero(F.round(F.col("quantity") * F.col("unit_price"), 4))


def ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a quotient rounded half away from zero, or null if the denominator is 0.

    Spark rounds the quotient of high-precision decimals to six places, and rounding it again could
    give the wrong result near a tie. To avoid double rounding, the quotient is shifted so that the
    last requested digit is in the sixth place, making Spark's rounding the only one.
    """
    decimal_type = "DECIMAL(38,6)"
    shift_factor = 10 ** (6 - scale)
    shifted_quotient = f"try_divide(CAST({numerator} AS {decimal_type}), CAST({denominator} AS {decimal_type}) * {shift_factor})"
    return f"CAST({shifted_quotient} * {shift_factor} AS DECIMAL(38,{scale}))"


def ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two SQL expressions; see :func:`ratio_sql` for rounding and null handling."""
    return F.expr(ratio_sql(numerator, denominator, scale))


def percent_sql(part: str, total: str, scale: int = 1) -> str:
    return ratio_sql(f"100 * ({part})", total, scale)


def percent(part: str, total: str, scale: int = 1) -> Column:
    return F.expr(percent_sql(part, total, scale))


def exact_mean_sql(value: str, scale: int) -> str:
    """Build aggregate SQL for the mean of non-null values, rounded once; null if there are none."""
    return ratio_sql(f"sum({value})", f"count({value})", scale)


def exact_mean(value: str, scale: int) -> Column:
    return F.expr(exact_mean_sql(value, scale))


def progress_pct_sql(completed: str, planned: str) -> str:
    """Build SQL for the completion percentage, or 0 if nothing is planned.

    Most rows are either not started or complete, so those cases skip the slow decimal division.
    """
    return f"""
        CASE WHEN nvl({planned}, 0) <= 0 OR {completed} = 0 THEN 0 WHEN {completed} = {planned} THEN 100
             ELSE {percent_sql(completed, planned)} END"""


def progress_pct(completed: str, planned: str) -> Column:
    return F.expr(progress_pct_sql(completed, planned))
