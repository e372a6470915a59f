"""Column expressions shared by the queries: text normalising, missing-value tests and exact decimal rounding.

Spark's `trim` removes only the space character U+0020, which is exactly the normalisation the retail data needs:
tabs and other whitespace are data, not padding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)
RATE = T.DecimalType(38, 4)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: Column | str) -> Column:
    """Lower-cased, with leading and trailing spaces removed."""
    return F.lower(F.trim(col(c)))


def is_missing(c: Column | str) -> Column:
    """NULL, or empty once leading and trailing spaces are removed."""
    return col(c).isNull() | (F.trim(col(c)) == F.lit(""))


def missing_count(c: Column | str) -> Column:
    """Count of missing values; NULL over empty input, like SQL's SUM of a CASE."""
    return F.sum(F.when(is_missing(c), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def equals_ci(c: Column | str, literal: str) -> Column:
    """Case-insensitive equality with a literal; spaces still matter. NULL compares as false."""
    return F.coalesce(F.lower(col(c)) == F.lit(literal.lower()), F.lit(False))


def flag(cond: Column) -> Column:
    """A never-NULL 0/1 integer flag: NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio(num: Column, den: Column, places: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den as an exact decimal quotient, rounded once half away from zero; NULL when den is 0 or NULL.

    `num_scale`/`den_scale` are the scales of the inputs (0 for counts, 2 for money). Spark rounds a quotient of
    large decimals to few digits, so only dividends without a remainder are divided here; remainders are exact.
    """
    kind = T.DecimalType(38, max(num_scale, den_scale))
    n, d = F.abs(num.cast(kind)), F.abs(den.cast(kind))
    d = F.when(d != 0, d)
    rest = n % d
    scaled = (rest * F.lit(10**places)).cast(kind)
    left = scaled % d
    digits = ((scaled - left) / d).cast(T.DecimalType(places + 1, 0)) + F.when(left >= d - left, 1).otherwise(0)
    size = ((n - rest) / d).cast(T.DecimalType(38 - places, 0)) + digits.cast(T.DecimalType(places + 1, 0)) * F.lit(Decimal(1).scaleb(-places))
    return F.when((num < 0) != (den < 0), -size).otherwise(size).cast(T.DecimalType(38, places))


def avg_money(values_sum: Column, values_count: Column) -> Column:
    """Exact mean of money values from their sum and count, rounded half away from zero to pennies."""
    return ratio(values_sum, values_count, 2, num_scale=2)


def avg2(c: Column | str, scale: int = 2) -> Column:
    """AVG of a column with `scale` decimal places (0 for integers), exact and rounded once to 2 places."""
    x = col(c)
    return ratio(F.sum(x), F.count(x), 2, num_scale=scale)


def round_money(c: Column) -> Column:
    """Round a decimal sum half away from zero to 2 places and widen to decimal(38,2)."""
    return F.round(c, 2).cast(MONEY)


def month_str(c: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'; NULL stays NULL."""
    return F.date_format(col(c), "yyyy-MM")
