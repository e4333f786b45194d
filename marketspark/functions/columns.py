"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
SQRT_252 = math.sqrt(TRADING_DAYS)
INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_finite_positive(c) -> Column:
    """True for a finite value above 0. NaN sorts above infinity in Spark, so `< inf` excludes it."""
    c = col(c)
    return c.isNotNull() & (c > 0) & (c < F.lit(INF))


def norm_symbol(c) -> Column:
    return F.upper(F.trim(col(c)))


def norm_timeframe(c) -> Column:
    return F.lower(F.trim(col(c)))


def pearson(cov, sd_x, sd_y) -> Column:
    """Correlation from a sample covariance and sample deviations; NULL when either deviation is 0."""
    return F.when((col(sd_x) > 0) & (col(sd_y) > 0), col(cov) / (col(sd_x) * col(sd_y)))


def expected_age(as_of) -> Column:
    """Days a daily series may lag on a given date: 0 on weekdays, 1 on Saturday, 2 on Sunday."""
    wd = F.weekday(col(as_of))  # Monday is 0
    return F.when(wd == 5, 1).when(wd == 6, 2).otherwise(0)


def to_number(c) -> Column:
    """Text or number to double; NULL when not numeric."""
    return col(c).cast("string").try_cast("double")


def to_long_trunc(c) -> Column:
    """Text or number to an integer, truncating any fraction toward zero; NULL when not numeric.

    Goes through a decimal, since a double alters integers above 2**53.
    """
    d = col(c).cast("string").try_cast("decimal(38,10)")
    return F.when(F.abs(d) < F.lit(9.2e18), d.cast("long"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text, schema: str) -> Column:
    """Text read with `schema`; NULL unless all of it is exactly one JSON value.

    The parser ignores what follows a value. Inside brackets, anything that follows breaks the
    array or adds an element. The array of one keeps the text from being parsed again for each use.
    """
    values = F.from_json(F.concat(F.lit("["), col(text), F.lit("]")), f"array<{schema}>", STRICT_JSON)
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, 0))), 0)


def opens_with(text, bracket: str) -> Column:
    """True when the first character after JSON white space is `bracket`."""
    return F.ltrim(col(text), F.lit(" \n\r\t")).startswith(bracket)


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds (number or text) to a timestamp; NULL when not numeric."""
    d = to_number(c)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(1e15))
    return F.when(ok, F.timestamp_millis(d.cast("long")))
