"""Offer prices of a snapshot row: parsing, exact median and dispersion.

Prices arrive as text inside ``ARRAY<STRUCT<price: STRING>>`` columns. They are
handled with higher-order array functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A finite decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _null_safe(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<struct<price:string>>"))


def offer_count(*arrays: Column) -> Column:
    """Number of offers in all arrays, unpriced ones included; a null array counts 0."""
    total = F.lit(0)
    for arr in arrays:
        total = total + F.size(_null_safe(arr))
    return total.cast("double")


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _parsed(arr: Column) -> Column:
    texts = F.transform(_null_safe(arr), lambda o: strip_space(o["price"]))
    numbers = F.transform(F.filter(texts, lambda t: t.rlike(DECIMAL_TEXT)), lambda t: t.try_cast("double"))
    return F.filter(numbers, _finite)


def extract_prices(*arrays: Column) -> Column:
    """Parsed prices of every offer in the arrays, skipping unparsable or missing ones."""
    parts = [_parsed(arr) for arr in arrays]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def with_price_stats(df, prices: Column, median_col: str, dispersion_col: str):
    """Add the exact median and the dispersion of a row's prices.

    The sorted price array, its size and mean are computed once each as
    columns, so the parsing lambdas run a single time per row.
    """
    df = df.withColumn("_ps", F.array_sort(prices))
    df = df.withColumn("_pn", F.size("_ps"))
    df = df.withColumn("_pmean", F.try_divide(F.aggregate("_ps", F.lit(0.0), lambda acc, x: acc + x), F.col("_pn")))
    means = F.array_repeat(F.coalesce(F.col("_pmean"), F.lit(0.0)), F.col("_pn"))
    # squared deviations: the mean enters as an array argument, never inside a lambda,
    # so it is evaluated once per row even if the optimizer inlines the columns
    squares = F.zip_with("_ps", means, lambda x, m: (x - m) * (x - m))
    df = df.withColumn("_pss", F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    n = F.col("_pn")
    mid = F.floor(n / 2).cast("int")
    med = (F.when(n == 0, F.lit(0.0))
           .when(n % 2 == 1, F.get("_ps", mid))
           .otherwise((F.get("_ps", mid - 1) + F.get("_ps", mid)) / 2.0))
    disp = F.when((n == 0) | (F.col("_pmean") <= 0), F.lit(0.0)).otherwise(
        F.sqrt(F.try_divide(F.col("_pss"), n)) / F.col("_pmean"))
    return df.withColumns({median_col: med, dispersion_col: disp}).drop("_ps", "_pn", "_pmean", "_pss")
