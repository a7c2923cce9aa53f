"""Fill missing range bounds with the portal's defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.schemas import LIVING_AREA_DEFAULTS, PRICE_DEFAULTS


def _typed_literal(df: DataFrame, column: str, value: object) -> Column:
    return F.lit(value).cast(df.schema[column].dataType)


def fill_constant(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace NULL in ``column`` with ``value``, cast to the column's type. Present values stay."""
    return df.withColumn(column, F.coalesce(F.col(column), _typed_literal(df, column, value)))


def fill_by_category(
    df: DataFrame, column: str, by: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Replace NULL in ``column`` with ``defaults[by-value]``; the match on ``by`` is exact.

    Rows whose ``by`` value is not a key of ``defaults`` (or is NULL) keep NULL.
    """
    chosen: Column | None = None
    for key, value in defaults.items():
        branch = F.col(by) == F.lit(key)
        lit = _typed_literal(df, column, value)
        chosen = F.when(branch, lit) if chosen is None else chosen.when(branch, lit)
    if chosen is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), chosen))


def fill_search_ranges(df: DataFrame) -> DataFrame:
    """Apply the six portal defaults: both living-area bounds, both price bounds by listing type."""
    out = df
    for column, value in LIVING_AREA_DEFAULTS.items():
        out = fill_constant(out, column, value)
    for column in ("priceLow", "priceHigh"):
        per_type = {kind: values[column] for kind, values in PRICE_DEFAULTS.items()}
        out = fill_by_category(out, column, "listingType", per_type)
    return out
