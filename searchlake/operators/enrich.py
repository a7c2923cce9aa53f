"""Explode searched areas and tag each with its country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.operators.joins import lookup_join


def explode_array(df: DataFrame, column: str = "areaIDs", alias: str = "areaID") -> DataFrame:
    """One row per element of ``column`` as ``alias``, the other columns carried along.

    NULL and empty arrays give no rows; NULL and repeated elements each give a row.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*rest, F.explode(column).alias(alias))


def explode_with_position(
    df: DataFrame, column: str = "areaIDs", alias: str = "areaID", keep: tuple[str, ...] = ("searchId",)
) -> DataFrame:
    """One row per element with its 1-based ``position`` in the array."""
    return df.select(
        *keep, F.posexplode(column).alias("position", alias)
    ).withColumn("position", (F.col("position") + 1).cast("int")).select(*keep, "position", alias)


def left_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str = "areaID",
    lookup_key: str = "geographyId",
    value_column: str = "country",
    **join_options,
) -> DataFrame:
    """Attach ``value_column`` from ``lookup`` to every fact row; unmatched rows get NULL.

    The lookup is unique on its key, so no fact row is multiplied. The join
    strategy (checked broadcast or salted shuffle) is chosen by ``lookup_join``.
    """
    right = lookup.select(F.col(lookup_key), F.col(value_column))
    return lookup_join(facts, right, fact_key, lookup_key, "left", **join_options)


def enrich_searches(clean: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """One row per searched area of each clean search, with the area's country.

    Columns: the clean columns without ``areaIDs``, then ``areaID``, ``country``.
    """
    exploded = explode_array(clean, "areaIDs", "areaID")
    return left_lookup_join(exploded, area_country, "areaID", "geographyId", "country", **join_options)
