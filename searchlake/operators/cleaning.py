"""Projection, filter and deduplication operators of the cleaning stage.

All operators take column names as arguments and chain with
``DataFrame.transform``. They are pure Catalyst expressions, so filters move
below the deduplication to the Parquet scan and codegen covers every step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.schemas import BROKER_COLUMNS, SEARCH_COLUMNS


def select_fields(df: DataFrame, columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """Keep ``columns`` in the given order; a missing column is an error."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_fields(df: DataFrame, columns: Sequence[str] = BROKER_COLUMNS) -> DataFrame:
    """Remove ``columns``; names that do not exist are ignored."""
    return df.drop(*columns)


def drop_all_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows whose ``columns`` (default: all) are all NULL; NaN counts as NULL.

    An empty array is a value, so a row holding only ``[]`` stays.
    """
    return df.dropna(how="all", subset=list(columns) if columns else None)


def keep_null_rows(df: DataFrame, column: str = "brokerID") -> DataFrame:
    """Keep rows whose ``column`` is NULL: searches not made by a broker."""
    return df.where(F.col(column).isNull())


def keep_empty_array_rows(df: DataFrame, column: str = "brokerIDs") -> DataFrame:
    """Keep rows whose array ``column`` is NULL or empty.

    ``array_size`` is NULL for a NULL array under any ANSI setting, so the
    coalesce keeps NULL arrays in both modes; ``[NULL]`` has one element.
    """
    return df.where(F.coalesce(F.array_size(column), F.lit(0)) == 0)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group equal in ``columns`` (default: all), arrays included.

    Spark plans this as a partial then final hash aggregate, so every map
    task collapses its own copies before the shuffle: a key repeated in a
    third of all rows ships at most one row per task.
    """
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from expressions, all in one projection."""
    return df.withColumns(dict(columns))


def clean_searches(df: DataFrame) -> DataFrame:
    """Deduplicate the 21 search fields, drop all-NULL and broker-made rows, drop broker columns.

    Order matters: deduplication sees the broker columns, so rows differing
    only in ``brokerIDs`` NULL versus ``[]`` both survive and stay after the
    broker columns are dropped.
    """
    return (
        df.transform(select_fields)
        .transform(distinct_rows)
        .transform(drop_all_null_rows)
        .transform(keep_null_rows, "brokerID")
        .transform(keep_empty_array_rows, "brokerIDs")
        .transform(drop_fields, BROKER_COLUMNS)
    )
