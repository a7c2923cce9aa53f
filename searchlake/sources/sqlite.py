"""Read a table from a SQLite database file in parallel, without a JDBC driver.

A Python Data Source (``format("sqlite_table")``) splits the table into
ranges of an integer key (``rowid`` by default) and every executor task opens
the file with the standard ``sqlite3`` module and reads only its range. The
split points come from the key's minimum and maximum, which is even for the
dense rowids SQLite assigns. The file must be visible at the same path on
every executor (a shared mount); it is opened read-only.

Column types follow the table's declared types: INTEGER-like as bigint,
REAL-like as double, everything else as string.
"""

from __future__ import annotations

import sqlite3
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Ship this module's code with the data source so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "sqlite_table"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _spark_type(declared: str):
    kind = (declared or "").upper()
    if "INT" in kind:
        return LongType()
    if any(word in kind for word in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


class KeyRange(InputPartition):
    def __init__(self, low: int | None, high: int | None, nulls: bool = False):
        self.low, self.high, self.nulls = low, high, nulls


class SqliteTableSource(DataSource):
    """Options: ``path`` (database file), ``table``, ``key`` (integer column, default rowid), ``numPartitions``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        with _connect(self.options["path"]) as con:
            info = con.execute(f"PRAGMA table_info({_quote(self.options['table'])})").fetchall()
        if not info:
            raise ValueError(f"table {self.options['table']} not found")
        return StructType([StructField(row[1], _spark_type(row[2]), True) for row in info])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteTableReader(self.options, schema)


class SqliteTableReader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.key = options.get("key", "rowid")
        self.parts = int(options.get("numPartitions", "8"))
        self.columns = [f.name for f in schema.fields]

    def partitions(self) -> list[KeyRange]:
        key, table = _quote(self.key) if self.key != "rowid" else "rowid", _quote(self.table)
        with _connect(self.path) as con:
            low, high = con.execute(f"SELECT MIN({key}), MAX({key}) FROM {table}").fetchone()
        if low is None:
            return [KeyRange(None, None, nulls=True)]
        width = max(1, -(-(high - low + 1) // self.parts))
        ranges = [KeyRange(start, min(start + width, high + 1)) for start in range(low, high + 1, width)]
        ranges[0].low, ranges[-1].high = None, None
        return ranges + [KeyRange(None, None, nulls=True)]

    def read(self, partition: KeyRange):
        key = _quote(self.key) if self.key != "rowid" else "rowid"
        cols = ", ".join(_quote(c) for c in self.columns)
        if partition.nulls:
            where, args = f"{key} IS NULL", ()
        else:
            clauses, args = [], []
            if partition.low is not None:
                clauses.append(f"{key} >= ?")
                args.append(partition.low)
            if partition.high is not None:
                clauses.append(f"{key} < ?")
                args.append(partition.high)
            where = " AND ".join(clauses) or "1 = 1"
        con = _connect(self.path)
        try:
            yield from con.execute(f"SELECT {cols} FROM {_quote(self.table)} WHERE {where}", args)
        finally:
            con.close()


def read_sqlite_table(
    spark: SparkSession, path: str, table: str, key: str = "rowid", num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` of the SQLite file at ``path`` in ``num_partitions`` key ranges."""
    spark.dataSource.register(SqliteTableSource)
    return (
        spark.read.format(FORMAT)
        .option("path", path)
        .option("table", table)
        .option("key", key)
        .option("numPartitions", str(num_partitions))
        .load()
    )
