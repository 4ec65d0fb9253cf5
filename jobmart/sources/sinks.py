"""Writers for staged and published tables.

A table is replaced with Spark's ``overwrite`` save mode.  File output goes
through Spark's commit protocol, so a failed write leaves no committed
partial table, and a ``_SUCCESS`` marker tells a complete copy from one a
stopped run left behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to a path in a columnar format, replacing it by default."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass(frozen=True)
class Destination:
    """A store that tables are published to under fixed names.

    By default ``target`` is a folder with one folder per table.  With
    ``catalog`` it is a database of the session catalog.  With
    ``table_option`` it isn't used: the connector ``fmt`` gets the table's name
    in that option, as in ``Destination(fmt="jdbc", table_option="dbtable",
    options={"url": ...})``.  ``options`` go to every read and write;
    ``names`` rename tables.
    """

    target: str = ""
    fmt: str = "parquet"
    catalog: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    table_option: str | None = None

    def name_of(self, table: str) -> str:
        name = self.names.get(table, table)
        if self.table_option:
            return name
        return f"{self.target}.{name}" if self.catalog else f"{self.target.rstrip('/')}/{name}"

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` in place of the table's previous content."""
        writer = df.write.format(self.fmt).mode("overwrite").options(**self.options)
        if self.table_option:
            writer.option(self.table_option, self.name_of(table)).save()
        elif self.catalog:
            writer.saveAsTable(self.name_of(table))
        else:
            writer.save(self.name_of(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.catalog and not self.table_option:
            return spark.table(self.name_of(table))
        reader = spark.read.format(self.fmt).options(**self.options)
        if self.table_option:
            return reader.option(self.table_option, self.name_of(table)).load()
        return reader.load(self.name_of(table))


def as_destination(target: str | Destination, fmt: str = "parquet", catalog: bool = False) -> Destination:
    """``target`` itself if it is a destination, else the folder or database."""
    return target if isinstance(target, Destination) else Destination(target, fmt, catalog)


def publish_table(
    df: DataFrame, target: str | Destination, name: str, fmt: str = "parquet", catalog: bool = False
) -> None:
    """Replace table ``name`` in a target store."""
    as_destination(target, fmt, catalog).replace(name, df)


def read_published(
    spark: SparkSession, target: str | Destination, name: str, fmt: str = "parquet", catalog: bool = False
) -> DataFrame:
    """Read back a table written by ``publish_table``."""
    return as_destination(target, fmt, catalog).read(spark, name)
