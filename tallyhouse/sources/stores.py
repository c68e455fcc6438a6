"""Table stores backed by Parquet or CSV directories. See ``database`` for the relational store.

Jobs take stores rather than paths, so any of the three backends can be a source or a sink.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, year
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    FACT_TABLES,
    RAW_TABLES,
    SCHEMAS,
    conform_to_schema,
)
from tallyhouse.sources.scratch import scratch_path

MONTH = "order_month"


class Store(ABC):
    """A set of named tables, each of which is read and overwritten in full.

    A new version is written to a staging location and swapped in only once it is complete, so a
    failed write loses no data. ``names`` maps logical table names to their physical names.
    """

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        self.spark = spark
        self.names = dict(names or {})

    @abstractmethod
    def location(self) -> str:
        """Return the store's location."""

    @abstractmethod
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with ``schema``, which defaults to the table's declared schema."""

    @abstractmethod
    def forget_earlier(self, name: str) -> None:
        """Purge any data retained from previous versions of a table."""

    @abstractmethod
    def _prepare(self, name: str, df: DataFrame) -> None:
        """Stage the next version of a table without modifying the current one."""

    @abstractmethod
    def _switch(self, name: str) -> None:
        """Swap in the staged version of a table."""

    def stored_name(self, name: str) -> str:
        return self.names.get(name, name)

    def read_period(self, name: str, start: date | None, end: date | None) -> DataFrame:
        """Read fact rows dated ``start`` to ``end``. May also return rows outside that range."""
        return self.read(name)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables concurrently with their declared schemas."""
        read_tasks = {name: partial(self.read, name) for name in names}
        return dict(zip(read_tasks, run_concurrently(self.spark, *read_tasks.values())))

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. ``df`` may be derived from the table it replaces."""
        self._prepare(name, df)
        self._switch(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(name, df)
        return self._read_back(name, df.schema)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage tables concurrently, then publish them. If staging fails, none is replaced."""
        run_concurrently(
            self.spark, *(partial(self._prepare, *item) for item in tables.items())
        )
        for name in tables:
            self._switch(name)
        return {name: self._read_back(name, df.schema) for name, df in tables.items()}

    def require_apart_from(self, source: "Store") -> None:
        """Raise ``ValueError`` if writing here would overwrite the raw tables in ``source``."""
        overlaps = any(
            self.stored_name(name) == source.stored_name(name) for name in RAW_TABLES
        )
        if (
            overlaps
            and type(self) is type(source)
            and self.location() == source.location()
        ):
            raise ValueError("the destination must not be the source")

    def _read_back(self, name: str, schema: StructType) -> DataFrame:
        return self.read(name, schema)


class FolderStore(Store):
    """Tables stored as ``NAME.EXTENSION`` under one directory.

    Each new version is written to a staging path, ``NAME.EXTENSION.spare``, and then swapped with
    the current one. Between writes, the staging path therefore holds the previous version.
    """

    EXTENSION: str

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark, names)
        self._files = Folder(spark, folder)
        self.folder = self._files.path

    @abstractmethod
    def _write_files(self, name: str, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path``, overwriting any existing data."""

    def location(self) -> str:
        return self._files.uri()

    def path(self, name: str) -> str:
        """Return a table's path, falling back to the outgoing version after an interrupted swap."""
        current, _, outgoing = self._entries(name)
        interrupted = not self._files.has(current) and self._files.has(outgoing)
        return f"{self.folder}/{outgoing if interrupted else current}"

    def forget_earlier(self, name: str) -> None:
        """Empty the staging path. This is safe because it is always rewritten before a swap."""
        self._prepare(name, self._read_back(name, SCHEMAS[name]).limit(0))

    def _prepare(self, name: str, df: DataFrame) -> None:
        _, staging, outgoing = self._entries(name)
        if self._files.has(outgoing):
            self._switch(name)
        self._write_files(name, df, f"{self.folder}/{staging}")

    def _switch(self, name: str) -> None:
        """Swap in the staged version using three renames. A retry completes an interrupted swap."""
        files, (current, staging, outgoing) = self._files, self._entries(name)
        if files.has(staging):
            if files.has(current):
                files.move(current, outgoing)
            files.move(staging, current)
        if files.has(outgoing):
            files.move(outgoing, staging)
            self.spark.catalog.refreshByPath(self.path(name))

    def _entries(self, name: str) -> tuple[str, str, str]:
        current = f"{self.stored_name(name)}.{self.EXTENSION}"
        return current, f"{current}.spare", f"{current}.outgoing"


class ParquetStore(FolderStore):
    """Tables stored as ``NAME.parquet`` files or directories.

    Fact tables are partitioned by month and sorted by date, so a report scans only the files in its
    date range. The partition column is not included in the DataFrame that ``read`` returns.
    """

    EXTENSION = "parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        # Validate the file schema, since an explicit read schema fills missing columns with null.
        return conform_to_schema(
            self.spark.read.parquet(self.path(name)), schema or SCHEMAS[name], name
        )

    def read_period(self, name: str, start: date | None, end: date | None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if MONTH in df.columns:
            start_month, end_month = (
                _month(lit(str(day))) for day in (start or date.min, end or date.max)
            )
            df = df.filter(col(MONTH).between(start_month, end_month))
        return conform_to_schema(df, SCHEMAS[name], name)

    def _write_files(self, name: str, df: DataFrame, path: str) -> None:
        if name not in FACT_TABLES:
            df.write.parquet(path, "overwrite")
            return
        # Rebalance so that a small month gets one file and a large one is split across tasks.
        balanced_df = df.withColumn(MONTH, _month(col("order_date"))).hint(
            "rebalance", MONTH
        )
        balanced_df.sortWithinPartitions(MONTH, "order_date").write.parquet(
            path, "overwrite", MONTH
        )
        if not any(
            entry.startswith(MONTH) for entry in Folder(self.spark, path).names()
        ):
            # An empty DataFrame creates no partitions, so write an empty file to keep the schema.
            df.limit(0).write.parquet(path, "append")

    def _read_back(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )


class CsvStore(FolderStore):
    """Tables stored as ``NAME.csv`` directories.

    Files use UTF-8, a header row, doubled quotes for escaping and empty fields for nulls. All
    values round-trip except empty strings, which are read back as null. Multiline CSV files are not
    splittable, so ``rows_per_file`` limits their size; 0 disables the limit.
    """

    EXTENSION = "csv"
    DIALECT = dict(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Mapping[str, str] | None = None,
        rows_per_file: int = 1_000_000,
    ):
        super().__init__(spark, folder, names)
        self.rows_per_file = rows_per_file

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.csv(
            self.path(name),
            schema=schema or SCHEMAS[name],
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            **self.DIALECT,
        )

    def _write_files(self, name: str, df: DataFrame, path: str) -> None:
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.csv(path, emptyValue="", **self.DIALECT)


def output_folder(spark: SparkSession, destination: str | None) -> str:
    """Return ``destination``, or a scratch path for callers that only need the returned rows."""
    return str(destination) if destination else scratch_path(spark, "output")


def output_store(spark: SparkSession, destination: str | None) -> ParquetStore:
    return ParquetStore(spark, output_folder(spark, destination))


def _month(date_col: Column) -> Column:
    return year(date_col) * 100 + month(date_col)
