"""A catalog schema of Parquet tables, views and external tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hailyard.functions.macros import quote_name, quote_literal
from hailyard.operators.frames import empty_dataframe
from hailyard.operators.layout import Repartitioner, regroup_by_size
from hailyard.session import shared_folder, unique_name
from hailyard.storage.files import (
    absolute_path,
    escape_glob,
    exists,
    first_match,
    make_folder,
    matching_paths,
    move,
    read_marker,
    write_marker,
)

FOLDER_SETTING = "spark.hailyard.warehouse.dir"
SCHEMA_SETTING = "spark.hailyard.warehouse.schema"
DEFAULT_SCHEMA = "hailyard"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Progress states of a table replacement.
_WRITTEN = "written"
_CLEARED = "cleared"
_SWITCHED = "switched"


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports one writer at a time.

    The data files are the source of truth and the catalog entry only points to them, so tables can be recovered
    in a session without a persistent catalog. Rows within each file are sorted by `cluster_by`.

    Writes first repartition by the partition columns, producing one file per small partition and splitting skewed
    partitions across as many tasks as needed. Set `regroup` to None to skip this shuffle when each task already
    writes to only one or a few partitions.
    """

    spark: SparkSession
    name: str
    path: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    regroup: Repartitioner | None = regroup_by_size

    def read(self) -> DataFrame:
        """Refresh and read the table, with partition columns last."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def ensure(
        self, schema: StructType | str, descriptions: Mapping[str, str] | None = None
    ) -> "Table":
        """Create the table if it is not in the catalog, registering any existing files at its path."""
        if self.spark.catalog.tableExists(self.name):
            return self
        self._switch()
        path_existed = exists(self.spark, self.path)
        make_folder(self.spark, self.path)
        table_schema = _with_column_comments(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
            descriptions or {},
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({table_schema.toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {quote_literal(self.path)}"
        )
        if path_existed and self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def replace(self, rows: DataFrame) -> DataFrame:
        """Create or replace the table, including its schema, and read it back.

        New rows are written to a staging directory, leaving the existing table unchanged until the write completes.
        If the swap is interrupted, the next call to `ensure` or `replace` finishes it.
        """
        self._switch()
        if exists(self.spark, self.path) or self.spark.catalog.tableExists(self.name):
            self.write_files(rows, self._next_rows)
            write_marker(self.spark, self._switch_marker, _WRITTEN)
            self._switch()
        else:
            self.write_files(rows, self.path)
        return self.ensure(rows.schema).read().select(*map(quote_name, rows.columns))

    def append(self, rows: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Append rows by column name. If `rows` is expensive, pass `sized_like` for `regroup` to estimate sizes."""
        self._insert(rows, overwrite=False, sized_like=sized_like)

    def refill(self, rows: DataFrame, partitions: Iterable[tuple] = ()) -> None:
        """Overwrite the partitions present in `rows`, or the entire table if it is unpartitioned.

        Partitions listed in `partitions` are truncated if they receive no rows.
        """
        previous_files = {values: self._first_file(values) for values in partitions}
        self._insert(rows, overwrite=True)
        # Each write generates new file names, so an unchanged first file means the partition received no rows.
        for values, old_file in previous_files.items():
            if old_file and old_file == self._first_file(values):
                self.empty_partition(values)

    def empty_partition(self, values: tuple) -> None:
        """Truncate the partition with the given values (numbers, dates, simple strings or None)."""
        if self._first_file(values):
            empty_df = empty_dataframe(self.spark, self.spark.table(self.name).schema)
            empty_df.drop(*self.partition_by).write.parquet(
                self._folder_of(values), mode="overwrite"
            )

    def write_files(self, rows: DataFrame, folder: str) -> None:
        """Overwrite `folder` with `rows`, using the table's partitioning and sort order."""
        _overwrite(self._laid_out(rows, rows), folder, self.partition_by)

    def take_files(self, folder: str) -> None:
        """Move `write_files` output from `folder` into the table. Its partitions must be registered separately."""
        _merge_folders(self.spark, folder, self.path)

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add columns from a name-to-type mapping. The new columns are null for existing rows."""
        columns_ddl = ", ".join(
            f"{quote_name(name)} {data_type}" for name, data_type in columns.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def _folder_of(self, values: tuple) -> str:
        names = (_NULL_PARTITION if value is None else value for value in values)
        return self.path + "".join(
            f"/{column}={name}" for column, name in zip(self.partition_by, names)
        )

    def _first_file(self, values: tuple) -> str | None:
        return first_match(self.spark, f"{escape_glob(self._folder_of(values))}/part-*")

    @property
    def _next_rows(self) -> str:
        return f"{self.path}.next/rows"

    @property
    def _switch_marker(self) -> str:
        return f"{self.path}.next/state"

    def _switch(self) -> None:
        state = read_marker(self.spark, self._switch_marker)
        if state == _WRITTEN:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            # Clear the directory with an empty partitioned write, which produces no data files.
            _overwrite(
                self.spark.range(0).selectExpr("id", "id AS part"), self.path, ["part"]
            )
            write_marker(self.spark, self._switch_marker, _CLEARED)
        if state in (_WRITTEN, _CLEARED):
            self.take_files(self._next_rows)
            write_marker(self.spark, self._switch_marker, _SWITCHED)

    def _insert(
        self, rows: DataFrame, overwrite: bool, sized_like: DataFrame | None = None
    ) -> None:
        table_schema = self.spark.table(self.ensure(rows.schema).name).schema
        aligned_df = rows.selectExpr([quote_name(name) for name in table_schema.names])
        if self.partition_by and rows.sparkSession is not self.spark:
            # Micro-batches use a session with adaptive query execution disabled, which cannot split skewed
            # partitions. A union runs in its left operand's session, so use one to switch sessions.
            aligned_df = empty_dataframe(self.spark, table_schema).union(aligned_df)
        output_df = self._laid_out(
            aligned_df, aligned_df if sized_like is None else sized_like
        )
        output_df.write.insertInto(self.name, overwrite=overwrite)

    def _laid_out(self, rows: DataFrame, sized_like: DataFrame) -> DataFrame:
        if self.partition_by and self.regroup:
            rows = self.regroup(rows, self.partition_by, sized_like)
        return (
            rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            if self.cluster_by
            else rows
        )


class Warehouse:
    """A catalog schema with its tables stored under one directory. Both are created on demand."""

    def __init__(self, spark: SparkSession, schema: str, folder: str):
        self.spark = spark
        self.schema = schema
        self.folder = absolute_path(spark, folder)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)} LOCATION {quote_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        schema = unique_name(label)
        return cls(spark, schema, f"{shared_folder(spark)}/{schema}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse at `spark.hailyard.warehouse.dir`, or a new scratch warehouse if it is unset."""
        if folder := spark.conf.get(FOLDER_SETTING, None):
            return cls(spark, spark.conf.get(SCHEMA_SETTING, DEFAULT_SCHEMA), folder)
        return cls.scratch(spark, DEFAULT_SCHEMA)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quote_name(self.schema)}.{quote_name(name)}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        regroup: Repartitioner | None = regroup_by_size,
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        path = f"{self.folder}/{name}"
        return Table(
            self.spark,
            self.qualified(name),
            path,
            tuple(partition_by),
            tuple(cluster_by),
            regroup,
        )

    def checkpoint_of(self, table: str) -> str:
        """Return the checkpoint directory for the stream that writes to `table`."""
        return f"{self.folder}/checkpoints/{table}"

    def declare_external(
        self,
        name: str,
        path: str,
        file_format: str,
        columns_ddl: str,
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Register an external table over existing files and return its qualified name."""
        qualified_name = self.qualified(name)
        options = {**(options or {}), "path": absolute_path(self.spark, path)}
        options_sql = ", ".join(
            f"{key} {quote_literal(value)}" for key, value in options.items()
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING {file_format} OPTIONS ({options_sql})"
        )
        return qualified_name

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))


def _overwrite(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def _merge_folders(spark: SparkSession, source: str, target: str) -> None:
    for entry in matching_paths(spark, f"{escape_glob(source)}/{{part-*,*=*}}"):
        destination = f"{target}/{entry.rpartition('/')[2]}"
        if exists(spark, destination):
            _merge_folders(spark, entry, destination)
        else:
            move(spark, entry, destination)


def _with_column_comments(
    schema: StructType, descriptions: Mapping[str, str]
) -> StructType:
    comments = {name: {"comment": text} for name, text in descriptions.items()}
    return StructType(
        [
            StructField(f.name, f.dataType, True, comments.get(f.name))
            for f in schema.toNullable()
        ]
    )
