"""Read from and write to a relational database over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, percentile_approx
from pyspark.sql.types import StructType

from hailyard.operators.frames import empty_dataframe
from hailyard.session import is_single_process, scratch_folder, unique_name

URL_SETTING = "spark.hailyard.jdbc.url"
_WRITE_ATTEMPTS = 3
_RENAME_TABLE_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")


class RowCountMismatch(RuntimeError):
    """Raised when a table's row count differs from the expected count."""


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options`, such as `user` and `password`, are passed through to Spark's JDBC source.

    At most `connections` tasks access the database concurrently. A task retried after committing would insert
    duplicates, so every write loads a new table and validates its row count, and existing tables are only
    modified in a single database transaction. Input DataFrames are evaluated more than once.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database named by `spark.hailyard.jdbc.url`.

        Without the setting it is a new embedded Derby database, which only a single-process session can use.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(
            spark,
            f"jdbc:derby:{urlsplit(scratch_folder(spark, 'database')).path};create=true",
        )

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        empty_dataframe(self.spark, schema).write.jdbc(
            self.url, table, "ignore", self._properties
        )

    def create(self, table: str, rows: DataFrame) -> int:
        """Write a new table and return its row count. If the table exists, fail without modifying it."""
        return self._fill(table, rows, "errorifexists")

    def replace(self, table: str, rows: DataFrame) -> int:
        """Create or replace a table and return its row count. The old table is kept until staging completes."""
        self.ensure(table, rows.schema)
        staging_table, row_count = self._stage(table, rows)
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith(_RENAME_TABLE_URL_PREFIXES)
            else "ALTER TABLE {} RENAME TO {}"
        )
        self.execute(f"DROP TABLE {table}", rename_sql.format(staging_table, table))
        return row_count

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table atomically."""
        with self._staged(table, rows) as staging_table:
            self.execute(self._copy_statement(staging_table, table, rows.columns))

    def upsert(self, table: str, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that match on `key_cols` using null-safe equality."""
        with self._staged(table, rows) as staging_table:
            self.execute(
                *self._delete_statements(table, staging_table, key_cols),
                self._copy_statement(staging_table, table, rows.columns),
            )

    def delete(self, table: str, keys_df: DataFrame) -> None:
        """Delete rows that match a row of `keys_df` on all of its columns, using null-safe equality."""
        with self._staged(table, keys_df) as staging_table:
            self.execute(
                *self._delete_statements(table, staging_table, keys_df.columns)
            )

    def read_table(
        self, table: str, partition_col: str | None = None, boundaries: Sequence = ()
    ) -> DataFrame:
        """Read a table with one partition per `partition_col` range defined by `boundaries`, plus one for nulls."""
        if not boundaries:
            return self.spark.read.jdbc(self.url, table, properties=self._properties)
        column = _quote_identifier(partition_col)
        bounds = [_sql_literal(bound) for bound in sorted(set(boundaries))]
        ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            *ranges,
            f"{column} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )

    def read_in_parallel(self, table: str, partition_col: str) -> DataFrame:
        """Read a table in ranges of a low-cardinality timestamp or numeric column, balanced by database-side counts."""
        column = _quote_identifier(partition_col)
        count_sql = f"SELECT {column}, COUNT(*) AS row_count FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
        counts_df = self.query(count_sql).toDF("value", "rows")
        cumulative_fraction = F.sum("rows").over(Window.orderBy("value")) / F.sum(
            "rows"
        ).over(Window.partitionBy())
        ranges = counts_df.withColumn(
            "range", ceil(cumulative_fraction * max(self.connections - 1, 2))
        ).groupBy("range")
        lower_bounds = sorted(
            bound for _, bound in ranges.agg(F.min("value")).collect()
        )
        return self.read_table(table, partition_col, lower_bounds[1:])

    def even_cut_points(self, rows: DataFrame, column: str) -> list:
        """Return approximate quantiles of a timestamp or numeric column that balance `rows` across connections.

        Equal-width ranges between min and max would be skewed: one outlier timestamp can stretch them over decades.
        """
        num_ranges = max(self.connections - 1, 2)
        fractions = [i / num_ranges for i in range(1, num_ranges)]
        return rows.agg(percentile_approx(column, fractions, 100)).first()[0] or []

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._properties)
            .load()
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0])

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @property
    def _properties(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def _fill(self, table: str, rows: DataFrame, mode: str) -> int:
        expected_count = rows.count()
        for attempt in range(_WRITE_ATTEMPTS):
            rows.write.jdbc(
                self.url, table, "overwrite" if attempt else mode, self._properties
            )
            actual_count = self.count(table)
            if actual_count == expected_count:
                return actual_count
        raise RowCountMismatch(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def _stage(self, table: str, rows: DataFrame) -> tuple[str, int]:
        """Write `rows` to a new staging table and return its name and row count. Drop the table on failure."""
        staging_table = unique_name(table)
        self.ensure(staging_table, rows.schema)
        try:
            return staging_table, self._fill(staging_table, rows, "append")
        except BaseException:
            self.execute(f"DROP TABLE {staging_table}")
            raise

    @contextmanager
    def _staged(self, table: str, rows: DataFrame) -> Iterator[str]:
        self.ensure(table, rows.schema)
        staging_table, _ = self._stage(table, rows)
        try:
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    @staticmethod
    def _delete_statements(
        table: str, staging_table: str, key_cols: Sequence[str]
    ) -> tuple[str, str]:
        quoted_keys = [_quote_identifier(name) for name in key_cols]
        keys_match = " AND ".join(f"s.{name} = {table}.{name}" for name in quoted_keys)
        has_null = " OR ".join(f"{table}.{name} IS NULL" for name in quoted_keys)
        null_safe_match = " AND ".join(
            f"(s.{name} = {table}.{name} OR s.{name} IS NULL AND {table}.{name} IS NULL)"
            for name in quoted_keys
        )
        # Only plain equality can use an index or a hash join, so match the few keys containing nulls separately.
        return (
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {keys_match})",
            f"DELETE FROM {table} WHERE ({has_null}) AND EXISTS (SELECT 1 FROM {staging_table} s WHERE {null_safe_match})",
        )

    @staticmethod
    def _copy_statement(source: str, target: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(map(_quote_identifier, columns))
        return (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
        )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: datetime | float) -> str:
    return (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )
