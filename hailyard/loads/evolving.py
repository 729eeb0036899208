"""Load JSON records with schema inference and schema evolution."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    lower,
    map_entries,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)

from hailyard.functions.names import column_name
from hailyard.functions.times import parse_timestamp
from hailyard.operators.frames import union_all
from hailyard.operators.profiling import null_profile
from hailyard.session import cached, run_concurrently
from hailyard.storage.scratch import working_tables
from hailyard.storage.warehouse import Table, Warehouse

# Key path from the record root to a value. None is an array wildcard, like `[*]` in JSONPath.
Path = tuple[str | None, ...]

_REGISTRY_COLUMNS = "table_name string, column_name string, path array<string>, data_type string, added_by_load int"
_TYPE_WIDENING = {"bigint": "double", "timestamp_ntz": "string"}
_CONTAINER = "container"
_LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class _StoredColumn:
    table_name: str
    column_name: str
    path: Path
    data_type: str
    added_by_load: int


@dataclass(frozen=True)
class EvolvingTable:
    """A table whose schema is inferred from all loaded values and evolves with each load.

    Nested objects are flattened (`start__lat`), and each array becomes a child table keyed by the parent key
    and the array index. Column types never change: an incompatible value goes to a sibling column such as
    `total_amt__as_string`, so no data is lost and no existing file is rewritten. Nesting depth is unlimited. A load
    that would exceed `max_columns` across the table and its child tables fails before making any changes.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    max_columns: int = 2000

    def load(self, records_df: DataFrame, load_no: int) -> None:
        """Load rows containing the key columns and a variant `record`. Reusing a `load_no` overwrites that load."""
        with cached(records_df):
            existing_columns = self._known_columns()
            new_columns = self._missing_columns(
                existing_columns, self._count_types(records_df), load_no
            )
            self._require_room(len(existing_columns) + len(new_columns))
            if new_columns:
                entries = pa.Table.from_pylist(
                    [asdict(column) for column in new_columns]
                )
                self._registry.append(
                    self.warehouse.spark.createDataFrame(entries, _REGISTRY_COLUMNS)
                )
            column_groups = _group_by_table(existing_columns + new_columns).values()
            run_concurrently(
                self.warehouse.spark,
                *(
                    partial(self._store, records_df, columns, load_no)
                    for columns in column_groups
                ),
            )

    def describe(self) -> DataFrame:
        """Return each inferred column's table, source path, type, null count and the load that added it."""
        segments = transform(
            "path", lambda key: coalesce(concat(lit("."), key), lit("[*]"))
        )
        source_path = concat(lit("$"), array_join(segments, "")).alias("source_path")
        columns_df = self._registry.read().select(
            "table_name", "column_name", source_path, "data_type", "added_by_load"
        )
        profile_dfs = [
            null_profile(self._table(columns).read()).withColumn(
                "table_name", lit(table_name)
            )
            for table_name, columns in _group_by_table(self._known_columns()).items()
        ]
        if not profile_dfs:
            return columns_df.withColumns(
                dict.fromkeys(("null_count", "row_count"), lit(0).cast("bigint"))
            )
        return columns_df.join(union_all(profile_dfs), ["table_name", "column_name"])

    @property
    def _registry(self) -> Table:
        return self.warehouse.table(f"{self.name}_columns").ensure(_REGISTRY_COLUMNS)

    def _known_columns(self) -> list[_StoredColumn]:
        entries = sorted(
            self._registry.read().collect(),
            key=lambda row: (row.added_by_load, row.column_name),
        )
        return [
            _StoredColumn(**{**row.asDict(), "path": tuple(row.path)})
            for row in entries
        ]

    def _count_types(self, records_df: DataFrame) -> dict[Path, Counter]:
        """Count values by path and type. Records are flattened on the executors; only counts reach the driver.

        Each pass flattens a few levels of nesting, and the next continues from the remaining arrays and objects.
        """
        nodes_df = records_df.select(
            array().cast("array<string>").alias("path"), col("record").alias("node")
        )
        counts_by_path = defaultdict(Counter)
        with working_tables(self.warehouse.spark, "nested_values") as materialize:
            while True:
                typed_df = (
                    _explode_nested(nodes_df)
                    .withColumn("data_type", _infer_type(col("node")))
                    .dropna(subset="data_type")
                )
                grouped_counts = (
                    typed_df.groupBy("path", "data_type").count().groupBy("path")
                )
                path_rows = grouped_counts.agg(
                    collect_list(struct("data_type", "count"))
                ).take(self.max_columns + 1)
                self._require_room(len(path_rows))
                has_nested_values = False
                for path, type_counts in sorted(
                    path_rows, key=lambda row: repr(row.path)
                ):
                    for data_type, value_count in sorted(type_counts):
                        if data_type == _CONTAINER:
                            has_nested_values = True
                        else:
                            counts_by_path[tuple(path)][data_type] = value_count
                if not has_nested_values:
                    return counts_by_path
                nodes_df = materialize(
                    typed_df.filter(col("data_type") == _CONTAINER).drop("data_type")
                )

    def _require_room(self, num_columns: int) -> None:
        if num_columns > self.max_columns:
            raise ValueError(
                f"{self.name} would need over {self.max_columns} columns; are values being used as keys?"
            )

    def _missing_columns(
        self,
        existing_columns: list[_StoredColumn],
        counts_by_path: Mapping[Path, Counter],
        load_no: int,
    ) -> list[_StoredColumn]:
        columns = list(existing_columns)
        table_names = {
            (): self.name,
            **{
                _split_path(column.path)[0]: column.table_name
                for column in existing_columns
            },
        }
        for path, type_counts in counts_by_path.items():
            table_path, column_path = _split_path(path)
            if table_path not in table_names:
                table_names[table_path] = _resolve_name_collision(
                    f"{self.name}__{column_name(filter(None, table_path))}",
                    table_names.values(),
                )
            existing_types = {
                column.data_type for column in existing_columns if column.path == path
            }
            for type_index, data_type in enumerate(
                _types_to_add(type_counts, existing_types), start=len(existing_types)
            ):
                name = (column_name(column_path) or "value") + (
                    f"__as_{data_type}" if type_index else ""
                )
                sibling_names = [
                    column.column_name
                    for column in columns
                    if column.table_name == table_names[table_path]
                ]
                name = _resolve_name_collision(
                    name, [*self.key, "load_no", *sibling_names]
                )
                columns.append(
                    _StoredColumn(
                        table_names[table_path], name, path, data_type, load_no
                    )
                )
        return columns[len(existing_columns) :]

    def _table(self, columns: Sequence[_StoredColumn]) -> Table:
        return self.warehouse.table(
            columns[0].table_name, partition_by=["load_no"], regroup=None
        )

    def _store(
        self, records_df: DataFrame, columns: Sequence[_StoredColumn], load_no: int
    ) -> None:
        df = records_df
        key_columns = list(self.key)
        node = col("record")
        for segment in _split_path(columns[0].path)[0]:
            if segment is None:
                index_column = f"_list_index_{len(key_columns) - len(self.key) + 1}"
                df = df.select(
                    *key_columns,
                    posexplode(_as_array(node)).alias(index_column, "record"),
                )
                key_columns = [*key_columns, index_column]
                node = col("record")
            else:
                node = _as_map(node)[segment]
        flattened_df = df.select(
            *key_columns,
            *(_typed_value(column, columns) for column in columns),
            lit(load_no).alias("load_no"),
        )
        table = self._table(columns).ensure(flattened_df.schema)
        existing_columns = set(table.read().columns)
        if new_columns := {
            name: data_type
            for name, data_type in flattened_df.dtypes
            if name not in existing_columns
        }:
            table.add_columns(new_columns)
        table.refill(flattened_df, partitions=[(load_no,)])


def _as_map(node: Column) -> Column:
    return node.try_cast("map<string, variant>")


def _as_array(node: Column) -> Column:
    return node.try_cast("array<variant>")


def _explode_nested(nodes_df: DataFrame) -> DataFrame:
    """Explode each array or object `node` up to `_LEVELS_PER_PASS` levels deep, extending `path` for each child."""
    node = col("node")
    null_key = lit(None).cast("string")
    children = coalesce(
        map_entries(_as_map(node)),
        transform(
            _as_array(node),
            lambda element: struct(null_key.alias("key"), element.alias("value")),
        ),
    )
    segment = when(col("child").isNotNull(), array("child.key")).otherwise(array())
    for _ in range(_LEVELS_PER_PASS):
        nodes_df = nodes_df.select("*", explode_outer(children).alias("child")).select(
            concat("path", segment).alias("path"),
            when(col("child").isNull(), node)
            .otherwise(col("child.value"))
            .alias("node"),
        )
    return nodes_df


def _infer_type(node: Column) -> Column:
    """Infer the column type of a value. Return null for nulls, empty arrays and empty objects."""
    json_type = schema_of_variant(node)
    text = node.try_cast("string")
    return (
        when(
            json_type == "STRING",
            when(parse_timestamp(text).isNull(), "string").otherwise("timestamp_ntz"),
        )
        .when(json_type.isin("BIGINT", "BOOLEAN", "DOUBLE"), lower(json_type))
        .when(json_type.startswith("DECIMAL"), "double")
        .when(~text.isin("[]", "{}"), _CONTAINER)
    )


def _types_to_add(type_counts: Counter, existing_types: set[str]) -> list[str]:
    """Return the additional column types needed for a path, most frequent first.

    Integers widen to double if any doubles are present. Timestamps widen to string only if a string column
    already exists or strings are at least as frequent.
    """
    new_type_counts = Counter()
    for data_type, value_count in type_counts.items():
        wider_type = _TYPE_WIDENING.get(data_type)
        if data_type not in existing_types and wider_type not in existing_types:
            should_widen = type_counts[wider_type] >= (
                value_count if wider_type == "string" else 1
            )
            new_type_counts[wider_type if should_widen else data_type] += value_count
    return [data_type for data_type, _ in new_type_counts.most_common()]


def _typed_value(column: _StoredColumn, siblings: Iterable[_StoredColumn]) -> Column:
    node = col("record")
    for key in _split_path(column.path)[1]:
        node = _as_map(node)[key]
    path_types = {
        sibling.data_type for sibling in siblings if sibling.path == column.path
    }
    narrower_types = [
        narrow
        for narrow, wide in _TYPE_WIDENING.items()
        if wide == column.data_type and narrow not in path_types
    ]
    is_compatible = _infer_type(node).isin(column.data_type, *narrower_types)
    return when(is_compatible, node.try_cast(column.data_type)).alias(
        column.column_name
    )


def _split_path(path: Path) -> tuple[Path, Path]:
    """Split a path after its last array wildcard into a table path and a column path."""
    split_index = max(
        (index + 1 for index, segment in enumerate(path) if segment is None), default=0
    )
    return path[:split_index], path[split_index:]


def _group_by_table(columns: Iterable[_StoredColumn]) -> dict[str, list[_StoredColumn]]:
    columns_by_table = defaultdict(list)
    for column in columns:
        columns_by_table[column.table_name].append(column)
    return columns_by_table


def _resolve_name_collision(name: str, existing_names: Iterable[str]) -> str:
    existing_names = set(existing_names)
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{n}" for n in count(2)))
        if candidate not in existing_names
    )
