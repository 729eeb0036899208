"""Manifest table that tracks discovered source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from hailyard.storage.files import escape_glob
from hailyard.storage.warehouse import Warehouse

_COLUMNS = "name string, path string, size_bytes bigint, run_no int"


def register_files(
    warehouse: Warehouse, folder: str, name_contains: str, run_no: int
) -> DataFrame:
    """Register new files in `folder` whose names contain `name_contains`, and return the manifest.

    Only file listing metadata is used; no files are opened.
    """
    manifest = warehouse.table("file_manifest").ensure(_COLUMNS)
    files_df = (
        warehouse.spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=f"*{escape_glob(name_contains)}*")
        .select(
            substring_index("path", "/", -1).alias("name"),
            "path",
            col("length").alias("size_bytes"),
            lit(run_no).alias("run_no"),
        )
    )
    manifest.append(files_df.join(manifest.read(), "name", "left_anti"))
    return manifest.read()
