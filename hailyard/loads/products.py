"""Load product catalogue files, extract selected keys, and compute average prices per brand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    try_divide,
    try_variant_get,
)

from hailyard.functions.json_values import (
    JSON_DECIMAL_TYPE,
    JsonValue,
    strict_cast,
    quote_json_numbers,
)
from hailyard.functions.macros import quote_name
from hailyard.operators.layout import repartition_if_small
from hailyard.session import scratch_folder
from hailyard.sources.datasets import read_table
from hailyard.sources.documents import (
    list_source_files,
    extract_product_values,
    read_documents,
    with_products,
)
from hailyard.storage.exports import write_json_lines
from hailyard.storage.scratch import working_tables
from hailyard.storage.warehouse import Warehouse


def load_product_files(
    warehouse: Warehouse, paths: str | Sequence[str], table: str = "products"
) -> DataFrame:
    """Create or replace a typed products table from downloaded JSON files, and return it.

    Missing or mistyped fields become null; numeric strings are accepted as numbers. Files that are empty, are not
    valid JSON or have no product list are recorded in `<table>_quarantine` with a reason. Each file is read once.
    """

    def get_field(path: str) -> Column:
        return try_variant_get("product", f"$.{path}", "variant")

    numeric_fields = {
        "price": "price",
        "size__width": "size.width",
        "size__height": "size.height",
    }
    documents_df = read_documents(warehouse.spark, paths)
    with working_tables(warehouse.spark, "product_files") as materialize:
        parsed_df = materialize(with_products(documents_df))
        file_status_df = parsed_df.select(
            "file_name", isnotnull("products").alias("usable")
        )
        invalid_files_df = (
            list_source_files(documents_df)
            .join(file_status_df, "file_name", "left")
            .filter("usable IS NOT TRUE")
        )
        reason = nvl2("usable", lit("no_product_list"), lit("empty"))
        warehouse.table(f"{table}_quarantine").replace(
            invalid_files_df.select("file_name", reason.alias("reason"))
        )
        products_df = parsed_df.select(
            "file_name", posexplode("products").alias("place", "product")
        ).select(
            "file_name",
            (col("place").cast("bigint") + 1).alias("product_no"),
            JsonValue.of_variant(get_field("id")).integer("bigint").alias("id"),
            *(
                strict_cast(get_field(key), "string").alias(key)
                for key in ("title", "category", "brand")
            ),
            *(
                JsonValue.of_variant(get_field(path)).number().alias(name)
                for name, path in numeric_fields.items()
            ),
        )
        return warehouse.table(table).replace(products_df)


def extract_product_strings(
    documents: DataFrame, keys: Sequence[str], default: str = "N/A"
) -> DataFrame:
    """Like `extract_product_values`, but return all values as strings, preserving the source number formatting."""
    products_df = extract_product_values(
        documents.withColumn("body", quote_json_numbers(col("body"), keys)),
        keys,
        default,
    )
    return products_df.withColumns(
        {key: JsonValue.of_variant(col(quote_name(key))).text for key in keys}
    )


def average_prices(products: DataFrame) -> DataFrame:
    """Compute the exact mean of each brand's parseable prices, rounded half away from zero to cents."""
    brand, price = (JsonValue.of_variant(col(key)) for key in ("brand", "price"))
    return (
        products.select(
            brand.text.alias("brand"), price.number(JSON_DECIMAL_TYPE).alias("price")
        )
        .groupBy("brand")
        .agg(
            F.round(try_divide(F.sum("price"), count("price")), 2)
            .cast("double")
            .alias("avg_price")
        )
    )


def products_keep_columns(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("id", "brand", "price", "colour"),
    default: str = "N/A",
    folder: str | None = None,
) -> DataFrame:
    """Write the selected product keys to JSON files, then read them back and return the result."""
    products_df = extract_product_strings(
        repartition_if_small(read_table(spark, data_dir, "product_docs")), keys, default
    )
    return write_json_lines(products_df, folder or scratch_folder(spark, "products"))


def brand_avg_price(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("brand", "price")
) -> DataFrame:
    """Write the selected product keys to JSON files, then compute and save the average price per brand from them."""
    if not {"brand", "price"} <= set(keys):
        raise ValueError(f"the keys to keep must include brand and price: {list(keys)}")
    warehouse = Warehouse.from_session(spark)
    projected_df = extract_product_values(
        repartition_if_small(read_table(spark, data_dir, "product_docs")), keys
    )
    products_df = write_json_lines(projected_df, f"{warehouse.folder}/products.json")
    return (
        warehouse.table("brand_avg_price")
        .replace(average_prices(products_df))
        .orderBy(desc("avg_price"), "brand")
    )
