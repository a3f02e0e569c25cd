"""Input table schemas and the readers that apply them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_PRICE_FEED_SCHEMA = (
    "seq bigint, date_text string, symbol string, price double, loaded_on date"
)

SCHEMAS = {
    "invoice_headers": "doc_no string, doc_type int, doc_date date, posted_at timestamp_ntz",
    "invoice_lines": (
        "line_id bigint, doc_type int, doc_no string, item string, site string, uom string, "
        "qty decimal(18,6), ext_price decimal(18,6), unit_price decimal(18,6), line_note string"
    ),
    "price_history": "seq bigint, price_date date, symbol string, price decimal(18,6)",
    "unit_rules": "rule_id bigint, rule_kind string, needle string, gallons decimal(18,6)",
    "product_prices": _PRICE_FEED_SCHEMA,
    "futures_prices": _PRICE_FEED_SCHEMA,
    "intraday_quotes": (
        "quote_id bigint, feed string, symbol string, quoted_at timestamp_ntz, price double, "
        "received_at timestamp_ntz"
    ),
    "feed_files": "file_id bigint, feed string, file_name string, received_on date, csv_text string",
    "train_requests": "request_id bigint, symbol string, horizon string, lags int, batch_rows int",
    "saved_models": (
        "model_id bigint, symbol string, lags int, steps int, feature_names array<string>, "
        "feature_mean array<double>, feature_var array<double>, coef array<double>, "
        "intercept double, n_seen bigint, n_updates bigint, last_date date"
    ),
}


class Invoices(NamedTuple):
    """Invoice headers (one row per sales document) and lines (one row per line item)."""

    headers: DataFrame
    lines: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the named table."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_invoices(spark: SparkSession, data_dir: str) -> Invoices:
    return Invoices(
        read_table(spark, data_dir, "invoice_headers"),
        read_table(spark, data_dir, "invoice_lines"),
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the product price feed and the futures price feed."""
    return read_table(spark, data_dir, "product_prices"), read_table(
        spark, data_dir, "futures_prices"
    )
