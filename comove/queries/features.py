"""Feature engineering queries: training rows, train/test split, scaling and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from comove.operators import splits
from comove.operators.features import DEFAULT_LAGS, feature_names, build_for_products
from comove.operators.prices import PRODUCT
from comove.operators.requests import validate_requests
from comove.plans import train
from comove.queries.panels import daily_panel
from comove.sources.tables import read_table
from comove.sources.workspace import Workspace


def validate_training_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each training request and convert its horizon to calendar steps."""
    return validate_requests(
        read_table(spark, data_dir, "train_requests"), daily_panel(spark, data_dir)
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each product's lagged returns and futures features, labeled with the next-day return."""
    return train.write_features(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "features")
    )


def build_requested_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows for each valid request using its lag count and horizon."""
    requests = read_table(spark, data_dir, "train_requests")
    return train.requested_features(
        daily_panel(spark, data_dir), requests, Workspace.fresh(spark, "features")
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's name, mean and scale, computed per product on the training set."""
    panel = daily_panel(spark, data_dir)
    names_col = feature_names(col("symbol"), lit(DEFAULT_LAGS), panel.futures)
    names = panel.symbols(PRODUCT).select(
        "symbol", posexplode(names_col).alias("position", "feature_name")
    )
    names = names.withColumn("feature_no", col("position") + 1).hint("merge")
    stats = splits.scaling_stats(build_for_products(panel).labelled_rows()).join(
        names, ["symbol", "feature_no"]
    )
    return stats.select(
        "symbol", "feature_no", "feature_name", "train_rows", "mean", "scale"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feature rows chronologically and standardize them using training-set statistics only."""
    features = build_for_products(daily_panel(spark, data_dir))
    return splits.standardize(features).select("symbol", "date", "is_test", "z", "y")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's warm-up and update batches, with the number of test rows in each."""
    return splits.batch_schedule(
        build_for_products(daily_panel(spark, data_dir)).labelled_rows()
    )
