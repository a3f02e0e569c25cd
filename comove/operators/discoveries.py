"""False discovery rate control for any number of tests (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, least

from comove.operators.numbering import add_global_row_number
from comove.runtime import materialize


def with_q_values(
    test_results: DataFrame, p_value_col: str, stretch_rows: int = 100_000
) -> DataFrame:
    """Add ``q_value``: for m tests ranked by ascending p-value, the minimum ``m * p / rank`` from each rank onward.

    The running minimum is computed within buckets of ``stretch_rows`` consecutive ranks, then across bucket minima.
    """
    test_results = materialize(test_results)
    scaled_p = col(p_value_col) * (test_results.count() / col("place"))
    bucket_id = floor(col("place") / stretch_rows)
    ranked = add_global_row_number(test_results, [p_value_col], "place").withColumns(
        {"bound": scaled_p, "stretch": bucket_id}
    )

    later_buckets_window = Window.orderBy(desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_minima = ranked.groupBy("stretch").agg(F.min("bound").alias("bound"))
    suffix_minima = bucket_minima.select(
        "stretch", F.min("bound").over(later_buckets_window).alias("later")
    )
    running_min = F.min("bound").over(
        Window.partitionBy("stretch").orderBy(desc("place"))
    )
    return ranked.join(suffix_minima.hint("merge"), "stretch").select(
        *test_results.columns, least(running_min, "later").alias("q_value")
    )
