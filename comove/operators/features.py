"""Feature rows for forecasting a product's return.

With L ``lags``, a row holds the product's returns at lags 1 to L (in calendar rows) and then, for
each future in code-point order, its returns at lags 0 to L and the mean and sample standard
deviation of its last L returns. The label ``y`` is the product's single-period return ``steps`` rows ahead.

Lags and steps are columns, so one query plan handles any mix of settings. The market (futures)
features are built once per distinct lag count and shared by all products. Each product is shuffled
as a single array, and the wide rows are only assembled inside the task that consumes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    nanvl,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from comove.functions.calendars import Calendar
from comove.functions.parsing import evaluate_once
from comove.operators.panel import Panel
from comove.operators.prices import FUTURE, PRODUCT
from comove.runtime import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    broadcast_or_salted_join,
    materialize,
    estimate_num_partitions,
)

DEFAULT_LAGS = 5
# The rolling standard deviation is computed over the lag window and needs at least two returns.
MIN_LAGS = 2
# Larger bundles would barely improve compression and would increase task skew.
_TARGETS_PER_BUNDLE = 32


def feature_count(lags: Column | int, num_futures: int) -> Column | int:
    return lags + (lags + 3) * num_futures


def feature_names(symbol: Column, lags: Column, futures: Sequence[str]) -> Column:
    """Return the feature names in order, such as ``lag1_chem_S``, ``lag0_fut_F`` and ``roll_std_fut_F``."""

    def lag_names(series: Column, first_lag: int) -> Column:
        lag_range = sequence(lit(first_lag), lags)
        return transform(
            lag_range, lambda lag: concat(lit("lag"), lag, lit("_"), series)
        )

    def future_feature_names(series: Column) -> Column:
        rolling_names = array(
            concat(lit("roll_mean_"), series), concat(lit("roll_std_"), series)
        )
        return concat(lag_names(series, 0), rolling_names)

    future_series = lit([f"{FUTURE}_{future}" for future in futures]).cast(
        "array<string>"
    )
    return concat(
        lag_names(concat(lit(f"{PRODUCT}_"), symbol), 1),
        flatten(transform(future_series, future_feature_names)),
    )


@dataclass(frozen=True)
class FeatureSet:
    """The two compact DataFrames from which feature rows are assembled.

    ``targets`` has one row per model, with ``symbol``, ``lags``, ``steps``, the product's packed
    returns and ``reach``, the length of the lookback window that must have no missing returns. Its other
    columns are passed through to the feature rows. ``market`` has the futures features per ``lags`` and ``t``,
    and is None if there are no futures. ``market_bytes`` and ``target_count`` are upper bounds.
    """

    panel: Panel
    targets: DataFrame
    market: DataFrame | None
    market_bytes: int
    target_count: int

    def rows(self, by_date: bool = False, alike: Column | None = None) -> DataFrame:
        """Return ``(t, date, features, y)`` per target and date with complete features; ``y`` may be null.

        Use ``by_date`` when storing the rows. It sorts each partition by date, so rows with identical
        market features are adjacent and compress well. If only targets with the same value of
        ``alike`` will share features, rows are clustered by that value instead.
        """
        target_dates = (
            _expand_over_calendar(self.targets, self.panel.calendar)
            if alike is None
            else self._side_by_side(alike)
        )
        return self._assemble(target_dates, by_date)

    def labelled_rows(
        self, by_date: bool = False, alike: Column | None = None
    ) -> DataFrame:
        """Return the rows with a non-null label, for training or evaluation."""
        return self.rows(by_date, alike).filter(col("y").isNotNull())

    def latest_rows(self, require_label: bool = False) -> DataFrame:
        """Return each target's latest row, or its latest labeled row, without building the others."""
        calendar, feature_set = self.panel.calendar, self
        if self.market is None:
            dates = sequence(
                lit(calendar.last).cast("bigint"), col("reach") + lit(calendar.first)
            )
            targets = self.targets.filter(col("reach") < calendar.length).withColumn(
                "dates", dates
            )
        else:
            feature_set = replace(self, market=materialize(self.market))
            dates = feature_set.market.groupBy("lags").agg(
                sort_array(collect_list("t"), asc=False).alias("dates")
            )
            targets = broadcast_or_salted_join(
                self.targets,
                dates,
                ["lags"],
                self.market_bytes,
                "symbol",
                self.panel.salts(1),
            )

        def first_complete(acc: Column, t: Column) -> Column:
            index = t - calendar.first
            label_ok = (
                _forward_return(index).isNotNull() if require_label else lit(True)
            )
            return coalesce(
                acc,
                when(
                    label_ok & _is_complete(_lookback_values(index - 1, col("reach"))),
                    t,
                ),
            )

        latest_t = aggregate("dates", lit(None).cast("bigint"), first_complete)
        return feature_set._assemble(
            targets.withColumn("t", explode(array_compact(array(latest_t)))).drop(
                "dates"
            )
        )

    def materialized(self) -> FeatureSet:
        """Return a copy with targets and market materialized for reuse, as they are far smaller than the rows."""
        market = None if self.market is None else materialize(self.market)
        return replace(self, targets=materialize(self.targets), market=market)

    def declared_complete(self) -> FeatureSet:
        """Return the same features with a schema that marks them as non-nullable."""
        if self.market is None:
            return self
        return replace(
            self, market=self.market.withColumn("market", array_compact("market"))
        )

    def _side_by_side(self, alike: Column) -> DataFrame:
        """Expand targets over the calendar in bundles that share the same ``lags`` and ``alike`` value.

        Only the packed targets are shuffled and no rows are sorted. Hot keys are salted across multiple bundles.
        """
        calendar = self.panel.calendar
        num_partitions = estimate_num_partitions(
            self.panel.spark, self.target_count, calendar.length
        )
        bundle_size = max(
            1, min(_TARGETS_PER_BUNDLE, self.target_count // num_partitions)
        )
        targets = materialize(self.targets.withColumn("kind", xxhash64("lags", alike)))
        bundle_counts = targets.groupBy("kind").agg(
            ceil(F.count("*") / bundle_size).alias("bundles")
        )
        hot_keys = bundle_counts.filter(col("bundles") > 1)
        max_hot_keys = self.target_count // bundle_size
        bundles = (
            targets.join(
                broadcast_if_small(hot_keys, max_hot_keys * ROW_OVERHEAD_BYTES),
                "kind",
                "left",
            )
            .withColumn("bundle", pmod(xxhash64("symbol"), coalesce("bundles", lit(1))))
            .repartition(num_partitions, "kind", "bundle")
            .groupBy("kind", "bundle", "reach")
            .agg(
                collect_list(struct(*self.targets.drop("reach").columns)).alias(
                    "members"
                )
            )
        )
        return _expand_over_calendar(bundles, calendar).select(
            inline("members"), "reach", "t"
        )

    def _assemble(self, target_dates: DataFrame, by_date: bool = False) -> DataFrame:
        calendar = self.panel.calendar
        index = col("t") - calendar.first
        rows = (
            target_dates.withColumn("y", _forward_return(index))
            .withColumn("features", _lookback_values(index - 1, col("reach")))
            .filter(_is_complete(col("features")))
            .withColumn("features", F.slice("features", 1, col("lags")))
            .withColumn("date", calendar.frequency.point(col("t")))
            .drop("values", "reach")
        )
        if by_date:
            # Sort before the join widens the rows. Spark would optimize away a sort that feeds directly into a join.
            rows = rows.sortWithinPartitions("t", "symbol").withColumn(
                "date", evaluate_once(col("date"))
            )
        if self.market is None:
            return rows
        num_salts = self.panel.salts(calendar.length)
        joined = broadcast_or_salted_join(
            rows, self.market, ["lags", "t"], self.market_bytes, "symbol", num_salts
        )
        return joined.withColumn("features", concat("features", "market")).drop(
            "market"
        )


def build_for_products(
    panel: Panel,
    lags: int | Sequence[int] = DEFAULT_LAGS,
    steps: int = 1,
    symbols: Sequence[str] | None = None,
) -> FeatureSet:
    """Build features for every product, or only for the given ``symbols``.

    With multiple lag counts, all get rows on the same dates: those that are complete for the largest count.
    """
    lag_counts = [lags] if isinstance(lags, int) else sorted(set(lags))
    if lag_counts[0] < MIN_LAGS:
        raise ValueError(f"lags must be at least {MIN_LAGS}, not {lag_counts[0]}")
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    products = panel.packed(PRODUCT)
    if symbols is not None:
        products = products.filter(col("symbol").isin(list(symbols)))
    targets = products.withColumn("lags", explode(lit(lag_counts))).withColumn(
        "steps", lit(steps)
    )
    target_counts = dict.fromkeys(lag_counts, panel.size(PRODUCT).series)
    return _build_feature_set(panel, targets, target_counts, reach=lit(lag_counts[-1]))


def build_for_settings(
    panel: Panel, settings: DataFrame, spread_by: Sequence[str] = ()
) -> FeatureSet:
    """Build features for each row of ``settings``, using its ``symbol``, ``lags`` and ``steps``.

    If a symbol can have many settings, pass the columns that distinguish them as ``spread_by``.
    Targets are repartitioned by these columns so that their rows are built in different tasks.
    """
    feasible = settings.filter(col("lags") < panel.calendar.length)
    target_counts = dict(feasible.groupBy("lags").count().collect())
    # Avoid inheriting the partitions of an upstream join, which are coalesced by compressed size.
    repartitioned = feasible.repartition(
        estimate_num_partitions(
            panel.spark, panel.size(PRODUCT).series, panel.calendar.length
        ),
        "symbol",
    )
    targets = panel.packed(PRODUCT).join(repartitioned.hint("merge"), "symbol")
    if spread_by:
        num_partitions = estimate_num_partitions(
            panel.spark, sum(target_counts.values()), panel.calendar.length
        )
        targets = targets.repartition(num_partitions, *spread_by)
    return _build_feature_set(panel, targets, target_counts, reach=col("lags"))


def _build_feature_set(
    panel: Panel, targets: DataFrame, target_counts: dict[int, int], reach: Column
) -> FeatureSet:
    """Build a FeatureSet. ``target_counts`` maps each lag count to its number of targets."""
    num_futures = panel.size(FUTURE).series
    num_dates = panel.calendar.length
    lag_counts = sorted(target_counts)
    market_bytes = sum(
        max(num_dates - lags, 0) * (8 * num_futures * (lags + 3) + ROW_OVERHEAD_BYTES)
        for lags in lag_counts
    )
    market = _build_market_features(panel, lag_counts, reach) if num_futures else None
    return FeatureSet(
        panel,
        targets.withColumn("reach", reach),
        market,
        market_bytes,
        sum(target_counts.values()),
    )


def _build_market_features(
    panel: Panel, lag_counts: list[int], reach: Column
) -> DataFrame:
    """Return ``(lags, t, market)`` with the features of all futures, for dates where none is missing."""
    lags = col("lags")
    mean = col("mean")
    window = F.slice("lagged", 1, col("lags"))
    sum_squares = aggregate(
        window, lit(0.0), lambda acc, ret: acc + (ret - mean) * (ret - mean)
    )
    stddev = when(array_min(window) == array_max(window), 0.0).otherwise(
        sqrt(sum_squares / (lags - 1))
    )
    block = concat(F.slice("lagged", 1, lags + 1), array(mean, stddev))
    futures = panel.packed(FUTURE).withColumn(
        "lags", explode(lit(lag_counts).cast("array<int>"))
    )
    return (
        _expand_over_calendar(futures.withColumn("reach", reach), panel.calendar)
        .withColumn(
            "lagged",
            _lookback_values(col("t") - panel.calendar.first, col("reach") + 1),
        )
        .filter(_is_complete(col("lagged")))
        .withColumn(
            "mean", aggregate(window, lit(0.0), lambda acc, ret: acc + ret) / lags
        )
        .groupBy("lags", "t")
        .agg(
            sort_array(collect_list(struct("symbol", block.alias("features")))).alias(
                "blocks"
            )
        )
        .filter(size("blocks") == panel.size(FUTURE).series)
        .select("lags", "t", flatten("blocks.features").alias("market"))
    )


def _expand_over_calendar(packed: DataFrame, calendar: Calendar) -> DataFrame:
    """Repeat each packed series for every calendar row ``t`` with at least ``reach`` preceding rows."""
    dates = sequence(col("reach").cast("bigint") + calendar.first, lit(calendar.last))
    return packed.filter(col("reach") < calendar.length).withColumn("t", explode(dates))


def _forward_return(index: Column) -> Column:
    """Get the return ``steps`` rows after the zero-based ``index``, or null if it is missing."""
    return nanvl(get("values", (index + col("steps")).try_cast("int")), lit(None))


def _lookback_values(index: Column, count: Column) -> Column:
    """Return the ``count`` packed values ending at the zero-based ``index``, most recent first."""
    return reverse(F.slice("values", (index - count + 2).cast("int"), count))


def _is_complete(values: Column) -> Column:
    return ~array_contains(values, float("nan"))
