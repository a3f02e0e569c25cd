"""Build the panel: all series aligned to a shared calendar, with filled price levels and log returns.

Prices are first deduplicated to one per series and calendar row, with partial aggregation before
the shuffle. After that, no series has more rows than the calendar, regardless of its quote volume,
so per-series windows and arrays are bounded in size and free of skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
)

from comove.functions.calendars import Calendar, Frequency, parse_frequency
from comove.functions.statistics import log_return
from comove.operators.prices import FUTURE, PRODUCT, SERIES_KEYS
from comove.runtime import materialize, materialize_partitioned, estimate_num_partitions

FILL_METHODS = ("ffill", "bfill", "none")
ALIGNMENTS = ("exact", "asof", "close")
PANEL_COLUMNS = ["feed", "symbol", "date", "level", "ret"]


class FeedSize(NamedTuple):
    """The number of series in a feed and the total size of their symbols in bytes."""

    series: int = 0
    symbol_bytes: int = 0


class PanelExtent(NamedTuple):
    """A panel's dimensions: its distinct ``(feed, symbol)`` keys, its calendar and the size of each feed."""

    series: DataFrame
    calendar: Calendar
    sizes: dict[str, FeedSize]

    @property
    def series_count(self) -> int:
        return sum(size.series for size in self.sizes.values())

    @property
    def row_count(self) -> int:
        """The row count of a dense panel, with one row per series and date."""
        return self.series_count * self.calendar.length


@dataclass(frozen=True)
class Panel:
    """A dataset with one row per series and calendar date, plus the extent used to size downstream query plans.

    ``source`` holds either the dense rows or sparse observations that ``expand`` densifies after
    repartitioning by symbol. ``packed_returns`` holds the per-feed return arrays materialized by `prepacked`.
    """

    source: DataFrame
    extent: PanelExtent
    expand: Callable[[DataFrame], DataFrame] | None = None
    packed_returns: Mapping[str, DataFrame] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The dense rows ``(feed, symbol, t, date, level, ret)``, where ``t`` is the calendar index."""
        return (
            self._by_symbol(self.source, self.extent.series_count)
            if self.expand
            else self.source
        )

    @property
    def spark(self) -> SparkSession:
        return self.source.sparkSession

    @property
    def calendar(self) -> Calendar:
        return self.extent.calendar

    def size(self, feed: str) -> FeedSize:
        return self.extent.sizes.get(feed, FeedSize())

    def feed(self, feed: str) -> DataFrame:
        """Return the panel rows for one feed."""
        source = self.source.filter(col("feed") == feed)
        return (
            self._by_symbol(source, self.size(feed).series) if self.expand else source
        )

    def symbols(self, feed: str) -> DataFrame:
        """Return the feed's symbols that have at least one panel row."""
        return self.extent.series.filter(
            (col("feed") == feed) & lit(self.calendar.length > 0)
        ).select("symbol")

    @cached_property
    def futures(self) -> list[str]:
        """The futures symbols in code-point order. Safe to collect, since each model or matrix header lists them all."""
        return sorted(row.symbol for row in self.symbols(FUTURE).collect())

    def salts(self, num_keys: int) -> int:
        """Return the number of product salt buckets needed to spread a join on ``num_keys`` keys across all tasks."""
        return math.ceil(
            4
            * estimate_num_partitions(
                self.spark, self.size(PRODUCT).series, self.calendar.length
            )
            / max(num_keys, 1)
        )

    def packed(
        self, feed: str, value: Column | str = "ret", only: DataFrame | None = None
    ) -> DataFrame:
        """Collect ``value`` into a date-ordered ``values`` array per symbol, replacing nulls with NaN.

        If ``only`` is given, the result is restricted to its symbols.
        """
        is_prepacked = (
            self.packed_returns is not None
            and isinstance(value, str)
            and value == "ret"
        )
        source = (
            self.packed_returns[feed]
            if is_prepacked
            else self.source.filter(col("feed") == feed)
        )
        if only is not None:
            source = source.join(only, "symbol", "semi")
        if is_prepacked:
            return source.repartition(
                estimate_num_partitions(
                    self.spark, self.size(feed).series, self.calendar.length
                ),
                "symbol",
            )
        feed_df = self._by_symbol(source, self.size(feed).series)
        values_df = feed_df.select("symbol", "t", value).toDF("symbol", "t", "value")
        indexed_value = struct(
            "t", coalesce(col("value").cast("double"), lit(float("nan"))).alias("value")
        )
        return values_df.groupBy("symbol").agg(
            sort_array(collect_list(indexed_value))["value"].alias("values")
        )

    def prepacked(self) -> Panel:
        """Return a copy of the panel with its `packed` returns materialized for reuse across passes."""
        return replace(
            self,
            packed_returns={
                feed: materialize(self.packed(feed)) for feed in (PRODUCT, FUTURE)
            },
        )

    def _by_symbol(self, source: DataFrame, num_series: int) -> DataFrame:
        """Repartition by symbol and apply ``expand``, if set.

        The partition count scales with ``num_series``, so the small futures feed gets few partitions.
        """
        partitioned_df = source.repartition(
            estimate_num_partitions(self.spark, num_series, self.calendar.length),
            "symbol",
        )
        return self.expand(partitioned_df) if self.expand else partitioned_df


def build_panel(
    prices: DataFrame,
    frequency: str = "B",
    fill: str = "ffill",
    align: str = "exact",
    also: Sequence[Column] = (),
) -> Panel:
    """Align normalized prices to a calendar that covers their full date range.

    ``align`` selects the price for each calendar date:

    * ``exact``: the price with exactly that timestamp; off-grid prices are ignored.
    * ``asof``: the latest price after the previous date, up to and including that timestamp.
    * ``close``: like ``asof``, but through the end of the day; a partial final period is included.

    ``fill`` controls dates without a price: forward-fill (``ffill``), backward-fill (``bfill``)
    or leave null (``none``). Returns are computed after filling. Each row also includes its level's
    ``observed_at`` timestamp and, unless the level was filled, its ``seq``.

    The prices are scanned only once. Downstream steps read the materialized aggregate, the
    panel's ``source``, which includes any extra per-date aggregations passed in ``also``.
    """
    if align not in ALIGNMENTS:
        raise ValueError(f"align must be one of {ALIGNMENTS}, not {align!r}")
    freq = parse_frequency(frequency)
    observations = materialize(align_to_calendar(prices, freq, align, also))
    return refill_panel(
        Panel(
            observations.drop("earliest", "latest"), measure(observations, freq, align)
        ),
        fill,
    )


def build_exact_and_asof_panels(
    prices: DataFrame, frequency: str = "B"
) -> tuple[Panel, Panel]:
    """Build the ``exact`` and ``asof`` panels for reuse across passes. ``observed_at`` and ``seq`` are null in both.

    An on-grid price is also an as-of candidate for the same date, so one aggregation selects the price
    for both alignments. It is materialized partitioned by symbol, so later passes do not reshuffle the products.
    """
    freq, ts = parse_frequency(frequency), col("ts")
    on_grid = freq.floor(ts) == freq.ceil(ts)
    exact_price = max_by("price", when(on_grid, col("seq"))).alias("exact_price")
    panel = build_panel(prices, frequency, align="asof", also=[exact_price])

    observations = panel.source.select(
        *SERIES_KEYS, "t", "price", "exact_price", on_grid.alias("is_exact")
    )
    # A placeholder row with no date keeps each series in the exact panel, even if all its prices are off-grid.
    placeholders = panel.extent.series.withColumns(
        {"is_exact": lit(True), "is_placeholder": lit(True)}
    )
    num_partitions = estimate_num_partitions(
        panel.spark, panel.size(PRODUCT).series, panel.calendar.length
    )
    partitioned_df = observations.unionByName(
        placeholders, allowMissingColumns=True
    ).repartition(num_partitions, "symbol")
    null_columns = {
        name: lit(None).cast(panel.source.schema[name].dataType)
        for name in ("ts", "seq")
    }
    materialized_df = materialize_partitioned(partitioned_df).withColumns(null_columns)
    exact_df = materialized_df.filter("is_exact").withColumn(
        "price", col("exact_price")
    )
    asof_df = materialized_df.filter(col("is_placeholder").isNull())
    return replace(panel, source=exact_df), replace(panel, source=asof_df)


def refill_panel(panel: Panel, fill: str) -> Panel:
    """Return a copy of a `build_panel` result that uses the given fill method."""
    if fill not in FILL_METHODS:
        raise ValueError(f"fill must be one of {FILL_METHODS}, not {fill!r}")
    return replace(
        panel, expand=partial(_fill_gaps, calendar=panel.calendar, fill=fill)
    )


def panel_from_rows(df: DataFrame, frequency: str = "B") -> Panel:
    """Create a panel from existing ``(feed, symbol, date, level, ret)`` rows, unique per series and date.

    Missing dates are padded with nulls, so row offsets always match calendar offsets.
    """
    freq = parse_frequency(frequency)
    df = df.withColumn("t", freq.floor(col("date").cast("timestamp_ntz")))
    extent, row_count = _compute_extent_and_count(df, freq, F.min("t"), F.max("t"))
    if row_count > extent.row_count:
        raise ValueError(
            f"the rows repeat dates or are finer than the frequency {frequency!r}"
        )
    if row_count < extent.row_count:
        calendar_indices = sequence(
            lit(extent.calendar.first).cast("bigint"), lit(extent.calendar.last)
        )
        date_spine = extent.series.withColumn("t", explode(calendar_indices))
        df = date_spine.join(df.hint("merge"), [*SERIES_KEYS, "t"], "left").withColumn(
            "date", freq.point(col("t"))
        )
    return Panel(df, extent)


def measure(
    observations: DataFrame, freq: Frequency, align: str = "exact"
) -> PanelExtent:
    """Compute the extent of an `align_to_calendar` result: its series and the calendar covering the source prices."""
    earliest = F.min("earliest")
    latest = F.max("latest")
    first, last = (
        (freq.period(earliest), freq.period(latest))
        if align == "close"
        else freq.span(earliest, latest)
    )
    return _compute_extent_and_count(observations, freq, first, last)[0]


def align_to_calendar(
    prices: DataFrame,
    freq: Frequency,
    align: str = "exact",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Select the latest price per series and calendar row.

    Returns ``(feed, symbol, t, ts, seq, price)`` plus the aggregations in ``also``. ``earliest`` and
    ``latest`` are the min and max timestamps in each group. With ``exact`` alignment, a series' off-grid
    prices are aggregated into one row with a null price, which preserves the series and its time range.
    """
    ts = col("ts")
    ts_bounds = [F.min(ts).alias("earliest"), F.max(ts).alias("latest")]
    if align == "exact":
        grouped = prices.withColumn(
            "t", when(freq.floor(ts) == freq.ceil(ts), freq.floor(ts))
        ).groupBy(*SERIES_KEYS, "t")
        seq = when(col("t").isNotNull(), col("seq"))
        latest_df = grouped.agg(
            F.max(seq).alias("seq"),
            max_by("price", seq).alias("price"),
            *ts_bounds,
            *also,
        )
        return latest_df.withColumn("ts", freq.point(col("t")).cast("timestamp_ntz"))
    t = freq.ceil(ts) if align == "asof" else freq.period(ts)
    latest_record = F.max(struct("ts", "seq", "price")).alias("winner")
    latest_df = prices.groupBy(*SERIES_KEYS, t.alias("t")).agg(
        latest_record, *ts_bounds, *also
    )
    return latest_df.select(
        *SERIES_KEYS,
        "t",
        "winner.*",
        *latest_df.drop(*SERIES_KEYS, "t", "winner").columns,
    )


def describe_panel(panel: Panel) -> DataFrame:
    """Return a single-row summary of the panel's symbols, frequency, length and date range."""
    calendar = panel.calendar

    def collect_symbols(feed: str) -> Column:
        return sort_array(collect_list(when(col("feed") == feed, col("symbol"))))

    def format_date(t: int) -> Column:
        return when(
            lit(calendar.length > 0),
            calendar.frequency.point(lit(t)).cast("date").cast("string"),
        )

    symbol_lists = panel.extent.series.agg(
        collect_symbols(PRODUCT).alias("chem_symbols"),
        collect_symbols(FUTURE).alias("fut_symbols"),
    )
    return symbol_lists.select(
        "chem_symbols",
        "fut_symbols",
        lit(calendar.frequency.name).alias("freq"),
        lit(calendar.length).cast("bigint").alias("calendar_rows"),
        format_date(calendar.first).alias("start_date"),
        format_date(calendar.last).alias("end_date"),
    )


def _compute_extent_and_count(
    df: DataFrame, freq: Frequency, first: Column, last: Column
) -> tuple[PanelExtent, int]:
    """Compute the extent and row count of ``df`` in one pass, collecting one row per feed to the driver."""
    series_stats = materialize(
        df.groupBy(SERIES_KEYS).agg(
            first.alias("first"), last.alias("last"), count("*").alias("rows")
        )
    )
    feed_stats = series_stats.groupBy("feed").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        count("*").alias("series"),
        F.sum(octet_length("symbol")).alias("symbol_bytes"),
    )
    feed_rows = feed_stats.collect()
    bounds = (
        (min(row.first for row in feed_rows), max(row.last for row in feed_rows))
        if feed_rows
        else ()
    )
    sizes = {row.feed: FeedSize(row.series, row.symbol_bytes) for row in feed_rows}
    return PanelExtent(
        series_stats.select(SERIES_KEYS), Calendar(freq, *bounds), sizes
    ), sum(row.rows for row in feed_rows)


def _fill_gaps(observations: DataFrame, calendar: Calendar, fill: str) -> DataFrame:
    """Explode each observation into one row per date between it and the adjacent observation.

    This sorts only the sparse observations and avoids joining to a date spine. The output stays
    partitioned by symbol, the grouping key of every downstream step.
    """
    time_window = Window.partitionBy(SERIES_KEYS).orderBy("at")
    windowed_df = observations.withColumn(
        "at", coalesce("t", lit(calendar.first - 1))
    ).withColumns(
        {
            "before": lag("at").over(time_window),
            "after": lead("at").over(time_window),
            "move": log_return(lag("price").over(time_window), col("price")),
        }
    )

    # Each observation generates the dates from start to stop. Its price applies to a subset of them,
    # and its return relative to the previous price to at most one.
    t = col("t")
    obs_t = col("at")
    prev_t = col("before")
    next_t = col("after")
    if fill == "ffill":
        start = obs_t
        stop = next_t - 1
        has_level = t >= obs_t
        is_return_date = t == obs_t
    elif fill == "bfill":
        start = prev_t + 1
        stop = obs_t
        has_level = t <= obs_t
        is_return_date = t == coalesce(prev_t + 1, lit(calendar.first))
    else:
        start = obs_t
        stop = next_t - 1
        has_level = t == obs_t
        is_return_date = (t == obs_t) & (prev_t == obs_t - 1)
    start = when(prev_t.isNull(), calendar.first).otherwise(start)
    stop = when(next_t.isNull(), calendar.last).otherwise(stop)
    has_zero_return = has_level & (col("price") > 0) & lit(fill != "none")

    return (
        windowed_df.filter(start <= stop)
        .withColumn("t", explode(sequence(start, stop)))
        .select(
            *SERIES_KEYS,
            "t",
            calendar.frequency.point(t).alias("date"),
            when(has_level, col("price")).alias("level"),
            when(is_return_date, col("move")).when(has_zero_return, 0.0).alias("ret"),
            when(has_level, col("ts")).alias("observed_at"),
            when(t == obs_t, col("seq")).alias("seq"),
        )
    )
