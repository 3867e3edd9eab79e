"""Weight of evidence (WoE) and information value against the risk label.

A bin's WoE is ``ln(share of all non-events / share of all events)``, where an event is label 1,
so riskier bins have negative WoE. Numeric features are binned by decile, categorical features
get one bin per level, and nulls go in bin 0.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bins import bin_index
from riskloom.functions.cases import translate
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.windows import global_window
from riskloom.operators.encoding import look_up_levels
from riskloom.operators.quantiles import compute_quantile_edges
from riskloom.operators.ranking import with_preceding_totals
from riskloom.schemas import LABEL_COL
from riskloom.session import checkpoint_dataframe, create_local_dataframe

NULL_BIN = 0

_ZERO_COUNT_SMOOTHING = 0.5


def fit_bins(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return class counts and WoE for each feature and non-empty bin of the labelled ``df``.

    The input is scanned once to count both classes per feature and value. Deciles and bins are
    derived from those counts.
    """
    feature_structs = [
        _feature_value_struct(name, number=finite_or_null(F.col(name)))
        for name in numeric_cols
    ]
    feature_structs += [
        _feature_value_struct(name, level=F.col(name)) for name in categorical_cols
    ]
    value_counts = checkpoint_dataframe(
        df.select(F.inline(F.array(*feature_structs)), LABEL_COL)
        .groupBy("feature", "number", "level")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col(LABEL_COL) == 1).alias("events"),
        )
    )
    numeric_exprs = {
        name: translate("feature", {name: F.col("number")}) for name in numeric_cols
    }
    edges = compute_quantile_edges(
        value_counts.withColumns(numeric_exprs), numeric_cols
    )
    numeric_bin = translate(
        "feature", {n: _numeric_bin("number", edges[n]) for n in numeric_cols}
    )
    bin_counts = value_counts.groupBy(
        "feature", numeric_bin.cast("int").alias("numeric_bin"), "level"
    ).agg(
        F.sum("events").alias("events"),
        (F.sum("copies") - F.sum("events")).alias("non_events"),
    )
    has_level = F.col("level").isNotNull()
    indexed_bins = with_preceding_totals(
        bin_counts,
        ["feature"],
        ["numeric_bin", "level"],
        {"levels_before": has_level.cast("int")},
    )
    bin_no = F.when(has_level, F.col("levels_before") + 1).otherwise(
        F.col("numeric_bin")
    )
    feature_edges = translate(
        "feature", {name: F.lit(edges[name]) for name in numeric_cols}
    )
    upper_edge = F.get(feature_edges.cast("array<double>"), F.col("numeric_bin") - 1)
    return indexed_bins.select(
        "feature",
        F.coalesce(bin_no, F.lit(NULL_BIN)).cast("int").alias("bin_no"),
        "level",
        upper_edge.alias("upper_edge"),
        "events",
        "non_events",
        _Totals.of(indexed_bins).weight().alias("woe"),
    )


def with_woe(
    df: DataFrame,
    bins: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Add a ``<feature>_woe`` column per feature. Bins not seen during fitting get a WoE of 0.

    Numeric and null bins (at most 11 per feature) are inlined as literals. Categorical levels are
    looked up with a join.
    """
    literal_bins = bins.filter(F.col("level").isNull()).collect()
    woe_lookup = {(row.feature, row.bin_no): row.woe or 0.0 for row in literal_bins}

    woe_exprs = {}
    for name in numeric_cols:
        edges = sorted(
            r.upper_edge
            for r in literal_bins
            if r.feature == name and r.upper_edge is not None
        )
        woe_by_bin = F.lit(
            [woe_lookup.get((name, bin_no), 0.0) for bin_no in range(len(edges) + 2)]
        )
        woe_exprs[name] = F.get(
            woe_by_bin, F.coalesce(_numeric_bin(name, edges), F.lit(NULL_BIN))
        )

    lookup_cols = {name: f"_{name}_weight" for name in categorical_cols}
    for name in categorical_cols:
        woe_exprs[name] = F.when(
            F.col(name).isNull(), woe_lookup.get((name, NULL_BIN), 0.0)
        ).otherwise(F.coalesce(lookup_cols[name], F.lit(0.0)))
    return (
        look_up_levels(
            df, bins.withColumnRenamed("feature", "column_name"), "woe", lookup_cols
        )
        .withColumns({f"{name}_woe": woe for name, woe in woe_exprs.items()})
        .drop(*lookup_cols.values())
    )


def compute_information_values(bins: DataFrame) -> DataFrame:
    """Compute each feature's information value and rank the features in descending order."""
    totals = _Totals.of(bins)
    event_share, non_event_share = totals.shares()
    rank_window = global_window().orderBy(
        F.round("information_value", 9).desc_nulls_last(), "feature"
    )
    return (
        bins.groupBy("feature")
        .agg(
            F.count("*").alias("bins"),
            F.sum((non_event_share - event_share) * F.col("woe")).alias(
                "information_value"
            ),
        )
        .withColumn("iv_rank", F.row_number().over(rank_window))
    )


def make_bins_monotonic(bins: DataFrame) -> DataFrame:
    """Merge adjacent numeric bins until each feature's event rate is monotonic.

    Fits increasing and decreasing isotonic regressions and keeps the better fit. Each feature has
    at most ten aggregated bins, and rates are compared as exact fractions to detect ties reliably.
    """
    numeric_bins = bins.filter(F.col("level").isNull() & (F.col("bin_no") != NULL_BIN))
    bin_counts = sorted(
        numeric_bins.select("feature", "bin_no", "events", "non_events").collect()
    )
    merged_rows = []
    for feature, rows in groupby(bin_counts, key=lambda row: row.feature):
        runs = [
            _MergedBin(row.bin_no, row.bin_no, row.events, row.non_events)
            for row in rows
        ]
        fits = {
            "rising": _pool_adjacent_violators(runs, 1),
            "falling": _pool_adjacent_violators(runs, -1),
        }
        direction = _select_best_fit(fits)
        merged_rows += [
            (feature, *run[:2], direction, *run[2:]) for run in fits[direction]
        ]
    schema = (
        "feature string, first_bin int, last_bin int, direction string, "
        "events bigint, non_events bigint"
    )
    merged_df = create_local_dataframe(bins.sparkSession, merged_rows, schema)
    return merged_df.withColumn("woe", _Totals.of(bins).weight())


class _Totals(NamedTuple):
    events: int
    non_events: int

    @classmethod
    def of(cls, bins: DataFrame) -> "_Totals":
        """Compute class totals from any one feature, since each feature's bins cover all rows."""
        totals = (
            bins.groupBy("feature").agg(F.sum("events"), F.sum("non_events")).first()
        )
        return cls(*totals[1:]) if totals else cls(0, 0)

    def shares(self) -> tuple[Column, Column]:
        """Return a bin's shares of all events and all non-events.

        If either count is 0, 0.5 is added to both to keep the WoE finite.
        """
        smoothing = F.when(
            F.least("events", "non_events") == 0, _ZERO_COUNT_SMOOTHING
        ).otherwise(0.0)
        return (
            F.try_divide(F.col("events") + smoothing, F.lit(self.events)),
            F.try_divide(F.col("non_events") + smoothing, F.lit(self.non_events)),
        )

    def weight(self) -> Column:
        event_share, non_event_share = self.shares()
        return F.ln(non_event_share / event_share)


class _MergedBin(NamedTuple):
    first_bin: int
    last_bin: int
    events: int
    non_events: int

    @property
    def rate(self) -> Fraction:
        return Fraction(self.events, self.events + self.non_events)


def _pool_adjacent_violators(runs: Sequence[_MergedBin], sign: int) -> list[_MergedBin]:
    pooled: list[_MergedBin] = []
    for run in runs:
        while pooled and sign * pooled[-1].rate >= sign * run.rate:
            left = pooled.pop()
            events = left.events + run.events
            non_events = left.non_events + run.non_events
            run = _MergedBin(left.first_bin, run.last_bin, events, non_events)
        pooled.append(run)
    return pooled


def _select_best_fit(fits: Mapping[str, Sequence[_MergedBin]]) -> str:
    """Return the direction with the lowest squared error, preferring the first on a tie.

    Squared error is a constant minus the sum of rows * rate^2, so it suffices to maximize that sum.
    """
    return max(
        fits,
        key=lambda direction: sum(run.events * run.rate for run in fits[direction]),
    )


def _numeric_bin(name: str, edges: Sequence[float]) -> Column:
    return bin_index(finite_or_null(F.col(name)), edges) + 1


def _feature_value_struct(
    feature: str, number: Column | None = None, level: Column | None = None
) -> Column:
    return F.struct(
        F.lit(feature).alias("feature"),
        F.lit(number).cast("double").alias("number"),
        F.lit(level).cast("string").alias("level"),
    )
