"""Select model input columns and encode them as feature vectors."""

import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null
from riskloom.models.level_passes import code_columns
from riskloom.operators.encoding import count_levels
from riskloom.operators.imputation import fill_numeric
from riskloom.operators.leakage import ID_COLUMNS
from riskloom.operators.quantiles import (
    exact_medians,
    medians_and_edges,
    compute_quantile_edges,
)
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.operators.scaling import Scaling, fit_standard_scalings
from riskloom.operators.segments import CLUSTER
from riskloom.schemas import LABEL_COL, get_columns_by_kind
from riskloom.session import run_concurrently

log = logging.getLogger(__name__)

VECTOR = "features"

# Columns excluded from model inputs. The proxy label is derived from RFM, and the customer
# aggregates carry the same information, so either would cause target leakage.
IDENTIFIERS = (*ID_COLUMNS, "account_id", "line_id")
LEAKING_COLUMNS = ("fraud_result", "country_code", CLUSTER, *RFM_COLUMNS)
LEAKING_PREFIXES = (
    "total_",
    "avg_",
    "std_",
    "amount_",
    "value_",
    "transaction_count",
    "transaction_frequency",
)

# Each one-hot indicator adds a model parameter, so the number of indicators must be capped.
MAX_INDICATORS_SETTING = "spark.riskloom.maxIndicators"
DEFAULT_MAX_INDICATORS = 100_000

# Number of bins Spark ML uses to discretize a numeric feature before training trees.
_TREE_BINS = 32


class Features(NamedTuple):
    """A model's input columns."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def features_except(df: DataFrame, excluded: Collection[str]) -> Features:
    """Return the numeric and string columns in schema order, except the label and ``excluded``."""
    numeric, categorical = (
        [
            name
            for name in get_columns_by_kind(df.schema, kind)
            if name not in (LABEL_COL, *excluded)
        ]
        for kind in ("number", "text")
    )
    return Features(numeric, categorical)


def safe_features(df: DataFrame, keep: Collection[str] = ()) -> Features:
    """Select features, excluding identifiers and label-leaking columns not listed in ``keep``."""
    aggregate_cols = [name for name in df.columns if name.startswith(LEAKING_PREFIXES)]
    return features_except(
        df, {*IDENTIFIERS, *LEAKING_COLUMNS, *aggregate_cols} - set(keep)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Median-imputed numeric features, followed by one-hot indicators with first levels dropped.

    A numeric feature with ``edges`` is replaced with its bin index. If the number of levels exceeds
    the indicator limit, high-cardinality columns are ``hashed`` into shared buckets.
    """

    fills: Mapping[str, float]
    scalings: Mapping[str, Scaling]
    indicators: Mapping[str, Sequence[str]]
    hashed: Mapping[str, int]
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Features, standardize: bool = False
    ) -> "FeatureSpace":
        """Fit medians, levels and optional standard scaling. Empty columns are imputed with 0."""

        def fit_numeric() -> tuple[dict[str, float], dict[str, Scaling]]:
            fills = {
                name: fill or 0.0
                for name, fill in exact_medians(rows, features.numeric).items()
            }
            cols_to_scale = features.numeric if standardize else ()
            return fills, fit_standard_scalings(
                fill_numeric(rows, fills), cols_to_scale
            )

        fit_indicators = partial(_fit_indicators, rows, features.categorical)
        numeric, indicators = run_concurrently(
            rows.sparkSession, [fit_numeric, fit_indicators]
        )
        return cls(*numeric, *indicators)

    @classmethod
    def fit_binned(cls, rows: DataFrame, features: Features) -> "FeatureSpace":
        """Fit a binned space. Equivalent to ``fit`` followed by ``binned``, with half the scans."""
        fit_numeric = partial(medians_and_edges, rows, features.numeric, _TREE_BINS)
        fit_indicators = partial(_fit_indicators, rows, features.categorical)
        stats, indicators = run_concurrently(
            rows.sparkSession, [fit_numeric, fit_indicators]
        )
        fills, edges = {}, {}
        for name in features.numeric:
            fills[name], edges[name] = stats.get(name, (0.0, [0.0]))
        return cls(fills, {}, *indicators, edges)

    @property
    def names(self) -> list[str]:
        """Feature names in vector order: a column name, or ``column=level`` for an indicator."""
        return [
            *self.fills,
            *[name for names in self.indicators.values() for name in names],
        ]

    def binned(self, rows: DataFrame) -> "FeatureSpace":
        """Return a copy with numeric features binned at their quantiles in ``rows``.

        Trees would bin them anyway. Binning up front gives all trials and the refit the same edges.
        """
        imputed_df = fill_numeric(rows, self.fills)
        return replace(
            self, edges=compute_quantile_edges(imputed_df, list(self.fills), _TREE_BINS)
        )

    @property
    def is_binned(self) -> bool:
        """Whether every numeric feature is binned."""
        return all(name in self.edges for name in self.fills)

    def value_of(self, name: str) -> Column:
        """Return a feature from ``names`` in original units: an imputed value or 0/1 indicator."""
        if name in self.fills:
            return F.coalesce(finite_or_null(F.col(name)), F.lit(self.fills[name]))
        return (F.expr(_level_sql(name.partition("=")[0], self.hashed)) == name).cast(
            "int"
        )

    def level_number(self, column: str) -> Column:
        """Return the 1-based index of a low-cardinality column's active indicator, or 0 if none."""
        names = F.array(*map(F.lit, self.indicators[column]))
        return F.array_position(names, F.expr(_level_sql(column, self.hashed)))

    @property
    def shape(self) -> tuple[int, list[int]]:
        """The number of numeric features and the number of indicators per categorical column."""
        return len(self.fills), [len(names) for names in self.indicators.values()]

    def encoder(self) -> PipelineModel:
        """Build a pipeline that appends the feature vector.

        Only built-in Spark ML stages are used, so a saved model needs no custom class. The first
        stage derives plain columns, and later stages depend only on those. Nulls, first levels and
        unseen levels set no indicator.
        """
        numeric_sql = {
            f"_number_{index}": self._number_sql(c)
            for index, c in enumerate(self.fills)
        }
        assembler = VectorAssembler(inputCols=list(numeric_sql), outputCol=VECTOR)
        if not self.indicators:
            return PipelineModel([sql_transformer(numeric_sql), assembler])
        levels_sql = ", ".join(
            _level_sql(column, self.hashed) for column in self.indicators
        )
        vocabulary = self.names[len(numeric_sql) :]
        return PipelineModel(
            [
                sql_transformer(numeric_sql | {"_levels": f"array({levels_sql})"}),
                CountVectorizerModel.from_vocabulary(
                    vocabulary, "_levels", "_indicators"
                ),
                assembler.setInputCols([*numeric_sql, "_indicators"]),
            ]
        )

    def coder(self) -> tuple[list[Column], Callable[[pa.Table], np.ndarray]]:
        """Return input columns and an executor-side function that encodes them as integer codes.

        Requires a binned space. The codes match those of ``encoder``, but are much cheaper than
        building a vector per row.
        """
        level_exprs = [
            F.expr(_level_sql(column, self.hashed)) for column in self.indicators
        ]
        exprs = [*map(self.value_of, self.fills), *level_exprs]
        edges = [self.edges[name] for name in self.fills]
        return (
            [expr.alias(f"_value_{index}") for index, expr in enumerate(exprs)],
            partial(code_columns, edges, list(self.indicators.values())),
        )

    def _number_sql(self, column: str) -> str:
        value_sql = f"double(`{column}`)"
        fill = self.fills[column]
        is_finite = f"abs({value_sql}) < double('Infinity')"
        if column in self.edges:
            edges = self.edges[column]
            return f"if({is_finite}, {_bin_sql(value_sql, edges)}, {bisect_left(edges, fill)})"
        imputed = f"if({is_finite}, {value_sql}, {fill!r}D)"
        center, scale = self.scalings.get(column, (None, None))
        return (
            imputed
            if center is None
            else f"({imputed} - ({center!r}D)) / {scale or 1.0!r}D"
        )


def vector_parts(num_numeric: int, level_counts: Sequence[int]) -> list[Column]:
    """Return ``bins`` and active ``indicators`` columns for rows encoded in a binned space."""
    bins = F.array(*[f"_number_{index}" for index in range(num_numeric)])
    indices = F.unwrap_udt("_indicators")["indices"] if level_counts else F.array()
    return [
        bins.cast("array<int>").alias("bins"),
        indices.cast("array<int>").alias("indicators"),
    ]


def sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that appends a column for each named SQL expression."""
    projections = "".join(f", {sql} AS {name}" for name, sql in expressions.items())
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def _fit_indicators(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Return the indicator names per column and the bucket counts of columns that need hashing."""
    if not columns:
        return {}, {}
    limit = int(
        rows.sparkSession.conf.get(MAX_INDICATORS_SETTING, str(DEFAULT_MAX_INDICATORS))
    )
    levels_df = count_levels(rows, columns).select("column_name", "level")
    levels, hashed = levels_df.limit(limit + 1).collect(), {}
    if len(levels) > limit:
        num_buckets = max(limit // len(columns), 2)
        cardinalities = levels_df.groupBy("column_name").count().collect()
        hashed = {
            column: num_buckets
            for column, count in cardinalities
            if count > num_buckets
        }
        log.warning(
            "Levels of %s are hashed, see %s.", sorted(hashed), MAX_INDICATORS_SETTING
        )
        levels = levels_df.filter(~F.col("column_name").isin(*hashed)).collect()
        levels += [
            (column, f"#{bucket}") for column in hashed for bucket in range(num_buckets)
        ]
    indicators: dict[str, list[str]] = {column: [] for column in columns}
    for column, level in levels:
        indicators[column].append(f"{column}={level}")
    return {
        column: sorted(names)[1:]
        for column, names in indicators.items()
        if len(names) > 1
    }, hashed


def _level_sql(column: str, hashed: Mapping[str, int]) -> str:
    level = f"`{column}`"
    if column in hashed:
        level = f"'#' || (crc32({level}) % {hashed[column]})"
    return f"ifnull('{column}=' || {level}, '')"


def _bin_sql(value_sql: str, edges: Sequence[float], first_bin: int = 0) -> str:
    """Build a SQL binary search that returns the number of edges below ``value_sql``."""
    if not edges:
        return str(first_bin)
    middle = len(edges) // 2
    lower_sql = _bin_sql(value_sql, edges[:middle], first_bin)
    upper_sql = _bin_sql(value_sql, edges[middle + 1 :], first_bin + middle + 1)
    return f"if({value_sql} <= {edges[middle]!r}D, {lower_sql}, {upper_sql})"
