"""Imputation, scaling and one-hot encoding, fitted once and applied to new data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.encoding import (
    count_levels,
    assign_level_positions,
    look_up_levels,
    get_most_frequent_levels,
    with_active_positions,
)
from riskloom.operators.imputation import fill_categorical, fill_numeric
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.scaling import Scaling, scaled_columns, fit_standard_scalings
from riskloom.session import run_concurrently, create_local_dataframe

_PARAMS_SCHEMA = (
    "position int, column_name string, is_numeric boolean, "
    "median double, center double, scale double, mode string"
)


@dataclass(frozen=True)
class Preprocessor:
    """Median-impute and standardize numeric columns; mode-impute and one-hot encode categoricals.

    The fitted state can be persisted by writing two DataFrames: ``settings`` has one row per
    column and ``levels`` has one row per categorical level.
    """

    settings: DataFrame
    levels: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Preprocessor":
        """Fit all statistics on ``df``. Scaling is fitted after imputation."""

        def fit_numeric() -> list[tuple]:
            medians = exact_medians(df, numeric_cols)
            scalings = fit_standard_scalings(fill_numeric(df, medians), numeric_cols)
            return [
                (name, True, medians[name], *scalings[name], None)
                for name in numeric_cols
            ]

        def fit_categorical() -> tuple[DataFrame, dict[str, str]]:
            indexed_levels_df = assign_level_positions(
                count_levels(df, categorical_cols), categorical_cols
            )
            return indexed_levels_df, get_most_frequent_levels(indexed_levels_df)

        spark = df.sparkSession
        numeric_params, (levels_df, modes) = run_concurrently(
            spark, [fit_numeric, fit_categorical]
        )
        categorical_params = [
            (name, False, None, None, None, modes.get(name))
            for name in categorical_cols
        ]
        rows = [
            (position, *row)
            for position, row in enumerate(numeric_params + categorical_params)
        ]
        return cls(create_local_dataframe(spark, rows, _PARAMS_SCHEMA), levels_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and append ``<numeric_col>_z`` and the one-hot ``width`` and ``active``."""
        scaled_df, _, categorical_cols = self._fill_and_scale(df)
        return with_active_positions(scaled_df, self.levels, categorical_cols)

    def to_vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Append the ``transform`` encoding as a Spark ML vector: numeric features, then one-hot."""
        scaled_df, numeric_cols, categorical_cols = self._fill_and_scale(df)
        level_ranges = (
            self.levels.groupBy("column_name")
            .agg(F.min("position"), F.count("*"))
            .collect()
        )
        level_ranges.sort(key=lambda row: categorical_cols.index(row.column_name))
        index_cols = {column: f"_{column}_index" for column, _, _ in level_ranges}
        vector_cols = [f"_{column}_vector" for column in index_cols]

        encoded_df = look_up_levels(scaled_df, self.levels, "position", index_cols)
        for column, offset, num_levels in level_ranges:
            # Map unseen levels to an extra last index, which the encoder drops.
            index = F.coalesce(
                F.col(index_cols[column]) - offset, F.lit(num_levels)
            ).cast("double")
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_levels + 1}}
            encoded_df = encoded_df.withColumn(index_cols[column], index)
            encoded_df = encoded_df.withMetadata(index_cols[column], metadata)
        if index_cols:
            encoder = OneHotEncoder(
                inputCols=list(index_cols.values()), outputCols=vector_cols
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [f"{name}_z" for name in numeric_cols] + vector_cols
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
        )
        return assembler.transform(encoded_df).drop(*index_cols.values(), *vector_cols)

    def _fill_and_scale(self, df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
        params = sorted(self.settings.collect(), key=lambda row: row.position)
        numeric_params = {row.column_name: row for row in params if row.is_numeric}
        modes = {row.column_name: row.mode for row in params if not row.is_numeric}
        imputed_df = fill_numeric(
            df, {name: row.median for name, row in numeric_params.items()}
        )
        scalings = {
            name: Scaling(row.center, row.scale) for name, row in numeric_params.items()
        }
        scaled_df = fill_categorical(imputed_df, modes).select(
            "*", *scaled_columns(scalings, "z")
        )
        return scaled_df, list(numeric_params), list(modes)
