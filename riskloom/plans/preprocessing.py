"""Jobs that impute, scale and encode transaction columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import timestamp_literal
from riskloom.operators.encoding import (
    build_dummy_features,
    assign_level_codes,
    look_up_levels,
    with_dummy_positions,
)
from riskloom.operators.imputation import fill_numeric, impute
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.scaling import (
    fit_min_max_scalings,
    fit_robust_scalings,
    scaled_columns,
    fit_standard_scalings,
)
from riskloom.operators.sketches import approximate_medians
from riskloom.schemas import (
    CATEGORY_COLUMNS,
    MONEY_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_transactions

_NUMERIC_COLUMNS = (*MONEY_COLUMNS, "pricing_strategy")
_CATEGORICAL_COLUMNS = ("currency_code", *CATEGORY_COLUMNS)
_CODE_NAMES = {
    "account_id": "account_code",
    "provider_id": "provider_code",
    "product_id": "product_code",
    "product_category": "category_code",
    "channel_id": "channel_code",
}


def save_preprocessor(preprocessor: Preprocessor, out: OutputFolder) -> Preprocessor:
    """Save a fitted preprocessor and return a copy backed by the saved tables."""
    return Preprocessor(
        **out.write_all(settings=preprocessor.settings, levels=preprocessor.levels)
    )


def load_preprocessor(out: OutputFolder) -> Preprocessor:
    """Load a saved preprocessor from a previous job's output folder."""
    return Preprocessor(out["settings"].read(), out["levels"].read())


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the exact median and categorical columns with the mode."""
    imputed = impute(
        read_transactions(spark, data_dir), _NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS
    )
    return imputed.select(TRANSACTION_ID_COL, *_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute amount and value with single-pass approximate medians and flag imputed values."""
    transactions = read_transactions(spark, data_dir).select(
        TRANSACTION_ID_COL, *MONEY_COLUMNS
    )
    flagged = transactions.withColumns(
        {f"{c}_filled": F.col(c).isNull() for c in MONEY_COLUMNS}
    )
    return fill_numeric(flagged, approximate_medians(transactions, MONEY_COLUMNS))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute numeric features, then scale to mean 0 and population standard deviation 1."""
    transactions = read_transactions(spark, data_dir)
    columns = (*_NUMERIC_COLUMNS, "country_code")
    imputed = fill_numeric(transactions, exact_medians(transactions, columns))
    return imputed.select(
        TRANSACTION_ID_COL,
        *scaled_columns(fit_standard_scalings(imputed, columns), "z"),
    )


def robust_and_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust (median/IQR) and min-max scaling to the heavy-tailed amount and value."""
    transactions = read_transactions(spark, data_dir)
    return transactions.select(
        TRANSACTION_ID_COL,
        *scaled_columns(fit_robust_scalings(transactions, MONEY_COLUMNS), "robust"),
        *scaled_columns(fit_min_max_scalings(transactions, MONEY_COLUMNS), "minmax"),
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute categorical columns with the mode and one-hot encode all levels in sparse form.

    The levels and their indices are saved to the output folder for ``load_preprocessor``.
    """
    transactions = read_transactions(spark, data_dir)
    preprocessor = Preprocessor.fit(transactions, (), _CATEGORICAL_COLUMNS)
    saved = save_preprocessor(preprocessor, OutputFolder(spark, output_dir))
    return saved.transform(transactions).select(TRANSACTION_ID_COL, "width", "active")


def dummy_encode_drop_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dummy-encode the categorical columns and account ID, returning the dummy feature table.

    Writes that table as ``dummies``. Also writes the transactions as ``encoded``, with dummy
    feature indices replacing the categorical columns.
    """
    transactions = read_transactions(spark, data_dir)
    columns = ("account_id", *_CATEGORICAL_COLUMNS)
    out = OutputFolder(spark, output_dir)
    dummies = out["dummies"].write(build_dummy_features(transactions, columns))
    out["encoded"].write(with_dummy_positions(transactions, dummies, columns))
    return dummies


def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode categories as dense integers in code point order and save the mapping as ``codes``."""
    transactions = read_transactions(spark, data_dir)
    table = OutputFolder(spark, output_dir)["codes"]
    codes = table.write(assign_level_codes(transactions, list(_CODE_NAMES)))
    encoded = look_up_levels(transactions, codes, "code", _CODE_NAMES)
    return encoded.select(TRANSACTION_ID_COL, *_CODE_NAMES.values())


def preprocess_fit_and_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-02-01",
) -> DataFrame:
    """Fit a preprocessor on rows before ``cutoff`` and transform rows at or after it.

    The fitted imputation, scaling and encoding parameters are saved to the output folder for
    ``load_preprocessor``.
    """
    transactions = read_transactions(spark, data_dir)
    is_before_cutoff = F.col(TIMESTAMP_COL) < timestamp_literal(cutoff)
    preprocessor = Preprocessor.fit(
        transactions.filter(is_before_cutoff), _NUMERIC_COLUMNS, CATEGORY_COLUMNS
    )
    saved = save_preprocessor(preprocessor, OutputFolder(spark, output_dir))
    return saved.transform(transactions.filter(~is_before_cutoff)).select(
        TRANSACTION_ID_COL,
        *[f"{name}_z" for name in _NUMERIC_COLUMNS],
        "width",
        "active",
    )
