"""DuckDB reference queries for the preprocessing jobs."""

from riskloom.plans.inputs_sql import CATEGORIES, CLEAN, union_for

_NUMERIC_COLUMNS = "amount value pricing_strategy"
_CATEGORICAL_COLUMNS = f"currency_code {CATEGORIES}"


def _filled(
    name: str,
    source_table: str,
    fit_table: str,
    numeric_cols: str,
    categorical_cols: str = "",
) -> str:
    medians = [
        f"coalesce({c}, (SELECT median({c}::DOUBLE) FROM {fit_table})) AS {c}"
        for c in numeric_cols.split()
    ]
    modes = [
        f"""coalesce({c}, (SELECT {c} FROM {fit_table} WHERE {c} IS NOT NULL
            GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"""
        for c in categorical_cols.split()
    ]
    return f"{name} AS (SELECT transaction_id, {', '.join(medians + modes)} FROM {source_table})"


def _standardize_sql(fit_table: str, numeric_cols: str) -> str:
    return ", ".join(
        f"""({c} - (SELECT if(min({c}) = max({c}), min({c}), avg({c})) FROM {fit_table}))
            / (SELECT if(min({c}) = max({c}), 1, stddev_pop({c})) FROM {fit_table}) AS {c}_z"""
        for c in numeric_cols.split()
    )


def _levels_cte(fit_table: str, categorical_cols: str) -> str:
    count_template = f"""SELECT {{i}} AS i, '{{c}}' AS column_name, {{c}} AS level, count(*) AS ones
        FROM {fit_table} WHERE {{c}} IS NOT NULL GROUP BY {{c}}"""
    return f"""levels AS (
        SELECT *, (row_number() OVER (ORDER BY i, level) - 1)::INT AS slot,
            row_number() OVER (PARTITION BY i ORDER BY level) - 1 AS code
        FROM ({union_for(categorical_cols, count_template)}))"""


def _level_lookup_sql(result_col: str, column: str) -> str:
    return f"(SELECT {result_col} FROM levels WHERE column_name = '{column}' AND level = {column})"


def _one_hot_sql(categorical_cols: str) -> str:
    index_lookups = ", ".join(
        _level_lookup_sql("slot", column) for column in categorical_cols.split()
    )
    return f"""(SELECT count(*) FROM levels)::INT AS width,
        list_filter([{index_lookups}], lambda x: x IS NOT NULL) AS active"""


def _rescale_sql(center: str, scale: str, suffix: str) -> str:
    template = f"""({{c}} - (SELECT {center} FROM clean))
        / (SELECT coalesce(nullif({scale}, 0), 1) FROM clean) AS {{c}}_{suffix}"""
    return ", ".join(template.format(c=column) for column in ("amount", "value"))


IMPUTE_MISSING_VALUES = f"""
WITH {CLEAN}, {_filled("filled", "clean", "clean", _NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS)}
SELECT * FROM filled
"""

STANDARDIZE_NUMERIC = f"""
WITH {CLEAN}, {_filled("filled", "clean", "clean", _NUMERIC_COLUMNS + " country_code")}
SELECT transaction_id, {_standardize_sql("filled", _NUMERIC_COLUMNS + " country_code")} FROM filled
"""

ROBUST_AND_MINMAX_SCALE = f"""
WITH {CLEAN}
SELECT transaction_id,
    {_rescale_sql("median({c})", "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)", "robust")},
    {_rescale_sql("min({c})", "max({c}) - min({c})", "minmax")}
FROM clean
"""

ONE_HOT_ENCODE = f"""
WITH {CLEAN}, {_filled("filled", "clean", "clean", "", _CATEGORICAL_COLUMNS)},
{_levels_cte("clean", _CATEGORICAL_COLUMNS)}
SELECT transaction_id, {_one_hot_sql(_CATEGORICAL_COLUMNS)} FROM filled
"""

LABEL_ENCODE_CATEGORIES = f"""
WITH {_levels_cte("txns", "account_id " + CATEGORIES)}
SELECT transaction_id,
    {_level_lookup_sql("code", "account_id")} AS account_code,
    {_level_lookup_sql("code", "provider_id")} AS provider_code,
    {_level_lookup_sql("code", "product_id")} AS product_code,
    {_level_lookup_sql("code", "product_category")} AS category_code,
    {_level_lookup_sql("code", "channel_id")} AS channel_code
FROM txns
"""

PREPROCESS_FIT_AND_APPLY = f"""
WITH {CLEAN},
earlier AS (SELECT * FROM clean WHERE transaction_start_time < '2025-02-01'),
later AS (SELECT * FROM clean WHERE transaction_start_time >= '2025-02-01'),
{_filled("fitted", "earlier", "earlier", _NUMERIC_COLUMNS)},
{_filled("applied", "later", "earlier", _NUMERIC_COLUMNS, CATEGORIES)},
{_levels_cte("earlier", CATEGORIES)}
SELECT transaction_id, {_standardize_sql("fitted", _NUMERIC_COLUMNS)}, {_one_hot_sql(CATEGORIES)} FROM applied
"""
