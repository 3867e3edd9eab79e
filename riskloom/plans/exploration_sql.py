"""DuckDB SQL reference queries for the exploration jobs."""

from riskloom.plans.inputs_sql import CATEGORIES, CLEAN, RAW_COLUMNS, union_for

_MONEY_COLUMNS = "amount value"
_NUMERIC_COLUMNS = "country_code amount value pricing_strategy fraud_result"
_ID_COLUMNS = "transaction_id batch_id account_id subscription_id customer_id"
_TEXT_COLUMNS = f"{_ID_COLUMNS} currency_code {CATEGORIES}"
_TOTAL_ROW_COUNT = "(SELECT nullif(count(*), 0) FROM txns)"

# Aggregate expression for Pearson's r over rows where both ``x`` and ``y`` are non-null.
PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

# Aggregate expression that classifies column ``{c}`` as text, time or number.
COLUMN_KIND = """CASE typeof(any_value({c})) WHEN 'VARCHAR' THEN 'text'
    WHEN 'TIMESTAMP' THEN 'time' ELSE 'number' END"""


def _box_plot_ctes(columns: str) -> str:
    values_template = """SELECT transaction_id, customer_id, '{c}' AS column_name, {c}::DOUBLE AS x
        FROM clean WHERE {c} IS NOT NULL"""
    return f"""{CLEAN}, numbers AS ({union_for(columns, values_template)}),
    boxes AS (
        SELECT column_name, quantile_cont(x, 0.25) AS q25, median(x) AS median,
            quantile_cont(x, 0.75) AS q75,
            q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
        FROM numbers GROUP BY column_name)"""


def _ranked_levels_cte(columns: str) -> str:
    counts_template = """SELECT '{c}' AS column_name, {c}::VARCHAR AS level, count(*) AS row_count
        FROM txns WHERE {c} IS NOT NULL GROUP BY {c}"""
    return f"""ranked AS (
        SELECT column_name,
            row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level)::INT
                AS position,
            level, row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
        FROM ({union_for(columns, counts_template)}))"""


_COLUMN_STATS = union_for(
    RAW_COLUMNS,
    f"""SELECT {{i}} AS position, '{{c}}' AS column_name, {COLUMN_KIND} AS kind,
        count(*) AS row_count, count({{c}}) AS non_null,
        100 * (count(*) - count({{c}})) / nullif(count(*), 0) AS missing_pct,
        count(DISTINCT {{c}}) = 1 AS is_constant FROM clean""",
)

EDA_REPORT = f"""
WITH {_box_plot_ctes(_NUMERIC_COLUMNS)}, {_ranked_levels_cte(_TEXT_COLUMNS)},
tops AS (
    SELECT column_name, level AS top_value, row_count AS top_count FROM ranked WHERE position = 1
),
described AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, q25, median, q75,
        max(x) AS max, count(*) FILTER (x < low OR x > high) AS beyond
    FROM numbers JOIN boxes USING (column_name) GROUP BY ALL
)
SELECT * EXCLUDE (beyond), CASE WHEN kind = 'number' THEN coalesce(beyond, 0) END AS outliers,
    100 * outliers / {_TOTAL_ROW_COUNT} AS outlier_pct
FROM ({_COLUMN_STATS}) LEFT JOIN tops USING (column_name) LEFT JOIN described USING (column_name)
"""

TOP_CATEGORIES = f"""
WITH {_ranked_levels_cte(_TEXT_COLUMNS + " pricing_strategy")} SELECT * FROM ranked WHERE position <= 10
"""

_MISSING_COUNTS = union_for(
    RAW_COLUMNS,
    "SELECT {i} AS i, '{c}' AS column_name, count(*) - count({c}) AS missing_count FROM clean",
)

MISSING_VALUE_SUMMARY = f"""
WITH {CLEAN}
SELECT column_name, missing_count, 100 * missing_count / {_TOTAL_ROW_COUNT} AS missing_pct,
    row_number() OVER (ORDER BY missing_count DESC, i)::INT AS position
FROM ({_MISSING_COUNTS}) WHERE missing_count > 0
"""

AMOUNT_HISTOGRAMS = f"""
WITH {_box_plot_ctes(_MONEY_COLUMNS)},
bins AS (
    SELECT column_name, unnest(range(50))::INT AS bin_no,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers GROUP BY column_name
)
SELECT bins.column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge,
    count(*) FILTER (bin_no = least(floor(50 * (x - lo) / (hi - lo)), 49)) AS row_count
FROM bins JOIN numbers USING (column_name) GROUP BY ALL
"""

BOX_PLOT_STATS = f"""
WITH {_box_plot_ctes(_MONEY_COLUMNS)}
SELECT column_name, q25, median, q75,
    least(min(x) FILTER (x >= low), q25) AS low_whisker,
    greatest(max(x) FILTER (x <= high), q75) AS high_whisker,
    count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers,
    100 * (low_outliers + high_outliers) / {_TOTAL_ROW_COUNT} AS outlier_pct
FROM numbers JOIN boxes USING (column_name) GROUP BY column_name, q25, median, q75
"""

IQR_OUTLIER_ROWS = f"""
WITH {_box_plot_ctes(_MONEY_COLUMNS)}
SELECT transaction_id, customer_id, column_name, x AS observed,
    if(x < low, 'low', 'high') AS side, if(x < low, low, high) AS fence
FROM numbers JOIN boxes USING (column_name) WHERE x < low OR x > high
"""

_PAIRWISE_CORRELATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS pair_count, {PEARSON} AS r
    FROM (SELECT {column_a} AS x, {column_b} AS y FROM clean) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for column_a in _NUMERIC_COLUMNS.split()
    for column_b in _NUMERIC_COLUMNS.split()
)

CORRELATION_MATRIX = f"WITH {CLEAN} {_PAIRWISE_CORRELATIONS}"

DAILY_TRANSACTION_COUNTS = """
SELECT transaction_start_time::DATE AS transaction_date, count(*) AS row_count
FROM txns WHERE transaction_start_time IS NOT NULL GROUP BY ALL
"""

_FRAUD_LEVELS = union_for(
    "provider_id product_category channel_id pricing_strategy",
    "SELECT '{c}' AS column_name, {c}::VARCHAR AS level, fraud_result FROM txns",
)

FRAUD_RATE_BY_CATEGORY = f"""
SELECT column_name, level, count(*) AS row_count, count(*) / {_TOTAL_ROW_COUNT} AS share,
    count(*) FILTER (fraud_result = 1) AS frauds,
    avg(fraud_result) FILTER (fraud_result IN (0, 1)) AS fraud_rate
FROM ({_FRAUD_LEVELS} UNION ALL SELECT 'all', 'all', fraud_result FROM txns)
WHERE level IS NOT NULL GROUP BY column_name, level
"""

DUPLICATE_ROWS_CHECK = f"""
WITH {CLEAN},
all_columns AS (SELECT *, count(*) AS copies FROM clean GROUP BY ALL),
without_ids AS (
    SELECT * EXCLUDE (transaction_id, batch_id), count(*) AS copies FROM clean GROUP BY ALL
)
""" + union_for(
    "all_columns without_ids",
    """SELECT '{c}' AS scope, coalesce(sum(copies), 0)::BIGINT AS total_rows,
        total_rows - count(*) AS duplicate_rows,
        if(total_rows = 0, 0, 100 * duplicate_rows / total_rows) AS duplicate_pct,
        count(*) FILTER (copies > 1) AS duplicate_groups FROM {c}""",
)
