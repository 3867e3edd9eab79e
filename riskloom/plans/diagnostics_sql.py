"""DuckDB SQL equivalents of the leakage diagnostic jobs."""

from riskloom.plans.exploration_sql import COLUMN_KIND, PEARSON
from riskloom.plans.inputs_sql import (
    CLEAN,
    PROCESSED_WITH_LABELS,
    RAW_COLUMNS,
    TIME_COLUMNS,
    union_for,
)

_DERIVED_COLUMNS = f"""{TIME_COLUMNS}
    total_transaction_amount avg_transaction_amount std_transaction_amount transaction_count
    amount_min amount_max value_sum value_mean value_std transaction_frequency
"""
_COLUMNS = f"{RAW_COLUMNS} {_DERIVED_COLUMNS} is_high_risk review_outcome limit_factor"
_NUMERIC_COLUMNS = f"country_code amount value pricing_strategy fraud_result {_DERIVED_COLUMNS} limit_factor"

_ID_COLUMNS = "['transaction_id', 'batch_id', 'customer_id', 'subscription_id', 'transaction_start_time']"
_KEYWORDS = """['risk', 'fraud', 'flag', 'score', 'label', 'target', 'prediction', 'class',
    'default', 'churn', 'result', 'status', 'outcome', 'decision', 'verdict']"""

_COLUMN_STATS = union_for(
    _COLUMNS,
    f"""SELECT {{i}} AS position, '{{c}}' AS column_name, {COLUMN_KIND} AS kind,
        if(kind = 'number', count(DISTINCT round(TRY_CAST({{c}}::VARCHAR AS DOUBLE), 6)),
            count(DISTINCT {{c}})) AS distinct_count,
        distinct_count > 0.9 * count(*) AS high_cardinality,
        list_filter({_KEYWORDS}, lambda word: contains('{{c}}', word))[1] AS keyword
    FROM inspected""",
)
_CORRELATIONS = union_for(
    _NUMERIC_COLUMNS,
    f"""SELECT '{{c}}' AS column_name, {PEARSON} AS r
    FROM (SELECT {{c}} AS x, is_high_risk AS y FROM inspected)
    WHERE x IS NOT NULL AND y IS NOT NULL""",
)
_SEPARATION = union_for(
    _COLUMNS,
    """SELECT '{c}' AS column_name, coalesce(min(n), 0) AS min_distinct,
        coalesce(max(n), 0) AS max_distinct, min_distinct = 1 AND max_distinct = 1 AS one_each,
        one_each AND count(*) > 1 AND '{c}' <> 'is_high_risk' AS is_separator,
        is_separator AND count(DISTINCT sample) > 1 AS differs_across_classes
    FROM (SELECT count(DISTINCT {c}) AS n, min({c}) AS sample FROM inspected
        WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk)""",
)

_PROFILE = f"""{PROCESSED_WITH_LABELS},
profile AS (
    SELECT * FROM ({_COLUMN_STATS})
    LEFT JOIN ({_CORRELATIONS}) USING (column_name) JOIN ({_SEPARATION}) USING (column_name)
)"""

COLUMN_INSPECTION_REPORT = f"""
WITH {_PROFILE}
SELECT position, column_name, kind, distinct_count, high_cardinality, keyword, r AS target_corr,
    is_separator
FROM profile
"""

TARGET_CORRELATIONS = f"""
WITH {_PROFILE}
SELECT column_name,
    row_number() OVER (ORDER BY round(abs(r), 9) DESC, profile.position)::INT AS position, r,
    CASE WHEN abs(r) > 0.99 THEN 'alert' WHEN abs(r) > 0.8 THEN 'warning' ELSE 'none' END
        AS severity
FROM profile WHERE r IS NOT NULL ORDER BY 2 LIMIT 15
"""

PERFECT_SEPARATORS = f"""
WITH {_PROFILE}
SELECT column_name, min_distinct, max_distinct, is_separator, differs_across_classes
FROM profile WHERE position <= 16 OR column_name IN ('review_outcome', 'limit_factor')
"""

RECOMMENDED_EXCLUSIONS = f"""
WITH {_PROFILE},
reasons AS (
    SELECT column_name, coalesce(list_position({_ID_COLUMNS}, column_name), position) AS place,
        CASE WHEN list_contains({_ID_COLUMNS}, column_name) THEN 'id'
            WHEN keyword IS NOT NULL THEN 'keyword' WHEN is_separator THEN 'separator' END AS reason
    FROM profile WHERE column_name <> 'is_high_risk'
)
SELECT column_name, row_number() OVER (ORDER BY reason, place)::INT AS position, reason
FROM reasons WHERE reason IS NOT NULL
"""

# The leakage report, excluding findings from the diagnostic forest.
EXACT_LEAKAGE_FINDINGS = f"""
WITH {_PROFILE},
features AS (
    SELECT * FROM profile
    WHERE NOT list_contains({_ID_COLUMNS}, column_name) AND column_name <> 'is_high_risk'
)
SELECT 'duplicates' AS check_name, 'table' AS subject,
    coalesce(sum(copies - 1), 0)::DOUBLE AS measure, measure > 0 AS flagged
FROM (SELECT *, count(*) AS copies FROM inspected GROUP BY ALL)
UNION ALL
SELECT 'correlation', column_name, r, coalesce(abs(r) > 0.99, false)
FROM features WHERE kind = 'number'
UNION ALL
SELECT 'separator', column_name, NULL, one_each FROM features WHERE kind = 'number'
UNION ALL
SELECT 'name', column_name, NULL, coalesce(list_position({_KEYWORDS}, keyword) <= 10, false)
FROM features
"""


def _diagnosis_sql(table_name: str, columns: str, target_col: str) -> str:
    has_target = target_col in columns.split()
    label_expr = target_col if has_target else "NULL::INT"
    return union_for(
        columns,
        f"""SELECT '{table_name}' AS table_name, '{{c}}' AS column_name, {{i}} AS position,
            {has_target} AS target_found, {COLUMN_KIND} AS kind, count(DISTINCT {{c}}) AS distinct_count,
            distinct_count > 0.9 * count(*) AS high_cardinality,
            list_filter({_KEYWORDS}, lambda word: contains('{{c}}', word))[1] AS keyword,
            '{{c}}' = '{target_col}' AS is_target,
            (SELECT {PEARSON} FROM (
                SELECT TRY_CAST({{c}}::VARCHAR AS DOUBLE) AS x, {label_expr} AS y FROM finite_{table_name}
            ) WHERE x IS NOT NULL AND y IS NOT NULL) AS r,
            (SELECT count(*) > 1 AND bool_and(n = 1) FROM (
                SELECT count(DISTINCT {{c}}) AS n, {label_expr} AS y FROM finite_{table_name} GROUP BY y
            ) WHERE y IS NOT NULL) AS separates
        FROM finite_{table_name}""",
    )


_STORED_TABLES = {
    "risk_labels": (
        "customer_id is_high_risk review_outcome limit_factor",
        "is_high_risk",
    ),
    "txns": (RAW_COLUMNS, "fraud_result"),
    "score_log": (
        "score_id model_name customer_id scored_at risk_probability",
        "is_high_risk",
    ),
}

DIAGNOSE_STORED_TABLE = f"""
WITH {CLEAN},
finite_txns AS (FROM clean),
finite_risk_labels AS (
    SELECT * REPLACE (if(isfinite(limit_factor), limit_factor, NULL) AS limit_factor)
    FROM risk_labels
),
finite_score_log AS (
    SELECT * REPLACE (if(isfinite(risk_probability), risk_probability, NULL) AS risk_probability)
    FROM score_log
)
SELECT * EXCLUDE (is_target, r, separates),
    if(kind = 'number' AND NOT is_target, r, NULL) AS target_corr,
    separates AND NOT is_target AS is_separator,
    NOT is_target AND (keyword IS NOT NULL OR separates OR coalesce(abs(target_corr) > 0.99, false))
        AS suspect
FROM ({" UNION ALL ".join(_diagnosis_sql(table_name, *spec) for table_name, spec in _STORED_TABLES.items())})
"""
