"""DuckDB reference queries for the splitting jobs."""

from riskloom.plans.exploration_sql import PEARSON
from riskloom.plans.inputs_sql import CATEGORIES, LABELLED, TIME_COLUMNS, union_for

_NUMERIC_COLUMNS = f"amount value pricing_strategy {TIME_COLUMNS}"

_HOLDOUT_SPLIT = """if(row_number() OVER (ORDER BY md5('42-' || customer_id)) <= ceil(count(*) OVER () / 5),
    'test', 'train')"""

_CUSTOMERS = f"""{LABELLED},
customers AS (
    SELECT customer_id, is_high_risk, count(*) AS row_count, {_HOLDOUT_SPLIT} AS split
    FROM labelled GROUP BY customer_id, is_high_risk
)"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({c}, (SELECT median({c}::DOUBLE) FROM labelled)) AS {c}"
    for c in _NUMERIC_COLUMNS.split()
)
_ONE_HOT_INDICATORS = ", ".join(
    f"'{c}=' || nullif({c}, (SELECT min({c}) FROM labelled))"
    for c in f"currency_code {CATEGORIES}".split()
)

_PREPARED_CTES = f"""{_CUSTOMERS},
prepared AS (
    SELECT transaction_id, customer_id, is_high_risk, split, {_IMPUTED_COLUMNS},
        list_filter([{_ONE_HOT_INDICATORS}], lambda x: x IS NOT NULL) AS indicators
    FROM labelled JOIN customers USING (customer_id, is_high_risk)
)"""

PREPARE_TRAINING_DATA = f"WITH {_PREPARED_CTES} SELECT * FROM prepared"

TRAIN_CORRELATION_CHECK = f"WITH {_PREPARED_CTES} " + union_for(
    _NUMERIC_COLUMNS,
    f"""SELECT '{{c}}' AS feature, {PEARSON} AS r, coalesce(abs(r) > 0.95, false) AS suspicious
    FROM (SELECT {{c}} AS x, is_high_risk AS y FROM prepared WHERE split = 'train')""",
)

CUSTOMER_HOLDOUT_SPLIT = f"""
SELECT customer_id, count(*) AS row_count, {_HOLDOUT_SPLIT} AS split
FROM txns WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SPLIT_SUMMARY_AND_CLASS_WEIGHTS = f"""
WITH {_CUSTOMERS},
classes AS (
    SELECT split, is_high_risk, count(*) AS customers, sum(row_count)::BIGINT AS row_count
    FROM customers GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER side AS share,
    sum(row_count) OVER side / (row_count * count(*) OVER side) AS balanced_weight,
    coalesce(sum(if(is_high_risk = 0, row_count, 0)) OVER side
        / sum(row_count) FILTER (is_high_risk = 1) OVER side, 1) AS scale_pos_weight
FROM classes WINDOW side AS (PARTITION BY split)
"""

CUSTOMER_CV_FOLDS = f"""
WITH {_CUSTOMERS}
SELECT customer_id, is_high_risk, row_count,
    (3 * (row_number() OVER (PARTITION BY is_high_risk ORDER BY md5('42-' || customer_id)) - 1)
        // count(*) OVER (PARTITION BY is_high_risk))::INT AS fold
FROM customers
"""
