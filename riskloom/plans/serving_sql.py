"""DuckDB reference queries for the serving jobs."""

from riskloom.plans.inputs_sql import CLEAN, IS_PROBABILITY

_FIELDS = """
    total_transaction_amount avg_transaction_amount transaction_count std_transaction_amount
    transaction_hour transaction_month
""".split()

# The value of the request field named in the ``feature`` column.
_FEATURE_VALUE = "CASE feature {} END".format(
    " ".join(f"WHEN '{c}' THEN {c}" for c in _FIELDS)
)

IS_VALID = """coalesce({}
    AND transaction_hour BETWEEN 0 AND 23 AND transaction_month BETWEEN 1 AND 12, false)""".format(
    " AND ".join(f"isfinite({c}::DOUBLE)" for c in _FIELDS)
)

LINEAR_PROBABILITY = f"""(
    SELECT 1 / (1 + exp(-greatest(-700,
        coalesce(sum(weight * (if(feature = 'intercept', 1, {_FEATURE_VALUE}) - center)), 0))))
    FROM model_weights
)"""


def risk_category_sql(probability: str) -> str:
    """Build a SQL expression that maps a probability to its risk category."""
    return f"CASE {probability} >= 0.5 WHEN true THEN 'High Risk' WHEN false THEN 'Low Risk' END"


WITH_CATEGORY = (
    f"SELECT *, {risk_category_sql('risk_probability')} AS risk_category FROM scored"
)

_VALID_REQUESTS = (
    f"requests AS (SELECT DISTINCT * FROM score_requests WHERE {IS_VALID})"
)

_FOREST = f"""RECURSIVE {_VALID_REQUESTS},
splits AS (
    SELECT * FROM model_trees t
    WHERE threshold IS NOT NULL AND feature IN {tuple(_FIELDS)} AND 2 = (
        SELECT count(*) FROM model_trees c
        WHERE c.tree_id = t.tree_id AND c.node_no // 2 = t.node_no)
),
walk(request_id, tree_id, node_no) AS (
    SELECT request_id, unnest((SELECT list(tree_id) FROM model_trees WHERE node_no = 1)), 1::BIGINT
    FROM requests
    UNION ALL
    SELECT request_id, tree_id, 2 * node_no + if({_FEATURE_VALUE} <= threshold, 0, 1)
    FROM walk JOIN splits USING (tree_id, node_no) JOIN requests USING (request_id)
),
votes AS (
    SELECT request_id, avg(risk_share) AS vote
    FROM (SELECT request_id, tree_id, max(node_no) AS node_no FROM walk GROUP BY ALL)
    JOIN model_trees USING (tree_id, node_no) GROUP BY request_id
)"""

_VALID_RANGES = {"transaction_hour": "0 AND 23", "transaction_month": "1 AND 12"}
_VALIDATION_ERRORS = ", ".join(
    f"""'{c}:' || CASE WHEN {c} IS NULL THEN 'missing' WHEN NOT isfinite({c}::DOUBLE)
        THEN 'not_finite' WHEN {c} NOT BETWEEN {_VALID_RANGES.get(c, f"{c} AND {c}")}
        THEN 'out_of_range' END""" for c in _FIELDS
)

VALIDATE_REQUESTS = f"""
SELECT request_id, count(*) AS copies, any_value({IS_VALID}) AS is_valid,
    any_value(list_filter([{_VALIDATION_ERRORS}], lambda fault: fault IS NOT NULL)) AS errors
FROM score_requests GROUP BY request_id
"""

SCORE_REQUEST_BATCH = f"""
WITH scored AS (
    SELECT request_id, customer_id, {LINEAR_PROBABILITY} AS risk_probability
    FROM score_requests WHERE {IS_VALID}
)
{WITH_CATEGORY}
"""

SCORE_WITH_SAVED_FOREST = f"""
WITH {_FOREST},
scored AS (
    SELECT request_id, customer_id, vote AS risk_probability
    FROM requests LEFT JOIN votes USING (request_id)
)
{WITH_CATEGORY}
"""

SCORE_ALL_CUSTOMERS = f"""
WITH {CLEAN},
requests AS (
    SELECT customer_id, coalesce(sum(amount), 0) AS total_transaction_amount,
        avg(amount) AS avg_transaction_amount, count(amount) AS transaction_count,
        if(count(amount) = 1, 0, stddev_samp(amount)) AS std_transaction_amount,
        hour(max(transaction_start_time))::INT AS transaction_hour,
        month(max(transaction_start_time))::INT AS transaction_month
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
),
scored AS (SELECT *, if({IS_VALID}, {LINEAR_PROBABILITY}, NULL) AS risk_probability FROM requests)
{WITH_CATEGORY}
"""

COMPARE_SAVED_MODELS = f"""
WITH {_FOREST},
paired AS (
    SELECT {LINEAR_PROBABILITY} AS linear, vote FROM requests JOIN votes USING (request_id)
)
SELECT {risk_category_sql("linear")} AS linear_category, {risk_category_sql("vote")} AS forest_category,
    count(*) AS requests, count(*) / (SELECT count(*) FROM requests) AS share,
    avg(linear) AS mean_linear, avg(vote) AS mean_forest, avg(abs(linear - vote)) AS mean_gap
FROM paired GROUP BY 1, 2
"""

EXPLAIN_LINEAR_SCORES = f"""
WITH {_VALID_REQUESTS},
terms AS (
    SELECT request_id, feature, weight * ({_FEATURE_VALUE} - center) AS contribution
    FROM (SELECT *, unnest({_FIELDS}) AS feature FROM requests) JOIN model_weights USING (feature)
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY contribution DESC, feature)::INT
    AS reason_rank
FROM terms
"""

CREDIT_SCORES = f"""
WITH scored AS (
    SELECT DISTINCT score_id, customer_id, risk_probability,
        CASE risk_probability WHEN 0 THEN 850 WHEN 1 THEN 300 ELSE greatest(300, least(850,
            720 + 50 * log2((1 - risk_probability) / risk_probability * 0.23 / 0.77)))
        END::INT AS credit_score
    FROM score_log WHERE {IS_PROBABILITY}
)
{WITH_CATEGORY}
"""

AUDIT_REQUESTS_AGAINST_HISTORY = f"""
WITH {CLEAN}, {_VALID_REQUESTS},
history AS (
    SELECT request_id, count(amount) AS booked_count, coalesce(sum(amount), 0) AS booked_total,
        avg(amount) AS booked_avg, if(count(amount) = 1, 0, stddev_samp(amount)) AS booked_std
    FROM requests r
    LEFT JOIN clean t ON t.customer_id = r.customer_id AND transaction_start_time < requested_at
    GROUP BY request_id
),
booked AS (
    SELECT * REPLACE (booked_count AS transaction_count, booked_total AS total_transaction_amount,
        booked_avg AS avg_transaction_amount, booked_std AS std_transaction_amount)
    FROM (SELECT *, {LINEAR_PROBABILITY} AS stated_probability FROM requests)
    JOIN history USING (request_id)
)
SELECT *, (stated_probability >= 0.5) <> (booked_probability >= 0.5) AS decision_changes
FROM (
    SELECT request_id, customer_id, booked_count, booked_total, booked_avg, booked_std,
        stated_probability, if(booked_count > 0, {LINEAR_PROBABILITY}, NULL) AS booked_probability
    FROM booked
)
"""
