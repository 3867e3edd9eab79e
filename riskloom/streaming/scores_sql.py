"""DuckDB reference queries for the final results of the score streaming jobs."""

from riskloom.plans.inputs_sql import IS_PROBABILITY
from riskloom.plans.serving_sql import IS_VALID, LINEAR_PROBABILITY, WITH_CATEGORY

STREAM_SCORE_REQUESTS = f"""
WITH scored AS (
    SELECT request_id, customer_id, {IS_VALID} AS accepted,
        if({IS_VALID}, {LINEAR_PROBABILITY}, NULL) AS risk_probability
    FROM score_requests
)
{WITH_CATEGORY}
"""

STREAM_SCORE_MONITOR = f"""
WITH logged AS (
    SELECT DISTINCT *, if({IS_PROBABILITY}, risk_probability, NULL) AS p
    FROM score_log
)
SELECT model_name, scored_at::DATE AS score_date, count(p) AS scores,
    count(*) - count(p) AS failed, avg(p) AS mean_probability,
    avg((p >= 0.5)::INT) AS high_risk_share
FROM logged GROUP BY model_name, score_date
"""
