"""DuckDB SQL reference queries for the feature jobs."""

from riskloom.plans.inputs_sql import (
    CLEAN,
    PROCESSED,
    RFM,
    STATISTICS,
    whole_days_between,
)

DATED = f"""{CLEAN},
dated AS (
    SELECT transaction_id, customer_id, transaction_start_time AS ts, amount
    FROM clean WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
)"""

PROCESS_TRANSACTIONS = f"WITH {PROCESSED} SELECT * FROM processed"

CUSTOMER_AGGREGATES = f"WITH {CLEAN}, {STATISTICS} SELECT * FROM statistics"

CUSTOMER_RFM = f"""
WITH {RFM}
SELECT customer_id, last_time, recency,
    {whole_days_between("last_time", "TIMESTAMP '2025-03-01'")} AS recency_at_snapshot, frequency, monetary
FROM rfm
"""

CUSTOMER_RFM_MONTHLY_SNAPSHOTS = f"""
WITH {DATED},
snapshots AS (SELECT DISTINCT date_trunc('month', ts) + INTERVAL 1 MONTH AS midnight FROM dated)
SELECT midnight::DATE AS snapshot_date, customer_id, {whole_days_between("max(ts)", "midnight")} AS recency,
    count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM snapshots JOIN dated ON ts < midnight
GROUP BY midnight, customer_id
"""

POINT_IN_TIME_FEATURES = f"""
WITH {DATED}
SELECT transaction_id, customer_id,
    count(*) OVER earlier AS prior_frequency,
    coalesce(sum(amount) OVER earlier, 0) AS prior_total,
    avg(amount) OVER earlier AS prior_avg,
    stddev_samp(amount) OVER earlier AS prior_std,
    {whole_days_between("max(ts) OVER earlier", "ts")} AS prior_recency
FROM dated
WINDOW earlier AS (PARTITION BY customer_id ORDER BY ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

REFRESH_CUSTOMER_AGGREGATES = f"""
WITH {CLEAN}, {STATISTICS},
ages AS (
    SELECT customer_id, coalesce(transaction_start_time >= '2025-03-01', false) AS is_new FROM txns
),
outcomes AS (
    SELECT customer_id, CASE WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM ages GROUP BY customer_id
)
SELECT * FROM statistics JOIN outcomes USING (customer_id)
"""
