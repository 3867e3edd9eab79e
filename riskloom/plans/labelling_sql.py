"""DuckDB SQL reference queries for the jobs that use saved segments."""

from riskloom.plans.features_sql import DATED
from riskloom.plans.inputs_sql import RFM, whole_days_between

_NEAREST_CLUSTER = """(
    SELECT s.cluster_id FROM segment_centers s
    ORDER BY
        pow((coalesce(rfm.recency, 0) - s.recency) / coalesce(nullif(recency_scale, 0), 1), 2)
        + pow((rfm.frequency - s.frequency) / coalesce(nullif(frequency_scale, 0), 1), 2)
        + pow((rfm.monetary - s.monetary) / coalesce(nullif(monetary_scale, 0), 1), 2),
        s.cluster_id
    LIMIT 1
)"""

_PROFILE = f"""{RFM},
assigned AS (SELECT *, {_NEAREST_CLUSTER} AS cluster_id FROM rfm),
means AS (
    SELECT cluster_id, count(*) AS customers, avg(recency) AS mean_recency,
        avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM assigned WHERE cluster_id IS NOT NULL GROUP BY cluster_id
),
risks AS (
    SELECT *, mean_recency / nullif(max(mean_recency) OVER (), 0)
        + (1 - mean_frequency / nullif(max(mean_frequency) OVER (), 0))
        + (1 - mean_monetary / nullif(max(mean_monetary) OVER (), 0)) AS risk_score
    FROM means
),
profile AS (
    SELECT *, (risk_score IS NOT NULL
        AND row_number() OVER (ORDER BY risk_score DESC NULLS LAST, cluster_id) = 1
    )::INT AS is_high_risk
    FROM risks
)"""

SEGMENT_RISK_PROFILE = f"WITH {_PROFILE} SELECT * FROM profile"

LABEL_WITH_SAVED_SEGMENTS = f"""
WITH {_PROFILE},
labels AS (
    SELECT customer_id, cluster_id, coalesce(is_high_risk, 0) AS is_high_risk
    FROM assigned LEFT JOIN profile USING (cluster_id)
)
SELECT transaction_id, customer_id, cluster_id, is_high_risk
FROM txns LEFT JOIN labels USING (customer_id)
"""

PROXY_LABEL_AGREEMENT = f"""
WITH {_PROFILE},
reviews AS (SELECT customer_id, is_high_risk AS review FROM risk_labels WHERE review IN (0, 1))
SELECT cluster_id, is_high_risk, count(*) AS customers, count(review) AS reviewed,
    avg(review) AS observed_rate, avg((review = is_high_risk)::INT) AS agreement
FROM assigned JOIN profile USING (cluster_id) LEFT JOIN reviews USING (customer_id)
GROUP BY cluster_id, is_high_risk
"""

SEGMENT_MIGRATION = f"""
WITH {DATED},
snapshots(midnight) AS (VALUES (TIMESTAMP '2025-01-01'), (TIMESTAMP '2025-04-01')),
rfm AS (
    SELECT midnight, customer_id, {whole_days_between("max(ts)", "midnight")} AS recency,
        count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
    FROM snapshots JOIN dated ON ts < midnight GROUP BY midnight, customer_id
),
assigned AS (SELECT midnight, customer_id, {_NEAREST_CLUSTER} AS cluster_id FROM rfm)
SELECT a.cluster_id AS from_cluster, b.cluster_id AS to_cluster, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster_id) AS share
FROM assigned a JOIN assigned b ON a.customer_id = b.customer_id AND a.midnight < b.midnight
WHERE a.cluster_id IS NOT NULL
GROUP BY a.cluster_id, b.cluster_id
"""
