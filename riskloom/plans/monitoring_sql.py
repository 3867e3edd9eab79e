"""DuckDB reference queries for the monitoring jobs."""

from riskloom.plans.evidence_sql import DECILE_EDGES
from riskloom.plans.inputs_sql import CATEGORIES, CLEAN, IS_PROBABILITY, union_for

_SERVED_SCORES = f"""
served AS (
    SELECT model_name, customer_id, risk_probability AS p,
        date_trunc('month', scored_at)::DATE AS month_start,
        len(list_filter(range(1, 10), lambda k: k / 10 <= risk_probability))::INT AS band
    FROM (SELECT DISTINCT * FROM score_log) WHERE {IS_PROBABILITY}
)"""

_LABELLED_SCORES = f"""{_SERVED_SCORES},
judged AS (
    SELECT served.*, is_high_risk AS y FROM served JOIN risk_labels USING (customer_id)
    WHERE is_high_risk IN (0, 1)
)"""


def _roc_auc_ctes(group_by: str) -> str:
    """Build CTEs that compute ROC-AUC with the rank-sum formula, using mean ranks for ties."""
    return f"""{_LABELLED_SCORES},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p)
            + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mean_rank
        FROM judged
    ),
    aucs AS (
        SELECT {group_by}, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
            avg(((p > 0.5) = (y = 1))::INT) AS accuracy,
            (sum(mean_rank * y) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM ranked GROUP BY {group_by})"""


CLASSIFICATION_METRICS = f"""
WITH {_LABELLED_SCORES}
SELECT model_name,
    count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND y = 0) AS tn, count(*) FILTER (p <= 0.5 AND y = 1) AS fn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM judged GROUP BY model_name
"""

ROC_AUC_BY_MODEL = f"""
WITH {_roc_auc_ctes("model_name")}
SELECT model_name, positives, negatives, coalesce(auc, 0) AS roc_auc,
    row_number() OVER (ORDER BY coalesce(auc, 0) DESC, model_name) = 1 AS is_best
FROM aucs
"""

ROC_CURVE_POINTS = f"""
WITH {_LABELLED_SCORES}
SELECT DISTINCT model_name, p AS threshold,
    (sum(y) OVER above)::BIGINT AS tp, (sum(1 - y) OVER above)::BIGINT AS fp,
    coalesce(tp / nullif(sum(y) OVER model, 0), 0) AS tpr,
    coalesce(fp / nullif(sum(1 - y) OVER model, 0), 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM judged
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY p DESC)
"""

BEST_CUTOFF_BY_MODEL = f"""
SELECT *, tpr - fpr AS ks FROM ({ROC_CURVE_POINTS})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(ks, 12) DESC, threshold DESC) = 1
"""

PROBABILITY_CALIBRATION = f"""
WITH {_LABELLED_SCORES}
SELECT model_name, band, count(*) AS scores, sum(y)::BIGINT AS positives,
    avg(p) AS mean_probability, avg(y) AS observed_rate, avg(pow(p - y, 2)) AS brier
FROM judged GROUP BY model_name, band
"""

MONTHLY_MODEL_PERFORMANCE = f"""
WITH {_roc_auc_ctes("model_name, month_start")}
SELECT model_name, month_start, positives + negatives AS scores, positives, accuracy,
    coalesce(auc, 0) AS roc_auc,
    auc - arg_min(auc, month_start) FILTER (auc IS NOT NULL) OVER (PARTITION BY model_name)
        AS auc_change
FROM aucs
"""

SCORE_DRIFT_PSI = f"""
WITH {_SERVED_SCORES},
grid AS (
    SELECT model_name, month_start, count(*) AS scores, unnest(range(10)) AS band
    FROM served GROUP BY model_name, month_start
),
shares AS (
    SELECT model_name, month_start, scores, band, (count(p) + 0.5) / (scores + 5) AS share
    FROM grid LEFT JOIN served USING (model_name, month_start, band)
    GROUP BY model_name, month_start, scores, band
),
compared AS (
    SELECT *, first(share) OVER (PARTITION BY model_name, band ORDER BY month_start) AS baseline
    FROM shares
)
SELECT model_name, month_start, scores, sum((share - baseline) * ln(share / baseline)) AS psi
FROM compared GROUP BY ALL
"""

_NUMERIC_VALUES = union_for(
    "amount value", "SELECT '{c}' AS feature, period, {c} AS x FROM dated"
)
_CATEGORICAL_VALUES = union_for(
    f"{CATEGORIES} pricing_strategy", "SELECT '{c}', period, {c}::VARCHAR FROM dated"
)

FEATURE_DRIFT_PSI = f"""
WITH {CLEAN},
dated AS (
    SELECT *, date_trunc('month', transaction_start_time)::DATE AS period
    FROM clean WHERE transaction_start_time IS NOT NULL
),
months AS (
    SELECT DISTINCT period AS month_start FROM dated
    WHERE period >= '2025-01-01' AND EXISTS (FROM dated WHERE period < '2025-01-01')
),
numbers AS ({_NUMERIC_VALUES}),
cuts AS (
    SELECT feature, {DECILE_EDGES} AS edges FROM numbers WHERE period < '2025-01-01'
    GROUP BY feature
),
placed AS (
    SELECT feature, period,
        if(x IS NULL, NULL, len(list_filter(edges, lambda e: e < x))::VARCHAR) AS bin
    FROM numbers JOIN cuts USING (feature)
    UNION ALL {_CATEGORICAL_VALUES}
),
counted AS (
    SELECT feature, month_start, count(*) FILTER (period = month_start) AS now,
        count(*) FILTER (period <> month_start) AS before
    FROM placed JOIN months ON period = month_start OR period < '2025-01-01'
    GROUP BY feature, month_start, bin
),
shares AS (
    SELECT feature, month_start, (now + 0.5) / (sum(now) OVER w + 0.5 * count(*) OVER w) AS p,
        (before + 0.5) / (sum(before) OVER w + 0.5 * count(*) OVER w) AS q
    FROM counted WINDOW w AS (PARTITION BY feature, month_start)
)
SELECT feature, month_start, count(*) AS bins, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""
