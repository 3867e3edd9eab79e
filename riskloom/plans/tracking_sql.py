"""DuckDB reference queries for the experiment tracking jobs."""

_METRICS_CTES = """
final AS (
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name
        ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
),
metrics AS (
    SELECT run_id,
        max(metric_value) FILTER (metric_name = 'accuracy') AS accuracy,
        max(metric_value) FILTER (metric_name = 'precision') AS "precision",
        max(metric_value) FILTER (metric_name = 'recall') AS recall,
        max(metric_value) FILTER (metric_name = 'f1_score') AS f1_score,
        max(metric_value) FILTER (metric_name = 'roc_auc') AS roc_auc
    FROM final GROUP BY run_id
)"""

LOAD_RUN_STORE = f"""
WITH {_METRICS_CTES}
SELECT run_id, experiment_id, run_name,
    CASE status WHEN 1 THEN 'running' WHEN 3 THEN 'finished' WHEN 4 THEN 'failed'
        WHEN 5 THEN 'killed' ELSE 'other' END AS status_name,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    coalesce(list_sort(list_distinct(
        list_transform(params, lambda p: p.name || '=' || p.setting))), []) AS settings,
    accuracy, "precision", recall, f1_score, roc_auc, coalesce(accuracy > 0.99, false) AS too_good
FROM train_runs LEFT JOIN metrics USING (run_id)
"""

BEST_RUN_PER_EXPERIMENT = f"""
WITH {_METRICS_CTES}
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS candidates, run_id, run_name,
    roc_auc
FROM train_runs JOIN metrics USING (run_id)
WHERE status = 3 AND lifecycle_stage = 'active' AND roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY roc_auc DESC,
    list_position(['logistic_regression', 'random_forest', 'boosted_trees'], run_name) NULLS LAST,
    start_time, run_id) = 1
"""
