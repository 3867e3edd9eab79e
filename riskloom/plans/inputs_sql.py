"""DuckDB common table expressions for the inputs shared by several jobs."""

CLEAN = """
clean AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(amount) THEN amount END AS amount,
        CASE WHEN isfinite(value) THEN value END AS value)
    FROM txns
)"""

TIMED = f"""{CLEAN},
timed AS (
    SELECT *,
        hour(transaction_start_time)::INT AS transaction_hour,
        day(transaction_start_time)::INT AS transaction_day,
        month(transaction_start_time)::INT AS transaction_month,
        year(transaction_start_time)::INT AS transaction_year,
        (isodow(transaction_start_time) - 1)::INT AS transaction_dayofweek,
        coalesce(isodow(transaction_start_time) >= 6, false)::INT AS transaction_weekend
    FROM clean
)"""

STATISTICS = """
statistics AS (
    SELECT customer_id,
        coalesce(sum(amount), 0) AS total_transaction_amount,
        avg(amount) AS avg_transaction_amount,
        stddev_samp(amount) AS std_transaction_amount,
        count(amount) AS transaction_count,
        min(amount) AS amount_min,
        max(amount) AS amount_max,
        coalesce(sum(value), 0) AS value_sum,
        avg(value) AS value_mean,
        stddev_samp(value) AS value_std,
        count(*) AS transaction_frequency
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

PROCESSED = f"""{TIMED}, {STATISTICS},
processed AS (SELECT * FROM timed LEFT JOIN statistics USING (customer_id))"""

PROCESSED_WITH_LABELS = f"""{PROCESSED},
inspected AS (
    SELECT * REPLACE (CASE WHEN isfinite(limit_factor) THEN limit_factor END AS limit_factor)
    FROM processed LEFT JOIN risk_labels USING (customer_id)
)"""

LABELLED = f"""{TIMED},
labelled AS (
    SELECT timed.*, is_high_risk FROM timed JOIN risk_labels USING (customer_id)
    WHERE is_high_risk IN (0, 1)
)"""


def whole_days_between(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def union_for(columns: str, select_template: str) -> str:
    """Build a UNION ALL with one SELECT per whitespace-separated column.

    In the template, ``{c}`` is the column name and ``{i}`` is its 1-based position.
    """
    indexed_columns = enumerate(columns.split(), start=1)
    return "\nUNION ALL\n".join(
        select_template.format(c=column, i=index) for index, column in indexed_columns
    )


RFM = f"""{CLEAN},
rfm AS (
    SELECT customer_id,
        max(transaction_start_time) AS last_time,
        {whole_days_between("last_time", "(SELECT max(transaction_start_time) FROM txns)")} AS recency,
        count(*) AS frequency,
        coalesce(sum(amount), 0) AS monetary
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

RAW_COLUMNS = """
    transaction_id batch_id account_id subscription_id customer_id currency_code country_code
    provider_id product_id product_category channel_id amount value transaction_start_time
    pricing_strategy fraud_result
"""
TIME_COLUMNS = """
    transaction_hour transaction_day transaction_month transaction_year transaction_dayofweek
    transaction_weekend
"""
CATEGORIES = "provider_id product_id product_category channel_id"

# Parquet statistics exclude NaN, so DuckDB may skip a range check that only NaN would fail.
IS_PROBABILITY = "(risk_probability BETWEEN 0 AND 1 AND NOT isnan(risk_probability))"
