"""DuckDB SQL reference queries for the ingestion jobs."""

from riskloom.plans.inputs_sql import CLEAN, RAW_COLUMNS

PARSED = r"""
split AS (
    SELECT line_id, delivered_at,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){16}') AS is_record,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        ) AS texts
    FROM csv_lines WHERE raw_line <> '' AND NOT starts_with(raw_line, 'TransactionId,')
),
checked AS (
    SELECT *, CASE
        WHEN NOT is_record THEN 'bad_record'
        WHEN texts[1] IS NULL THEN 'missing_id'
        WHEN len(list_filter([texts[12], texts[13]], lambda x: x NOT IN ('NaN', 'inf', '-inf')
                AND NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) > 0
            OR len(list_filter([texts[7], texts[15], texts[16]], lambda x: x IS NOT NULL
                AND NOT (regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS INT) IS NOT NULL))) > 0
            THEN 'bad_number'
        WHEN texts[14] IS NOT NULL AND NOT coalesce(texts[14][:4] <> '0000' AND texts[14] IN (
                strftime(TRY_CAST(texts[14][:19] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'),
                strftime(TRY_CAST(texts[14][:19] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ')), false)
            THEN 'bad_time'
        END AS reject_reason
    FROM split
),
parsed AS (
    SELECT line_id, delivered_at, reject_reason,
        f[1] AS transaction_id, f[2] AS batch_id, f[3] AS account_id, f[4] AS subscription_id,
        f[5] AS customer_id, f[6] AS currency_code, f[7]::INT AS country_code,
        f[8] AS provider_id, f[9] AS product_id, f[10] AS product_category, f[11] AS channel_id,
        CASE WHEN isfinite(TRY_CAST(f[12] AS DOUBLE)) THEN f[12]::DOUBLE END AS amount,
        CASE WHEN isfinite(TRY_CAST(f[13] AS DOUBLE)) THEN f[13]::DOUBLE END AS value,
        f[14][:19]::TIMESTAMP AS transaction_start_time,
        f[15]::INT AS pricing_strategy, f[16]::INT AS fraud_result
    FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN texts END AS f FROM checked)
)"""

LATEST_RECORDS = f"""{PARSED},
latest AS (
    SELECT * EXCLUDE (line_id, delivered_at, reject_reason), line_id
    FROM parsed WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY delivered_at DESC, line_id DESC) = 1
)"""

_FIELDS = ", ".join(RAW_COLUMNS.split())

INGEST_TRANSACTION_CSV = f"WITH {PARSED} SELECT * EXCLUDE (delivered_at) FROM parsed"

MERGE_CSV_INTO_TRANSACTIONS = f"""
WITH {CLEAN}, {LATEST_RECORDS},
changed AS (SELECT {_FIELDS} FROM latest EXCEPT SELECT * FROM clean)
SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM txns)
    THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM clean ANTI JOIN changed USING (transaction_id)
"""
