"""DuckDB reference queries for the final results of the transaction streaming jobs."""

from riskloom.plans.ingestion_sql import LATEST_RECORDS
from riskloom.plans.inputs_sql import RFM, STATISTICS

STREAM_INGEST_CSV = f"WITH {LATEST_RECORDS} SELECT * FROM latest"

STREAM_CUSTOMER_RFM = f"""
WITH {RFM}, {STATISTICS}
SELECT rfm.*, avg_transaction_amount, std_transaction_amount
FROM rfm JOIN statistics USING (customer_id)
"""

STREAM_DAILY_COUNTS = """
SELECT transaction_start_time::DATE AS transaction_date,
    count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT transaction_id) FILTER (fraud_result = 1) AS frauds
FROM txns WHERE transaction_start_time IS NOT NULL GROUP BY ALL
"""
