"""Audit caller-supplied request features against each customer's transaction history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.risk import risk_category
from riskloom.operators.history import with_prior_statistics
from riskloom.schemas import CUSTOMER_ID_COL, TIMESTAMP_COL

# Maps each request field derivable from transaction history to its recomputed column.
BOOKED_FIELDS = {
    "transaction_count": "booked_count",
    "total_transaction_amount": "booked_total",
    "avg_transaction_amount": "booked_avg",
    "std_transaction_amount": "booked_std",
}


def audit_requests(
    requests_df: DataFrame, transactions_df: DataFrame, probability: Column
) -> DataFrame:
    """Score each valid request on its stated features and on strictly earlier transactions.

    Requests are unioned with transactions as rows with a null amount, so the as-of lookup is a
    single running aggregate, split across tasks for high-volume customers. ``booked_probability``
    is null if there is no prior transaction amount.
    """
    stated_df = requests_df.select(
        "request_id",
        CUSTOMER_ID_COL,
        F.col("requested_at").alias(TIMESTAMP_COL),
        "transaction_hour",
        "transaction_month",
        probability.alias("stated_probability"),
    )
    events_df = stated_df.unionByName(
        transactions_df.select(CUSTOMER_ID_COL, TIMESTAMP_COL, "amount"), True
    )
    enriched_df = with_prior_statistics(events_df).filter(
        F.col("request_id").isNotNull()
    )
    null_key_df = stated_df.filter(
        F.col(CUSTOMER_ID_COL).isNull() | F.col(TIMESTAMP_COL).isNull()
    )

    prior_count = F.coalesce("prior_amounts", F.lit(0))
    booked_df = enriched_df.unionByName(
        null_key_df, allowMissingColumns=True
    ).withColumns(
        {
            "booked_count": prior_count,
            "booked_total": F.coalesce("prior_total", F.lit(0.0)),
            "booked_avg": F.col("prior_avg"),
            "booked_std": F.when(prior_count == 1, 0.0).otherwise(F.col("prior_std")),
        }
    )
    score_columns = ["stated_probability", "booked_probability"]
    stated_category, booked_category = (
        risk_category(F.col(name)) for name in score_columns
    )
    return (
        booked_df.withColumns(
            {field: F.col(booked_col) for field, booked_col in BOOKED_FIELDS.items()}
        )
        .withColumn("booked_probability", F.when(prior_count > 0, probability))
        .select("request_id", CUSTOMER_ID_COL, *BOOKED_FIELDS.values(), *score_columns)
        .withColumn("decision_changes", stated_category != booked_category)
    )
