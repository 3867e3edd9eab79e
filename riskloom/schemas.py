"""Input table schemas and column names shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_ID_COL = "transaction_id"
CUSTOMER_ID_COL = "customer_id"
TIMESTAMP_COL = "transaction_start_time"
LABEL_COL = "is_high_risk"
PROBABILITY_COL = "risk_probability"

MONEY_COLUMNS = ("amount", "value")
CATEGORY_COLUMNS = ("provider_id", "product_id", "product_category", "channel_id")
CALENDAR_COLUMNS = tuple(
    f"transaction_{part}"
    for part in ("hour", "day", "month", "year", "dayofweek", "weekend")
)
CUSTOMER_STATISTICS = (
    "total_transaction_amount",
    "avg_transaction_amount",
    "std_transaction_amount",
    "transaction_count",
    "amount_min",
    "amount_max",
    "value_sum",
    "value_mean",
    "value_std",
    "transaction_frequency",
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTION_SCHEMA = _struct(
    transaction_id=_STRING,
    batch_id=_STRING,
    account_id=_STRING,
    subscription_id=_STRING,
    customer_id=_STRING,
    currency_code=_STRING,
    country_code=_INT,
    provider_id=_STRING,
    product_id=_STRING,
    product_category=_STRING,
    channel_id=_STRING,
    amount=_DOUBLE,
    value=_DOUBLE,
    transaction_start_time=_TIMESTAMP,
    pricing_strategy=_INT,
    fraud_result=_INT,
)

_REQUEST_TYPES = {
    "total_transaction_amount": _DOUBLE,
    "avg_transaction_amount": _DOUBLE,
    "transaction_count": _INT,
    "std_transaction_amount": _DOUBLE,
    "transaction_hour": _INT,
    "transaction_month": _INT,
}
REQUEST_FIELDS = tuple(_REQUEST_TYPES)
INTEGER_REQUEST_FIELDS = tuple(
    name for name, data_type in _REQUEST_TYPES.items() if data_type == _INT
)
REQUEST_RANGES = {"transaction_hour": (0, 23), "transaction_month": (1, 12)}

TABLE_SCHEMAS = {
    "txns": TRANSACTION_SCHEMA,
    "csv_lines": _struct(
        line_id=_LONG, file_name=_STRING, delivered_at=_TIMESTAMP, raw_line=_STRING
    ),
    "risk_labels": _struct(
        customer_id=_STRING,
        is_high_risk=_INT,
        review_outcome=_STRING,
        limit_factor=_DOUBLE,
    ),
    "score_requests": _struct(
        request_id=_LONG, requested_at=_TIMESTAMP, customer_id=_STRING, **_REQUEST_TYPES
    ),
    "api_calls": _struct(
        call_id=_LONG, received_at=_TIMESTAMP, endpoint=_STRING, body=_STRING
    ),
    "score_log": _struct(
        score_id=_LONG,
        model_name=_STRING,
        customer_id=_STRING,
        scored_at=_TIMESTAMP,
        risk_probability=_DOUBLE,
    ),
    "train_runs": _struct(
        run_id=_STRING,
        experiment_id=_LONG,
        run_name=_STRING,
        status=_INT,
        lifecycle_stage=_STRING,
        start_time=_TIMESTAMP,
        end_time=_TIMESTAMP,
        params=ArrayType(_struct(name=_STRING, setting=_STRING)),
    ),
    "run_metrics": _struct(
        run_id=_STRING,
        metric_name=_STRING,
        metric_value=_DOUBLE,
        logged_at=_TIMESTAMP,
        step=_LONG,
    ),
    "model_weights": _struct(feature=_STRING, weight=_DOUBLE, center=_DOUBLE),
    "model_trees": _struct(
        tree_id=_LONG,
        node_no=_LONG,
        feature=_STRING,
        threshold=_DOUBLE,
        risk_share=_DOUBLE,
        train_rows=_LONG,
    ),
    "segment_centers": _struct(
        cluster_id=_LONG,
        recency=_DOUBLE,
        frequency=_DOUBLE,
        monetary=_DOUBLE,
        recency_scale=_DOUBLE,
        frequency_scale=_DOUBLE,
        monetary_scale=_DOUBLE,
    ),
}


def classify_data_type(data_type: DataType) -> str:
    """Classify a type as ``number``, ``text``, ``time`` or ``other``."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, StringType):
        return "text"
    return (
        "time"
        if data_type.typeName() in ("date", "timestamp", "timestamp_ntz")
        else "other"
    )


def get_columns_by_kind(schema: StructType, kind: str) -> list[str]:
    """Return the names of columns whose type is classified as ``kind``, in schema order."""
    return [
        field.name for field in schema if classify_data_type(field.dataType) == kind
    ]
