"""Parse and validate the JSON bodies of scoring calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from riskloom.functions.risk import request_errors
from riskloom.schemas import CUSTOMER_ID_COL, REQUEST_FIELDS

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict_batch"

# Parse fields as variants to preserve the difference between 14 and "14".
_REQUEST_SCHEMA = StructType(
    [StructField(name, VariantType()) for name in (CUSTOMER_ID_COL, *REQUEST_FIELDS)]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_OR_QUOTED_DECIMAL_PATTERN = r'\A(?:-?\d|"[+-]?(?:\d++\.?\d*+|\.\d++)"\z)'


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parse each call into typed ``requests``, or set ``reject_reason`` if it is invalid.

    One invalid request rejects the entire call. The reason is ``unknown_endpoint``,
    ``missing_body``, ``malformed_body`` (invalid JSON or the wrong structure for the endpoint) or
    ``invalid_request``. For ``invalid_request``, ``errors`` lists the validation errors as
    ``position:field:code``.
    """
    requests = F.col("requests")
    errors = F.flatten(F.transform(requests, _get_indexed_errors))
    reject_reason = (
        F.when(
            ~F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT), "unknown_endpoint"
        )
        .when(F.col("body").isNull(), "missing_body")
        .when(requests.isNull(), "malformed_body")
        .when(F.array_size("errors") > 0, "invalid_request")
    )
    return (
        _parse_request_bodies(calls)
        .withColumn("requests", F.transform("members", _cast_request))
        .withColumn("errors", errors)
        .withColumn("reject_reason", reject_reason)
        .withColumn("requests", F.when(F.col("reject_reason").isNull(), requests))
        .select(*calls.columns, "requests", "reject_reason", "errors")
    )


def _parse_request_bodies(calls: DataFrame) -> DataFrame:
    """Add a ``members`` column with the call's request objects, or null if the body is malformed.

    ``from_json`` stops after the first JSON value and ignores trailing content. To detect it, the
    body is wrapped in an array that ends with a sentinel containing the body's MD5 hash. The
    sentinel is parsed as the second element only if the body is exactly one complete JSON value.
    """
    body = F.col("body")
    is_single = F.col("endpoint") == SINGLE_ENDPOINT
    batch_json = F.when(is_single, F.concat(F.lit("["), body, F.lit("]"))).otherwise(
        body
    )
    wrapped_json = F.concat(
        F.lit("["),
        batch_json,
        F.lit(f',[{{"{CUSTOMER_ID_COL}":"'),
        F.md5(body),
        F.lit('"}]]'),
    )
    requests = F.get("parts", 0)
    sentinel = F.get(F.get("parts", 1), 0)[CUSTOMER_ID_COL]
    is_well_formed = (
        (F.array_size("parts") == 2)
        & (sentinel.try_cast(StringType()) == F.md5(body))
        & (~is_single | (F.array_size(requests) == 1))
    )
    parsed = F.from_json(
        wrapped_json, ArrayType(ArrayType(_REQUEST_SCHEMA)), _STRICT_JSON_OPTIONS
    )
    return calls.withColumn("parts", parsed).withColumn(
        "members", F.when(is_well_formed, requests)
    )


def _cast_request(members: Column) -> Column:
    customer_id = members[CUSTOMER_ID_COL]
    return F.struct(
        F.when(
            F.to_json(customer_id).startswith('"'), customer_id.cast(StringType())
        ).alias(CUSTOMER_ID_COL),
        *[_parse_number(members[name]).alias(name) for name in REQUEST_FIELDS],
    )


def _parse_number(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double, returning null for anything else."""
    return F.when(
        F.to_json(value).rlike(_NUMBER_OR_QUOTED_DECIMAL_PATTERN),
        value.try_cast("double"),
    )


def _get_indexed_errors(request: Column, index: Column) -> Column:
    return F.transform(
        request_errors(request.getField),
        lambda error: F.concat_ws(":", index + 1, error),
    )
