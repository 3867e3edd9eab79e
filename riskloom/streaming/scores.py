"""Streaming jobs that score requests and monitor served scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.risk import DECISION_THRESHOLD, is_probability
from riskloom.operators.scoring import CATEGORY, answer_requests
from riskloom.plans.inputs import load_linear_model
from riskloom.schemas import CUSTOMER_ID_COL, PROBABILITY_COL
from riskloom.sources.outputs import OutputFolder
from riskloom.streaming.counting import aggregate_deduplicated_stream
from riskloom.streaming.runner import run_available_now, stream_table


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with the saved linear model.

    Results are appended to the ``responses`` Parquet directory, whose commit log hides files from
    interrupted batches. Rejected requests are also stored there with their fields and ``errors``.
    """
    model = load_linear_model(spark, data_dir)
    scored_df = answer_requests(
        stream_table(spark, data_dir, "score_requests"), model.probability()
    )
    out = OutputFolder(spark, output_dir)
    path = f"{out.path}/responses"
    run_available_now(
        scored_df.writeStream.format("parquet").option("path", path), out, "responses"
    )
    responses_df = spark.read.schema(scored_df.schema).parquet(path)
    return responses_df.select(
        "request_id", CUSTOMER_ID_COL, "accepted", PROBABILITY_COL, CATEGORY
    )


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_scores`` and return daily metrics for each model.

    The metrics are score count, failure count, mean probability and high-risk share.
    """
    probability = F.col(PROBABILITY_COL)
    score_log_df = stream_table(spark, data_dir, "score_log").select(
        "score_id",
        "model_name",
        F.col("scored_at").cast("date").alias("score_date"),
        F.when(is_probability(probability), probability).alias(PROBABILITY_COL),
    )
    measures = {
        "scores": probability.isNotNull().cast("int"),
        "failed": probability.isNull().cast("int"),
        "probability_sum": probability,
        "high_risk": (probability >= DECISION_THRESHOLD).cast("int"),
    }
    group_cols = ["model_name", "score_date"]
    out = OutputFolder(spark, output_dir)
    return aggregate_deduplicated_stream(
        score_log_df, group_cols, measures, out, "daily_scores"
    ).select(
        *group_cols,
        "scores",
        "failed",
        F.try_divide("probability_sum", "scores").alias("mean_probability"),
        F.try_divide("high_risk", "scores").alias("high_risk_share"),
    )
