"""Interpretable credit scorecard: logistic regression on weight of evidence (WoE) features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.cases import translate
from riskloom.functions.numbers import double
from riskloom.functions.risk import score_points
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.models.features import VECTOR, Features, sql_transformer
from riskloom.models.training_data import FOLD, Examples
from riskloom.models.tuning import fit_model, predict
from riskloom.operators.woe import fit_bins, with_woe
from riskloom.schemas import CATEGORY_COLUMNS, MONEY_COLUMNS
from riskloom.session import checkpoint_dataframe, create_local_dataframe

SCORECARD_FEATURES = Features(
    numeric=(*MONEY_COLUMNS, "transaction_hour"),
    categorical=(*CATEGORY_COLUMNS, "pricing_strategy", "transaction_month"),
)
WEIGHT_COLUMNS = tuple(f"{name}_woe" for name in SCORECARD_FEATURES.columns)
SCORECARD_SETTINGS = {"C": 1}


@dataclass(frozen=True)
class Scorecard:
    """A WoE binning table and the logistic regression fitted on its WoE values."""

    bins: DataFrame
    model: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scorecard":
        """Fit bins, WoE values and coefficients, aggregating rows that have identical bins."""
        bins_df = checkpoint_dataframe(fit_bins(train_df, *SCORECARD_FEATURES))
        woe_df = with_woe(train_df, bins_df, *SCORECARD_FEATURES)
        inputs = {f"_{name}": name for name in WEIGHT_COLUMNS}
        assembler = VectorAssembler(inputCols=list(inputs), outputCol=VECTOR)
        encoder = PipelineModel([sql_transformer(inputs), assembler])
        examples = Examples.encode(woe_df.withColumn(FOLD, F.lit(0)), encoder)
        return cls(
            bins_df, fit_model(LOGISTIC_REGRESSION, SCORECARD_SETTINGS, examples)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Append a ``risk_probability`` column."""
        woe_df = with_woe(df, self.bins, *SCORECARD_FEATURES)
        return predict(self.model, woe_df).drop(*WEIGHT_COLUMNS)

    def coefficients(self) -> DataFrame:
        """Return the intercept and feature coefficients; empty if trained on a single class."""
        coefs = self._terms().items()
        return create_local_dataframe(
            self.bins.sparkSession, coefs, "term string, coefficient double"
        )

    def points(self) -> DataFrame:
        """Return the bins with their ``points``, which sum with ``base_points`` to a credit score."""
        coefs = self._terms()
        log_odds = translate("feature", coefs).cast("double") * F.col("woe")
        return self.bins.withColumns(
            {
                "points": score_points(log_odds) - score_points(F.lit(0.0)),
                "base_points": score_points(double(coefs.get("intercept"))),
            }
        )

    def _terms(self) -> dict[str, float]:
        regression = self.model.stages[-1]
        if not isinstance(regression, LogisticRegressionModel):
            return {}
        values = [regression.intercept, *regression.coefficients.toArray().tolist()]
        return dict(
            zip(["intercept", *SCORECARD_FEATURES.columns], values, strict=True)
        )
