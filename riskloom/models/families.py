"""Classifier families with their search grids, class weights, cross-validation and training.

Decision trees and random forests use regression trees on the 0/1 label, where variance selects the
same splits as Gini impurity. Spark's classification trees merge leaves that predict the same class,
which discards the probability differences needed to rank customers.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.bagging import BaggedForest
from riskloom.models.layout import fit_in_parallel
from riskloom.models.level_trees import encode_blocks, fit_trees_levelwise
from riskloom.models.logistic import fit_logistic
from riskloom.models.logistic_passes import Trial
from riskloom.models.logistic_trials import (
    MAX_NEWTON_FEATURES,
    fit_packed,
    trial_scores,
)
from riskloom.models.task_trees import (
    MIN_GAIN,
    EncodedRows,
    bagged_votes,
    boosted_votes,
    single_tree_votes,
)
from riskloom.models.training_data import (
    FOLD,
    ClassCounts,
    CountedExamples,
    Examples,
    PackedExamples,
    TrainingSet,
    TreeExamples,
)
from riskloom.schemas import LABEL_COL, PROBABILITY_COL
from riskloom.session import SEED, staged

Hyperparameters = Mapping[str, float | int | None]

ENSEMBLE_SIZE = "n_estimators"
CANDIDATE = "candidate"

_MAX_TREE_DEPTH = 30
_TREES_PER_TRIAL = 25

# Spark ML logistic regression caches the feature vectors and scans them for up to 1,000 iterations.
_MAX_CACHED_ROWS = 500_000

# Votes are summed as fixed-point multiples of this unit so summation order cannot affect ties.
_VOTE_UNIT = 2.0**-50


def tree_depth(settings: Hyperparameters) -> int:
    """Return the validated maximum depth; unlimited depth maps to Spark's limit of 30."""
    depth = settings["max_depth"] or _MAX_TREE_DEPTH
    if not 0 < depth <= _MAX_TREE_DEPTH:
        raise ValueError(
            f"max_depth must lie between 1 and {_MAX_TREE_DEPTH}, not {depth}."
        )
    return depth


def positive_probability(model: Model) -> Column:
    """Extract the positive-class probability from a model's output columns."""
    if model.hasParam("probabilityCol"):
        return vector_to_array(F.col(model.getProbabilityCol()))[1]
    return F.least(F.greatest(F.col(model.getPredictionCol()), F.lit(0.0)), F.lit(1.0))


@dataclass(frozen=True)
class ModelFamily(ABC):
    """A classifier type, tuned by full ``grid`` search or random search with ``draws`` samples."""

    name: str
    grid: Mapping[str, Sequence]
    draws: int | None = None
    seed: int = SEED

    def candidates(self) -> list[Hyperparameters]:
        """Return the distinct hyperparameter combinations to evaluate; ties go to the earliest."""
        param_names = sorted(self.grid)
        combinations = [
            dict(zip(param_names, values, strict=True))
            for values in product(*[self.grid[name] for name in param_names])
        ]
        if self.draws is None:
            return combinations
        order = np.random.RandomState(self.seed).permutation(len(combinations))
        return [combinations[index] for index in order[: self.draws]]

    def class_weights(self, counts: ClassCounts) -> tuple[float, float]:
        """Return balanced class weights for labels 0 and 1, with a mean row weight of 1."""
        return counts.total / (2 * counts.negatives), counts.total / (
            2 * counts.positives
        )

    @abstractmethod
    def search_examples(self, training_set: TrainingSet) -> Examples:
        """Return the examples used for hyperparameter search."""

    def final_examples(self, training_set: TrainingSet) -> Examples:
        """Return the examples used to refit with the selected hyperparameters."""
        return self.search_examples(training_set)

    @abstractmethod
    def fit(self, settings: Hyperparameters, examples: Examples) -> Model:
        """Run distributed training on ``examples``, which must contain both classes."""

    @abstractmethod
    def held_out_scores(self, examples: Examples, folds: Sequence[int]) -> DataFrame:
        """Return out-of-fold probabilities for each ``candidate`` index and ``fold``."""


class LogisticFamily(ModelFamily):
    """L2-regularized logistic regression; ``C`` scales the summed loss relative to the penalty."""

    def search_examples(self, training_set: TrainingSet) -> Examples:
        use_packed = (
            training_set.size > _MAX_CACHED_ROWS
            and len(training_set.space.names) <= MAX_NEWTON_FEATURES
        )
        return training_set.packed_examples if use_packed else training_set.examples

    def fit(self, settings: Hyperparameters, examples: Examples, **overrides) -> Model:
        weights = self.class_weights(examples.counts)
        if isinstance(examples, PackedExamples) and not overrides:
            return fit_packed(examples, settings["C"], weights)
        weighted_df = examples.weighted(*weights)
        return fit_logistic(
            weighted_df, examples.counts.total, settings["C"], **overrides
        )

    def held_out_scores(self, examples: Examples, folds: Sequence[int]) -> DataFrame:
        if examples.width > MAX_NEWTON_FEATURES:
            return self._separate_scores(examples, folds)
        trials = [
            Trial(
                candidate_id,
                f,
                settings["C"],
                self.class_weights(examples.hold_out(f)[0].counts),
            )
            for f in folds
            for candidate_id, settings in enumerate(self.candidates())
        ]
        return trial_scores(
            examples, trials, [CANDIDATE, FOLD, LABEL_COL, "copies", PROBABILITY_COL]
        )

    def _separate_scores(self, examples: Examples, folds: Sequence[int]) -> DataFrame:
        def run_trial(
            fold: int, candidate_id: int, settings: Hyperparameters
        ) -> DataFrame:
            training, held_out = examples.hold_out(fold)
            model = self.fit(settings, training)
            return model.transform(held_out.rows).select(
                F.lit(candidate_id).alias(CANDIDATE),
                FOLD,
                F.col("label").alias(LABEL_COL),
                "copies",
                positive_probability(model).alias(PROBABILITY_COL),
            )

        trials = [
            partial(run_trial, f, *c)
            for f in folds
            for c in enumerate(self.candidates())
        ]
        return reduce(
            DataFrame.unionByName, fit_in_parallel(examples.rows.sparkSession, trials)
        )


class _Trial(NamedTuple):
    """A per-fold task that computes ``votes`` for ``candidates``; ``levels`` estimates its cost."""

    candidates: list[int]
    votes: Callable[[EncodedRows, np.ndarray], np.ndarray]
    levels: int


class TreeFamily(ModelFamily):
    """Tree models on binned features. Tuning trials run as parallel tasks on a bounded sample."""

    def search_examples(self, training_set: TrainingSet) -> TreeExamples:
        return training_set.tree_sample

    def held_out_scores(
        self, examples: TreeExamples, folds: Sequence[int]
    ) -> DataFrame:
        spark = examples.rows.sparkSession
        weights = {
            fold: self.class_weights(examples.hold_out(fold)[0].counts)
            for fold in folds
        }
        trials_by_cost = sorted(self._trials(), key=lambda trial: -trial.levels)
        tasks = [
            (fold, trial.candidates, trial.votes)
            for trial in trials_by_cost
            for fold in folds
        ]
        broadcast_rows = spark.sparkContext.broadcast(tuple(examples.coded()))

        def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = EncodedRows(*broadcast_rows.value)
            for fold, candidate_ids, vote_fn in (
                tasks[n] for b in batches for n in b["id"].tolist()
            ):
                candidate_votes = vote_fn(
                    rows, np.take(weights[fold], rows.labels) * (rows.folds != fold)
                )
                for candidate_id, votes in zip(
                    candidate_ids, candidate_votes, strict=True
                ):
                    vote_units = (votes / _VOTE_UNIT).astype(np.int64).tobytes()
                    yield pa.record_batch(
                        {CANDIDATE: [candidate_id], FOLD: [fold], "units": [vote_units]}
                    )

        def sum_votes(trial_results: pa.Table) -> pa.Table:
            rows = EncodedRows(*broadcast_rows.value)
            vote_units = sum(
                np.frombuffer(packed.as_buffer(), np.int64)
                for packed in trial_results["units"]
            )
            keys = {
                key: np.full(len(vote_units), trial_results[key][0].as_py())
                for key in (CANDIDATE, FOLD)
            }
            labels = rows.labels[rows.folds == keys[FOLD][0]].astype(np.int64)
            return pa.table(
                keys | {LABEL_COL: labels, PROBABILITY_COL: vote_units * _VOTE_UNIT}
            )

        # The sample is bounded, so each trial's votes are shuffled as one array per candidate.
        key_schema = f"{CANDIDATE} long, {FOLD} long"
        return staged(
            spark.range(0, len(tasks), 1, len(tasks))
            .mapInArrow(run_trials, f"{key_schema}, units binary")
            .groupBy(CANDIDATE, FOLD)
            .applyInArrow(
                sum_votes, f"{key_schema}, {LABEL_COL} long, {PROBABILITY_COL} double"
            )
        )

    @abstractmethod
    def _trials(self) -> Iterator[_Trial]:
        """Yield trials whose votes sum to each candidate's predicted probabilities."""

    def _nests(
        self, *shared_params: str
    ) -> Iterator[tuple[Hyperparameters, list[int], list[Hyperparameters]]]:
        """Group candidates by ``shared_params``, yielding (first settings, IDs, all settings)."""
        groups = defaultdict(dict)
        for candidate_id, settings in enumerate(self.candidates()):
            groups[tuple(settings[name] for name in shared_params)][
                candidate_id
            ] = settings
        return (
            (group[min(group)], list(group), list(group.values()))
            for group in groups.values()
        )


class DecisionTree(TreeFamily):
    """A single decision tree, interpretable as a list of rules. Refitted on all training rows."""

    def final_examples(self, training_set: TrainingSet) -> Examples:
        return training_set.tree_rows

    def fit(self, settings: Hyperparameters, examples: Examples) -> Model:
        depth = tree_depth(settings)
        min_leaf = settings["min_samples_leaf"]
        weights = self.class_weights(examples.counts)
        if isinstance(examples, CountedExamples):
            blocks_df = encode_blocks(examples.rows, examples.space)
            feature_space = examples.space
            return fit_trees_levelwise(
                blocks_df,
                feature_space,
                depth,
                min_leaf=min_leaf,
                class_weights=weights,
            )[0]
        return DecisionTreeRegressor(
            maxDepth=depth,
            minInstancesPerNode=min_leaf,
            minInfoGain=MIN_GAIN,
            weightCol="weight",
            seed=self.seed,
        ).fit(examples.weighted(*weights))

    def _trials(self) -> Iterator[_Trial]:
        """Yield trials that train only the deepest tree and truncate it for shallower depths."""
        for base_settings, candidate_ids, group in self._nests("min_samples_leaf"):
            depths = [tree_depth(settings) for settings in group]
            vote_fn = partial(
                single_tree_votes,
                min_leaf=base_settings["min_samples_leaf"],
                depths=depths,
            )
            yield _Trial(candidate_ids, vote_fn, max(depths))


class RandomForest(TreeFamily):
    """A random forest of bagged trees."""

    def fit(self, settings: Hyperparameters, examples: TreeExamples) -> Model:
        forest_params = (
            settings[ENSEMBLE_SIZE],
            tree_depth(settings),
            settings["min_samples_leaf"],
        )
        return BaggedForest.grow(
            examples, self.class_weights(examples.counts), *forest_params, self.seed
        )

    def _trials(self) -> Iterator[_Trial]:
        """Yield trials that together train one forest per minimum leaf size.

        Each candidate uses the first ``n_estimators`` trees, truncated to its maximum depth.
        """
        for base_settings, candidate_ids, group in self._nests("min_samples_leaf"):
            shapes = [
                (settings[ENSEMBLE_SIZE], tree_depth(settings)) for settings in group
            ]
            shapes_by_id = dict(zip(candidate_ids, shapes, strict=True))
            tree_ids = range(max(shapes_by_id.values())[0])
            for start in tree_ids[::_TREES_PER_TRIAL]:
                active_shapes = {
                    candidate_id: shape
                    for candidate_id, shape in shapes_by_id.items()
                    if shape[0] > start
                }
                vote_fn = partial(
                    bagged_votes,
                    min_leaf=base_settings["min_samples_leaf"],
                    trees=tree_ids[start : start + _TREES_PER_TRIAL],
                    forests=list(active_shapes.values()),
                    seed=self.seed,
                )
                yield _Trial(
                    list(active_shapes),
                    vote_fn,
                    max(depth for _, depth in active_shapes.values()),
                )


class BoostedTrees(TreeFamily):
    """Gradient-boosted trees with log loss."""

    def class_weights(self, counts: ClassCounts) -> tuple[float, float]:
        """Return weight 1 for label 0 and the negative-to-positive ratio for label 1."""
        return 1.0, counts.negatives / counts.positives

    def fit(self, settings: Hyperparameters, examples: Examples) -> Model:
        return GBTClassifier(
            maxIter=settings[ENSEMBLE_SIZE],
            maxDepth=tree_depth(settings),
            stepSize=settings["learning_rate"],
            subsamplingRate=settings["subsample"],
            weightCol="weight",
            seed=self.seed,
        ).fit(examples.weighted(*self.class_weights(examples.counts)))

    def _trials(self) -> Iterator[_Trial]:
        """Yield trials that train only the largest ensemble; smaller ones reuse its first trees."""
        for base_settings, candidate_ids, group in self._nests(
            "max_depth", "learning_rate", "subsample"
        ):
            ensemble_sizes = [settings[ENSEMBLE_SIZE] for settings in group]
            vote_fn = partial(
                boosted_votes,
                depth=tree_depth(base_settings),
                rate=base_settings["learning_rate"],
                subsample=base_settings["subsample"],
                sizes=ensemble_sizes,
                seed=self.seed,
            )
            yield _Trial(
                candidate_ids, vote_fn, max(ensemble_sizes) * tree_depth(base_settings)
            )


# Hyperparameter search grids.
LOGISTIC_REGRESSION = LogisticFamily("logistic_regression", {"C": (0.01, 0.1, 1, 10)})
DECISION_TREE = DecisionTree(
    "decision_tree", {"max_depth": (3, 5, 7), "min_samples_leaf": (1, 50)}
)
RANDOM_FOREST = RandomForest(
    "random_forest",
    {
        "n_estimators": (50, 100, 200),
        "max_depth": (10, 20, None),
        "min_samples_leaf": (1, 2),
    },
    draws=10,
)
BOOSTED_TREES = BoostedTrees(
    "boosted_trees",
    {
        "n_estimators": (100, 200),
        "max_depth": (3, 5, 7),
        "learning_rate": (0.01, 0.1),
        "subsample": (0.8, 1.0),
    },
    draws=10,
)
