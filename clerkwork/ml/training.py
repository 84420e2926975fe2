"""Hyperparameter tuning: evaluate candidates on holdout data and refit the best one on all rows."""

from collections import ChainMap, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from clerkwork.ml import metrics
from clerkwork.ml.depths import predict_by_depth
from clerkwork.ml.features import FEATURES_COL, fit_feature_pipeline
from clerkwork.ml.learners import FOREST, build_learner
from clerkwork.ml.spec import CLASS_LABELS, Candidate, ModelSpec
from clerkwork.ml.splits import SEED, Split, hash_to_unit_interval, is_held_out
from clerkwork.operators.partitions import repartition_if_needed
from clerkwork.operators.rules import filter_valid_rows
from clerkwork.session import run_concurrently
from clerkwork.storage import materialize

ROWS_PER_TASK = 50_000

# Each concurrent fit caches its own copy of the data, so lower this if a single fit saturates the cluster.
PARALLEL_FITS_SETTING = "spark.clerkwork.parallelFits"
PARALLEL_FITS = 8


@dataclass(frozen=True)
class Trial:
    """A candidate's mean accuracy or RMSE across splits, and the total number of holdout rows."""

    candidate: Candidate
    metric: float
    held_out_rows: int


@dataclass(frozen=True)
class TuningResult:
    model: PipelineModel
    winner: Trial
    trials: list[Trial]


class TrainingSet:
    """The valid rows of a table as feature vectors, materialized once in shared storage.

    Rows are assigned to the training or holdout set by key hash. Spark's built-in tuners split randomly and
    resample when partitions are recomputed after executor loss, which can move rows between the two sets. They
    also cannot report the holdout size or compare different learners on the same folds.
    """

    def __init__(self, table: DataFrame, spec: ModelSpec, seed: int = SEED):
        self.spec, self.seed = spec, seed
        valid_df = filter_valid_rows(table, spec.training_rules())
        self.preparation = fit_feature_pipeline(valid_df, spec)
        # Declaring the number of classes saves a pass per fit, and keeps both classes even if the data has only one.
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": len(CLASS_LABELS)}}
            if spec.classifies
            else {}
        )
        label = (
            col(spec.label).cast("double").alias(spec.label, metadata=label_metadata)
        )
        prepared_df = self.preparation.transform(valid_df).select(
            FEATURES_COL, label, hash_to_unit_interval(spec.key, seed).alias("draw")
        )
        self._rows = materialize(prepared_df)
        self.size, self.label_mean = self._rows.select(
            count("*"), avg(spec.label)
        ).first()
        if self.size == 0:
            raise ValueError(f"no usable rows to train the {spec.name} model on")
        num_partitions = min(
            table.sparkSession.sparkContext.defaultParallelism,
            self.size // ROWS_PER_TASK,
        )
        if self._rows.rdd.getNumPartitions() < num_partitions:
            self._rows = materialize(self._rows.repartition(num_partitions))

    @property
    def constant_prediction(self) -> float:
        """The baseline prediction: the majority class (0 on a tie) for classification, or the mean for regression."""
        return float(self.label_mean > 0.5) if self.spec.classifies else self.label_mean

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit on all rows. The returned model includes the feature pipeline, so it accepts raw table columns."""
        learner = build_learner(self.spec, candidate, self.seed)
        return PipelineModel(
            [*self.preparation.stages, learner.fit(repartition_if_needed(self._rows))]
        )

    def compare(
        self, candidates: Sequence[Candidate], splits: Sequence[Split]
    ) -> list[Trial]:
        """Evaluate every candidate on every split, running fits concurrently and starting with the slowest."""
        runs = sorted(
            product(self._families(candidates), splits),
            key=lambda run: -run[0][-1].max_depth,
        )
        parallel_fits = int(
            self._rows.sparkSession.conf.get(PARALLEL_FITS_SETTING, str(PARALLEL_FITS))
        )
        self._rows.persist()
        try:
            run_results = run_concurrently(
                self._rows.sparkSession,
                [partial(self._try, *run) for run in runs],
                parallel_fits,
            )
        finally:
            self._rows.unpersist()
        results, trials = ChainMap(*run_results), []
        for candidate in candidates:
            scores, holdout_sizes = zip(
                *(results[candidate, split] for split in splits), strict=True
            )
            trials.append(Trial(candidate, fmean(scores), sum(holdout_sizes)))
        return trials

    def best(self, trials: Sequence[Trial]) -> Trial:
        """Return the trial with the highest accuracy or lowest RMSE, breaking ties by candidate sort order."""
        sign = -1 if self.spec.classifies else 1
        return min(trials, key=lambda trial: (sign * trial.metric, trial.candidate))

    def tune(
        self, candidates: Sequence[Candidate], splits: Sequence[Split]
    ) -> TuningResult:
        trials = self.compare(candidates, splits)
        best_trial = self.best(trials)
        return TuningResult(self.fit(best_trial.candidate), best_trial, trials)

    def measure(self, model: PipelineModel) -> float:
        """Evaluate a fitted model on the training data."""
        return self._metric(model.stages[-1].transform(self._rows))[0]

    def _families(self, candidates: Sequence[Candidate]) -> list[list[Candidate]]:
        """Group candidates that can share a fit (regression forests that differ only in depth), deepest last."""
        candidate_groups = defaultdict(list)
        for candidate in sorted(set(candidates)):
            can_share_fit = candidate.learner == FOREST and not self.spec.classifies
            candidate_groups[
                candidate._replace(max_depth=0) if can_share_fit else candidate
            ].append(candidate)
        return list(candidate_groups.values())

    def _try(
        self, candidates: list[Candidate], split: Split
    ) -> dict[tuple[Candidate, Split], tuple[float, int]]:
        in_holdout = is_held_out(col("draw"), split)
        model = build_learner(self.spec, candidates[-1], self.seed).fit(
            self._rows.where(~in_holdout)
        )
        if len(candidates) == 1:
            *scores, num_rows = self._metric(
                model.transform(self._rows.where(in_holdout))
            )
        else:
            depths = [candidate.max_depth for candidate in candidates]
            predictions_df = predict_by_depth(
                model, self._rows.where(in_holdout), depths
            )
            *scores, num_rows = self._metric(
                predictions_df,
                [col("predictions")[index] for index in range(len(candidates))],
            )
        if num_rows == 0:
            raise ValueError(
                f"{self.size} usable rows are too few to hold some out for the {self.spec.name} model"
            )
        return {
            (candidate, split): (score, num_rows)
            for candidate, score in zip(candidates, scores, strict=True)
        }

    def _metric(
        self, predictions_df: DataFrame, predictions: Sequence[Column] = ()
    ) -> tuple:
        """Return the metric for each of ``predictions`` (default: the ``prediction`` column), then the row count."""
        metric_fn = metrics.accuracy if self.spec.classifies else metrics.rmse
        scores = (
            metric_fn(col(self.spec.label), prediction)
            for prediction in predictions or [col("prediction")]
        )
        return tuple(predictions_df.select(*scores, count("*")).first())
