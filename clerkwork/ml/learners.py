"""Tree-based estimators available to tuning candidates."""

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from clerkwork.ml.spec import Candidate, ModelSpec

FOREST = "forest"
BOOSTED = "boosted"
TREE = "tree"

FOREST_TREES = 20
BOOSTING_ROUNDS = 10

# Maps each learner name to its classifier class, regressor class and fixed hyperparameters.
LEARNERS = {
    FOREST: (RandomForestClassifier, RandomForestRegressor, {"numTrees": FOREST_TREES}),
    BOOSTED: (GBTClassifier, GBTRegressor, {"maxIter": BOOSTING_ROUNDS}),
    TREE: (DecisionTreeClassifier, DecisionTreeRegressor, {}),
}


def build_learner(spec: ModelSpec, candidate: Candidate, seed: int) -> Estimator:
    if candidate.learner not in LEARNERS:
        raise ValueError(
            f"unknown learner {candidate.learner!r}; choose one of {', '.join(LEARNERS)}"
        )
    classifier_cls, regressor_cls, fixed_params = LEARNERS[candidate.learner]
    estimator_cls = classifier_cls if spec.classifies else regressor_cls
    return estimator_cls(
        labelCol=spec.label,
        maxDepth=candidate.max_depth,
        maxBins=candidate.max_bins,
        seed=seed,
        **fixed_params,
    )
