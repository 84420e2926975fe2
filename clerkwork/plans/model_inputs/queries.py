"""Data profiling of model inputs over a directory of input tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.ml import drift, profile
from clerkwork.ml.spec import ModelSpec
from clerkwork.plans.credit.models import SCORING_SPEC
from clerkwork.plans.credit.queries import load_datasets
from clerkwork.sources.tables import load

log = logging.getLogger(__name__)

PERCENTILES = (1, 25, 50, 75, 99)
BINARY_FEATURES = ("married",)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the numeric credit features, for binning and outlier detection."""
    return profile.estimate_quantiles(
        load_datasets(spark, data_dir)[0], numeric_features(SCORING_SPEC), PERCENTILES
    )


def numeric_features(spec: ModelSpec) -> list[str]:
    return [
        name
        for name in spec.features
        if name not in (*spec.categories, *BINARY_FEATURES)
    ]
