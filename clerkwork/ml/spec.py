"""Model specifications: features, label, hyperparameter grid and input validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from clerkwork.functions.numbers import is_finite
from clerkwork.operators.rules import Rules

CLASS_LABELS = (0, 1)


class Candidate(NamedTuple):
    """A learner and its hyperparameters. The sort order of candidates is used to break ties."""

    learner: str
    max_depth: int
    max_bins: int


@dataclass(frozen=True)
class ModelSpec:
    """The inputs and hyperparameter search space of a model.

    ``features`` are in feature vector order; those in ``categories`` are strings restricted to the listed values.
    The ``key`` column determines a row's fold. With ``scores_unseen``, every listed value is encoded, even if it
    does not occur in the training data.
    """

    name: str
    label: str
    classifies: bool
    features: tuple[str, ...]
    categories: Mapping[str, tuple[str, ...]]
    depths: tuple[int, ...]
    bins: tuple[int, ...]
    key: str = "id"
    scores_unseen: bool = False

    def __post_init__(self):
        for feature, values in self.categories.items():
            if len(values) > min(self.bins):
                raise ValueError(
                    f"{feature} has {len(values)} values, but a tree may get only {min(self.bins)} bins"
                )

    def grid(self, *learners: str) -> list[Candidate]:
        return [
            Candidate(*params) for params in product(learners, self.depths, self.bins)
        ]

    def feature_rules(self) -> Rules:
        """Return the validation rules for scoring: every feature must be a known category or a finite number."""
        return {
            f"bad_{col_name}": self._is_valid(col_name) for col_name in self.features
        }

    def training_rules(self) -> Rules:
        """Return the validation rules for training and evaluation: the features and the label must be valid."""
        return {
            f"bad_{col_name}": self._is_valid(col_name)
            for col_name in (*self.features, self.label)
        }

    def _is_valid(self, col_name: str) -> Column:
        if col_name in self.categories:
            return col(col_name).isin(*self.categories[col_name])
        if col_name == self.label and self.classifies:
            return col(col_name).isin(*CLASS_LABELS)
        return is_finite(col(col_name))
