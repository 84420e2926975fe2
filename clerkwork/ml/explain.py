"""Explain a fitted tree model in terms of its input columns."""

import re

from pyspark.ml import PipelineModel

from clerkwork.ml.features import get_fitted_categories
from clerkwork.ml.spec import ModelSpec

BRANCH_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)")

# Enough significant digits to distinguish any two data values, but few enough that SQL engines parse the same number.
THRESHOLD_DIGITS = 15


def get_feature_importances(model: PipelineModel, spec: ModelSpec) -> dict[str, float]:
    """Return each feature's share of the total impurity reduction across the model's splits."""
    return dict(
        zip(
            spec.features,
            model.stages[-1].featureImportances.toArray().tolist(),
            strict=True,
        )
    )


def extract_leaf_rules(model: PipelineModel, spec: ModelSpec) -> list[str]:
    """Return one SQL predicate per leaf of a single tree. Every scorable row matches exactly one of them."""
    categories = get_fitted_categories(model)
    tree_lines = model.stages[-1].toDebugString.splitlines()[1:]
    root_indent = _indent_width(tree_lines[0])
    rules, path = [], []
    for line in tree_lines:
        del path[_indent_width(line) - root_indent :]
        if branch := BRANCH_PATTERN.fullmatch(line.strip()):
            path.append((spec.features[int(branch[1])], branch[2], branch[3]))
        else:
            rules.append(_path_to_condition(path, categories))
    return rules


def _indent_width(line: str) -> int:
    return len(line) - len(line.lstrip())


def _path_to_condition(
    path: list[tuple[str, str, str]], categories: dict[str, list[str]]
) -> str:
    """Combine the conditions on a root-to-leaf path with AND, keeping only the tightest per feature and operator."""
    conditions = {}
    allowed = {feature: set(values) for feature, values in categories.items()}
    for feature, comparison, operand in path:
        if feature in categories:
            split_values = {
                categories[feature][int(float(code))]
                for code in operand.strip("{}").split(",")
            }
            allowed[feature] = (
                allowed[feature] & split_values
                if comparison == "in"
                else allowed[feature] - split_values
            )
            quoted = ", ".join(
                "'" + value.replace("'", "''") + "'"
                for value in sorted(allowed[feature])
            )
            conditions[feature, "in"] = f"{feature} IN ({quoted})"
        else:
            conditions[feature, comparison] = (
                f"{feature} {comparison} {float(operand):.{THRESHOLD_DIGITS}g}"
            )
    return " AND ".join(conditions.values()) or "TRUE"
