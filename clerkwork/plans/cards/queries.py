"""Card reports over a directory of input tables. Output tables are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.cards import jobs, masking
from clerkwork.sources.tables import input_path, load
from clerkwork.storage import make_run_path


def mask_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with a copy of its number that has characters 5 to 12 masked."""
    return masking.add_masked_number(load(spark, data_dir, "cards"))


def mask_cards_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each card with a Python UDF that masks by digit position and preserves formatting."""
    return masking.mask_with_rule(
        load(spark, data_dir, "cards"), "card_number", masking.mask_digits
    )


def publish_masked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst-facing table of masked numbers, excluding values that cannot be safely masked."""
    run_dir = make_run_path(spark, "cards")
    return jobs.publish_cards(
        spark,
        input_path(data_dir, "cards"),
        f"{run_dir}/published",
        f"{run_dir}/withheld",
    )
