"""Batch entry points for card masking. Tables are identified by catalog name or Parquet path."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.cards import masking
from clerkwork.schemas import CARDS
from clerkwork.session import run_concurrently
from clerkwork.sinks.tables import rebuild_table
from clerkwork.sources.tables import read_table
from clerkwork.storage import require_disjoint_paths


def mask_table(spark: SparkSession, source: str, keep_clear: bool = False) -> DataFrame:
    """Add the masked number to a card table, dropping the cleartext number unless ``keep_clear`` is set."""
    cards = masking.add_masked_number(read_table(spark, source))
    return cards if keep_clear else cards.drop("card_number")


def publish_cards(
    spark: SparkSession, source: str, target: str, withheld: str
) -> DataFrame:
    """Overwrite the analyst-facing table of masked numbers, and write the ids of rejected rows to ``withheld``."""
    require_disjoint_paths(spark, source, target, withheld)
    cards = read_table(spark, source, CARDS)
    published_df, _ = run_concurrently(
        spark,
        [
            lambda: rebuild_table(masking.get_publishable_cards(cards), target),
            lambda: rebuild_table(masking.get_rejected_cards(cards), withheld),
        ],
    )
    return published_df
