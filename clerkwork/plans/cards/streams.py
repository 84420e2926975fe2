"""Streaming entry point for card masking."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.cards.masking import add_masked_number
from clerkwork.schemas import BIGINT, CARDS, TEXT, build_schema
from clerkwork.streaming.arrivals import read_parquet_stream
from clerkwork.streaming.batches import Pace, propagate_inserts

MASKED_CARDS_SCHEMA = build_schema(id=BIGINT, hidden=TEXT)


def mask_arriving_cards(
    spark: SparkSession, inbox: str, target: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Mask and append each incoming card exactly once. The stream is stateless, so no card number is checkpointed."""
    cards = add_masked_number(
        read_parquet_stream(spark, inbox, CARDS, pace.files_per_batch)
    )
    return propagate_inserts(cards, MASKED_CARDS_SCHEMA.names, target, progress, pace)
