"""Streaming entry point for bot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clerkwork.ml.registry import load_live_model
from clerkwork.ml.scoring import scoring_rules
from clerkwork.operators.rules import filter_invalid_rows
from clerkwork.plans.bots.model import BOTS, PREDICTIONS, verdicts
from clerkwork.schemas import NEW_SESSIONS
from clerkwork.session import run_concurrently
from clerkwork.sinks.deliveries import append_once
from clerkwork.storage import materialize
from clerkwork.streaming.arrivals import read_parquet_stream
from clerkwork.streaming.batches import Pace, start_foreach_batch
from clerkwork.streaming.first_arrivals import deduplicate_stream


def score_arriving_sessions(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    target: str,
    quarantine: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score each incoming session exactly once with the saved model, dropping duplicates however late they arrive."""
    model = load_live_model(spark, model_path)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        sessions = materialize(batch_df)
        run_concurrently(
            spark,
            [
                lambda: append_once(
                    verdicts(model, sessions).select(*PREDICTIONS.names),
                    target,
                    batch_id,
                ),
                lambda: append_once(
                    filter_invalid_rows(sessions, scoring_rules(BOTS, model)),
                    quarantine,
                    batch_id,
                ),
            ],
        )

    stream_df = read_parquet_stream(spark, inbox, NEW_SESSIONS, pace.files_per_batch)
    return start_foreach_batch(
        deduplicate_stream(stream_df, ["session_id"]),
        process_batch,
        progress,
        pace,
        output_mode="update",
    )
