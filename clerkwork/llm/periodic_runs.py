"""Find and collapse tandem repeats (exact, consecutive repetitions of words) within documents.

Words are split on ASCII whitespace, compared exactly and indexed from 0. A *run* is a maximal span of words
with smallest period q that is at least 3q and ``min_length`` words long. Runs may overlap and nest.
They never cross documents, so the job is a single pass over the table with no shuffle.

Null texts are treated as empty and null ids are preserved. Every input row, including duplicates, produces one
output row. Texts are never truncated; the search takes O(n log n) time and about 100 bytes per word. Empty input
returns no rows, and extra columns are ignored regardless of their names.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from clerkwork.functions.numbers import integer_divide
from clerkwork.llm.batches import MB, split_by_text_size, list_array
from clerkwork.llm.synchronising_sets import find_runs
from clerkwork.llm.tables import doc_id, text_or_empty

MIN_LENGTH = 24

RUN_FIELDS = ["start", "length", "period"]
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each document's ``runs``, sorted by start and period, and its ``collapsed`` text.

    The collapsed text drops every word that lies past the first period of any run and joins the rest with single spaces.
    """
    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        partial(_find_runs_in_batches, min_length), RUNS_SCHEMA
    )


def max_exponent_run(runs: Column) -> Column:
    """Return the run with the largest exact length / period, or null if none. Ties go to the smallest start and period."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each ``find_periodic_runs`` row: run count, max-exponent run, and digests of the runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    return runs_df.withColumn("strongest", max_exponent_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        integer_divide(col("strongest.length") * 1000, col("strongest.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_runs_in_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, MB):
        tokens = pc.ascii_split_whitespace(batch["text"])
        words, offsets = _filter_words(
            tokens.values,
            tokens.offsets.to_numpy(),
            pc.binary_length(tokens.values).to_numpy() > 0,
        )
        word_ids = pc.dictionary_encode(words).indices.to_numpy()
        doc_idx, start, length, period = find_runs(
            word_ids, np.diff(offsets), min_length
        )

        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        np.add.at(coverage_deltas, offsets[doc_idx] + start + period, 1)
        np.add.at(coverage_deltas, offsets[doc_idx] + start + length, -1)
        collapsed = list_array(
            *_filter_words(
                words, offsets, np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
            )
        )
        runs = pa.StructArray.from_arrays(
            [pa.array(field) for field in (start, length, period)], RUN_FIELDS
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": list_array(
                    runs, np.searchsorted(doc_idx, np.arange(len(batch) + 1))
                ),
                "collapsed": pc.binary_join(collapsed, pa.scalar(" ", words.type)),
            }
        )


def _filter_words(
    words: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words selected by ``mask`` and the adjusted document offsets."""
    return words.filter(mask), offsets - np.searchsorted(np.flatnonzero(~mask), offsets)
