"""Encode documents to SentencePiece token ids and decode them back, without a shuffle.

Token ids match the SentencePiece library, with one exception that makes decoding lossless for every
text: a literal U+2581, which SentencePiece treats as a space, is encoded as its three bytes.

Ties between segmentations are broken in favour of the longer last piece. Duplicate rows are each encoded.
Texts are never truncated. Empty input yields no rows, and extra input columns cannot cause name collisions.
"""

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.llm.batches import MB, split_by_text_size
from clerkwork.llm.pieces import Encoder, Vocabulary
from clerkwork.llm.tables import doc_id
from clerkwork.storage import read_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row into ``doc_id, token_ids, n_tokens``, plus ``round_trip``: whether decoding restores the text.

    A null text yields null ids and zero tokens. The default model is ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.
    """
    return docs.select(doc_id(), col("text").cast("string")).mapInArrow(
        partial(_encode_batches, _broadcast_model(docs.sparkSession, model_path)),
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``doc_id, token_ids`` to ``doc_id, text``. Null lists yield null; out-of-vocabulary ids raise an error."""
    return encoded_df.select(doc_id(), "token_ids").mapInArrow(
        partial(_decode_batches, _broadcast_model(encoded_df.sparkSession, model_path)),
        "doc_id long, text string",
    )


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    if not path and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"pass a model path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    model_bytes = read_bytes(
        spark,
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}",
    )
    Vocabulary(model_bytes)
    return spark.sparkContext.broadcast({"file": model_bytes})


def _get_cached_encoder(shared: Broadcast) -> Encoder:
    """Cache the encoder in the broadcast value, so a worker reuses the automaton and its caches across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(Vocabulary(shared.value["file"]))
    return shared.value["encoder"]


def _encode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(shared)
    for batch in split_by_text_size(batches, 4 * MB):
        token_ids = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().fill_null(0).cast(pa.int64()),
                "round_trip": pc.equal(
                    encoder.vocabulary.decode(token_ids), batch["text"]
                ).fill_null(True),
            }
        )


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _get_cached_encoder(shared).vocabulary
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": vocabulary.decode(batch["token_ids"])}
        )
