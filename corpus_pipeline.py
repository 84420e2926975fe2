"""Convert raw documents to token ids: identify languages, deduplicate, mix to target weights, and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``docs``. Every stage accepts empty input. The handling of nulls, ties and duplicate
rows is documented in each operator's module. Texts are never truncated, and extra columns pass through
regardless of their names.
"""

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clerkwork.llm.exact_dedup import drop_exact_duplicates
from clerkwork.llm.language_id import (
    drop_unidentified,
    has_letter,
    train_language_identifier,
)
from clerkwork.llm.mixing import sample_mixture
from clerkwork.llm.near_dedup import drop_near_duplicates
from clerkwork.llm.queries import TARGET_MIXTURE, read_corpus_table
from clerkwork.llm.tables import stored
from clerkwork.llm.tokenization import encode_documents
from clerkwork.operators.partitions import repartition_if_needed

# Limit to one epoch so mixing does not reintroduce duplicates; the target is met by downsampling instead.
MIXTURE = replace(TARGET_MIXTURE, corpus_share=0.8, max_epochs=1)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, and drop the documents it rejects.

    A null ``lang`` is filled with the prediction, which mixing then uses to weight the document. If there is
    no labelled text to train on, the stage warns and drops only the texts that contain no letters.
    """
    model = train_language_identifier(docs)
    if model.languages:
        return drop_unidentified(repartition_if_needed(docs), model, fill_lang=True)
    with_letters_df = docs.where(has_letter())
    if not with_letters_df.isEmpty():
        warnings.warn(
            "no text has a language label, so every text with a letter is kept",
            stacklevel=2,
        )
    return with_letters_df


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity on five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(repartition_if_needed(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the target weights as closely as the sources allow."""
    return sample_mixture(docs, MIXTURE).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by round-trip decoding."""
    return encode_documents(repartition_if_needed(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
