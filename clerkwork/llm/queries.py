"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, sha2, size
from pyspark.sql.types import StructType

from clerkwork.llm.embedding_dedup import find_embedding_duplicates
from clerkwork.llm.exact_dedup import find_exact_duplicates
from clerkwork.llm.language_id import identify_languages, train_language_identifier
from clerkwork.llm.lm_scoring import score_documents, train_language_model
from clerkwork.llm.mixing import Mixture, sample_mixture, word_count
from clerkwork.llm.near_dedup import find_near_duplicates
from clerkwork.llm.repeats import remove_repeats, find_repeat_groups
from clerkwork.llm.tokenization import encode_documents
from clerkwork.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from clerkwork.operators.partitions import repartition_if_needed
from clerkwork.sources.tables import create_dataframe, input_path, read_table

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "books": range(10, 14),
    "news": range(14, 18),
    "reference": range(18, 20),
}

TARGET_MIXTURE = Mixture(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 45, "books": 20, "news": 15, "reference": 15, "other": 5},
        "lang": {"en": 55, "de": 15, "fr": 15, "es": 15},
    },
    max_epochs=2,
)

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
URL_RULE_SCHEMA = (
    StructType().add("host", "string").add("path", "string").add("verdict", "string")
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return read_table(spark, input_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with language models trained on a 6/7 split of them."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir))
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    return remove_repeats(
        repartition_if_needed(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of the maximal passages of at least 50 bytes shared between documents."""
    return find_repeat_groups(
        repartition_if_needed(read_corpus_table(spark, data_dir))
    ).select(
        sha2("passage", 256).alias("passage_sha256"),
        length("passage").cast("long").alias("n_bytes"),
        "n_occurrences",
        "first_doc_id",
        "doc_id",
        "start",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 85 percent."""
    return find_near_duplicates(
        repartition_if_needed(read_corpus_table(spark, data_dir)), percent=85
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on a 2/3 split of them."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        repartition_if_needed(docs), train_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the row kept for its text after exact deduplication."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece token ids, verified by round-trip decoding."""
    return encode_documents(repartition_if_needed(read_corpus_table(spark, data_dir)))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights, with one row per sampled document and epoch."""
    sampled = sample_mixture(
        read_corpus_table(spark, data_dir).withColumn(
            "n_tokens", word_count().cast("long")
        ),
        TARGET_MIXTURE,
    )
    return sampled.select(
        "row.doc_id", "domain", "row.lang", "row.source", "epoch", "row.n_tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow/block rules to each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_dataframe(spark, URL_RULES, URL_RULE_SCHEMA),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, based on the CRC32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
