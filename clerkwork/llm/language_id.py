"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016). It is trained
with numpy in a single task, on a bounded sample of labelled rows; inference on whole texts is distributed.

Embeddings are initialized to zero, so subwords unseen in training push predictions towards the uniform
distribution. The softmax temperature depends on text length and is calibrated on held-out sample rows.
A text is rejected if the calibrated probability of its top language is too low. Null texts and texts without
letters are labelled ``und`` with score 0 and rejected, as are all texts if no labelled training text had letters.
Ties are broken by language name, and duplicate rows each get a prediction. Texts are never truncated.
Empty input produces empty output, and extra input columns never cause name collisions.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from clerkwork.llm.batches import (
    MB,
    split_by_text_size,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from clerkwork.llm.tables import doc_id, row_struct, text_or_empty
from clerkwork.operators.columns import evaluate_once

UNDETERMINED = "und"
MIN_SCORE = 0.6

# Approximate size of the training sample, split equally across languages, and a hard limit on its row count.
SAMPLE_BYTES = 16 * MB
SAMPLE_ROWS = 100_000

# Number of passes over the training words. Small samples get extra epochs to reach the minimum step count.
EPOCHS = 1
_MIN_TRAINING_STEPS = 1500

_NUM_HASH_BUCKETS = 1 << 18
_EMBEDDING_DIM = 16
_SUBWORD_BYTES = (1, 2, 3, 4, 5)
_SUBWORD_MASKS = np.array([(1 << 8 * size) - 1 for size in _SUBWORD_BYTES], np.uint64)
_CHUNK_SIZE = 1 << 14
_STEP_EXAMPLES = 32
_LONGEST_EXAMPLE = 48
_LEARNING_RATE = 0.5
_CALIBRATION_EXAMPLES = 4000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that scales the logits of a text with n subwords by ``sharpness * n / (n + half_length)``."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(
        self, embedding_sums: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Compute language probabilities from each text's summed embeddings."""
        scale = self.sharpness / np.maximum(n_subwords + self.half_length, 1)
        return _softmax(embedding_sums * scale[:, None] @ self.output)


def train_language_identifier(
    docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    epochs: int = EPOCHS,
) -> LanguageIdentifier:
    """Train a model on the ``text`` and ``lang`` columns, using a deduplicated sample selected by text hash."""
    labelled = (
        docs.select(col("lang").cast("string"), "text").where(has_letter()).dropna()
    )
    text_bytes = octet_length("text")
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.sum(text_bytes), F.count("*"), F.min(_uniform_hash(seed)))
        .limit(sample_rows)
        .collect()
    )
    if not lang_stats:
        return LanguageIdentifier(
            [], np.empty((0, _EMBEDDING_DIM)), np.empty((_EMBEDDING_DIM, 0))
        )
    fractions = {
        lang: max(
            min_hash,
            min(sample_bytes / n_bytes, sample_rows / n_rows) / len(lang_stats),
        )
        for lang, n_bytes, n_rows, min_hash in lang_stats
    }
    fraction_map = create_map(
        *(lit(item) for pair in fractions.items() for item in pair)
    ).cast("map<string, double>")
    sample = labelled.where(_uniform_hash(seed) <= fraction_map[col("lang")]).distinct()
    sample = sample.orderBy(
        _uniform_hash(seed) / fraction_map[col("lang")], "lang"
    ).limit(sample_rows)
    model_row = (
        sample.coalesce(1)
        .mapInArrow(partial(_fit_on_executor, seed, epochs), "model binary")
        .first()
    )
    return LanguageIdentifier(**pickle.loads(zstandard.decompress(model_row["model"])))


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its ``score`` and ``accepted`` for each input row."""
    predictions = docs.select(
        doc_id(), _prediction_column(docs, model).alias("best")
    ).select("doc_id", "best.*")
    return predictions.withColumn("accepted", _is_accepted(col("score"), min_score))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = MIN_SCORE,
    fill_lang: bool = False,
) -> DataFrame:
    """Return the accepted rows of ``docs`` with all columns. ``fill_lang`` fills a null ``lang`` with the prediction."""
    scored = evaluate_once(
        docs.select(row_struct(), "text"), "best", _prediction_column(docs, model)
    )
    if fill_lang:
        lang = coalesce(col("row.lang").cast("string"), "best.lang_pred")
        scored = scored.withColumn("row", col("row").withField("lang", lang))
    return scored.where(_is_accepted(col("best.score"), min_score)).select("row.*")


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def sample_training_spans(
    word_offsets: np.ndarray,
    n_words: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Split all texts into variable-length spans and return one epoch of shuffled ``word offset, length, label`` rows.

    Spans from rarer languages are oversampled to balance the classes.
    """
    bounds = sizes_to_offsets(n_words)
    split_points = sizes_to_offsets(
        _sample_span_lengths(rng, bounds[-1], _LONGEST_EXAMPLE)
    )
    split_points = np.union1d(split_points[split_points < bounds[-1]], bounds)
    text_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
    spans = np.column_stack(
        [
            word_offsets[text_indices] + split_points[:-1] - bounds[text_indices],
            np.diff(split_points),
            labels[text_indices],
        ]
    )
    spans_by_language = [
        rng.permutation(spans[spans[:, 2] == label]) for label in np.unique(labels)
    ]
    max_spans = max(map(len, spans_by_language))
    return rng.permutation(
        np.concatenate(
            [np.resize(lang_spans, (max_spans, 3)) for lang_spans in spans_by_language]
        )
    )


def _sample_span_lengths(
    rng: np.random.Generator, count: int, max_length: int
) -> np.ndarray:
    return np.exp(rng.uniform(0, np.log(max_length), count)).astype(np.int64)


def _is_accepted(score: Column, min_score: float) -> Column:
    return (score > 0) & (score >= min_score)


def _uniform_hash(seed: int) -> Column:
    return (pmod(xxhash64(lit(seed), "text"), lit(1 << 40)) + 1) / float(1 << 40)


def _prediction_column(docs: DataFrame, model: LanguageIdentifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = split_by_text_size([pa.record_batch({"text": texts})], 4 * MB)
        return pa.concat_arrays(
            [
                _predict(LanguageIdentifier(**broadcast_model.value), chunk["text"])
                for chunk in chunks
            ]
        )

    return predict(text_or_empty())


class _TokenizedTexts:
    """Texts encoded as sequences of vocabulary ids, with the hashed subwords of each vocabulary word."""

    def __init__(self, texts: pa.Array):
        words, text_indices = split_words(texts)
        words = words.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\p{L}\p{M}]+", ""
        )
        is_word = pc.match_substring_regex(words.dictionary, r"\p{L}")
        normalized = pc.if_else(is_word, normalized, None).dictionary_encode()
        sequence = normalized.indices.take(words.indices)
        self.sequence = sequence.drop_null().to_numpy()
        self.n_words = np.bincount(
            text_indices[sequence.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(texts),
        )

        data, offsets = flat_bytes(
            pc.binary_join_element_wise("<", normalized.dictionary, ">", "")
        )
        packed = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        buckets = np.empty((len(data), len(_SUBWORD_BYTES)), np.int32)
        for start in range(0, len(data), _CHUNK_SIZE):
            buckets[start : start + _CHUNK_SIZE] = (
                splitmix64(packed[start : start + _CHUNK_SIZE, None] & _SUBWORD_MASKS)
                % _NUM_HASH_BUCKETS
            )
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        self.subwords = buckets[remaining_bytes[:, None] >= _SUBWORD_BYTES]
        self.n_subwords = np.maximum(
            np.diff(offsets)[:, None] - _SUBWORD_BYTES + 1, 0
        ).sum(axis=1)
        self._first_subword = sizes_to_offsets(self.n_subwords)

    def subwords_of(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subwords of the given non-empty spans, and the subword count of each span."""
        word_ids = self.sequence[concat_ranges(starts, sizes)]
        counts = self.n_subwords[word_ids]
        return self.subwords[
            concat_ranges(self._first_subword[word_ids], counts)
        ], _segment_sum(counts, sizes)


def _predict(model: LanguageIdentifier, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    tokens = _TokenizedTexts(texts)
    has_words = tokens.n_words > 0
    if model.languages and has_words.any():
        word_sums = _sum_embeddings(
            model.embeddings, tokens.subwords, tokens.n_subwords
        )
        text_sums = _sum_embeddings(
            word_sums, tokens.sequence, tokens.n_words[has_words]
        )
        probabilities = model.probabilities(
            text_sums,
            _segment_sum(tokens.n_subwords[tokens.sequence], tokens.n_words[has_words]),
        )
        labels[has_words], scores[has_words] = np.array(model.languages)[
            probabilities.argmax(1)
        ], probabilities.max(1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _fit_on_executor(
    seed: int, epochs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on an executor, so that only the fixed-size model, not the sample, is collected to the driver."""
    sample = pa.concat_batches(list(batches))
    model = _fit(
        sample["text"], sample["lang"].to_pylist(), epochs, np.random.default_rng(seed)
    )
    yield pa.record_batch({"model": [zstandard.compress(pickle.dumps(vars(model)))]})


def _fit(
    texts: pa.Array, langs: list[str], epochs: int, rng: np.random.Generator
) -> LanguageIdentifier:
    tokens = _TokenizedTexts(texts)
    nonempty_rows = np.flatnonzero(tokens.n_words)
    languages, labels = np.unique(
        np.array(langs, str)[nonempty_rows], return_inverse=True
    )
    embeddings = np.zeros((_NUM_HASH_BUCKETS, _EMBEDDING_DIM), np.float32)
    output = rng.normal(0, 1, (_EMBEDDING_DIM, len(languages))).astype(np.float32)
    model = LanguageIdentifier(languages.tolist(), embeddings, output)
    if not len(nonempty_rows):
        return model
    word_offsets = sizes_to_offsets(tokens.n_words)[nonempty_rows]
    n_words = tokens.n_words[nonempty_rows]

    def sample_examples(
        pool: np.ndarray, count: int, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample variable-length word spans at random offsets, giving each language equal probability."""
        weights = 1 / np.bincount(labels[pool])[labels[pool]]
        rows = rng.choice(pool, count, p=weights / weights.sum())
        sizes = np.minimum(_sample_span_lengths(rng, count, max_length), n_words[rows])
        return (
            word_offsets[rows] + rng.integers(n_words[rows] - sizes + 1),
            sizes,
            labels[rows],
        )

    rank_in_language = (
        np.argsort(np.argsort(labels, kind="stable"))
        - sizes_to_offsets(np.bincount(labels))[labels]
    )
    held_out = rank_in_language % 8 == 7
    epoch_spans, n_spans = [], 0
    while len(epoch_spans) < epochs or n_spans < _MIN_TRAINING_STEPS * _STEP_EXAMPLES:
        epoch_spans.append(
            sample_training_spans(
                word_offsets[~held_out], n_words[~held_out], labels[~held_out], rng
            )
        )
        n_spans += len(epoch_spans[-1])
    minibatches = np.array_split(
        np.concatenate(epoch_spans).T, n_spans // _STEP_EXAMPLES, axis=1
    )
    for step, (starts, sizes, targets) in enumerate(minibatches):
        subwords, counts = tokens.subwords_of(starts, sizes)
        hidden = _sum_embeddings(embeddings, subwords, counts) / counts[:, None].astype(
            np.float32
        )
        error = _softmax(hidden @ output)
        error[np.arange(len(targets)), targets] -= 1
        error *= _LEARNING_RATE * (1 - step / len(minibatches))
        embedding_updates = np.repeat(
            error @ output.T / counts[:, None].astype(np.float32), counts, axis=0
        )
        flat_indices = subwords[:, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.subtract.at(
            embeddings.ravel(), flat_indices.ravel(), embedding_updates.ravel()
        )
        output -= hidden.T @ error / _STEP_EXAMPLES

    if not held_out.any():
        return model
    starts, sizes, targets = sample_examples(
        np.flatnonzero(held_out), _CALIBRATION_EXAMPLES, 4 * _LONGEST_EXAMPLE
    )
    subwords, counts = tokens.subwords_of(starts, sizes)
    embedding_sums = _sum_embeddings(embeddings, subwords, counts)

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -np.log(
            candidate.probabilities(embedding_sums, counts)[
                np.arange(len(targets)), targets
            ]
            + 1e-9
        ).mean()

    temperature_grid = product(
        np.geomspace(0.25, 4, 13).tolist(), (0.0, 5.0, 15.0, 50.0, 150.0)
    )
    return min(
        (
            LanguageIdentifier(model.languages, embeddings, output, *params)
            for params in temperature_grid
        ),
        key=log_loss,
    )


def _segment_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes_to_offsets(sizes)[:-1], axis=0)


def _sum_embeddings(
    table: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` for each non-empty span of ``indices``, in cache-sized chunks."""
    sums = np.zeros((len(sizes), table.shape[1]), np.float32)
    offsets = sizes_to_offsets(sizes)
    for start in range(0, len(indices), _CHUNK_SIZE):
        rows = table.take(indices[start : start + _CHUNK_SIZE], axis=0)
        first, stop = np.searchsorted(offsets, [start + 1, start + len(rows)])
        sums[first - 1 : stop] += np.add.reduceat(
            rows, np.maximum(offsets[first - 1 : stop] - start, 0), axis=0
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
