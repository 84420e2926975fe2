"""Score documents with a context-mixing language model and a word unigram baseline.

Training reads every text in full. Words and bigrams are counted exactly, in shards whose number grows with the
corpus; duplicate bigrams are pre-aggregated before the shuffle. The mixer is then trained online in a single pass,
with the data split into rounds by hash. Scoring routes each text's bigrams to the shards that hold their contexts
and sums the costs per row. Shards skewed by a very frequent word are split across several tasks.
Scores are independent of shard size, partitioning and core count.

Both models lowercase A-Z, tokenize on ASCII whitespace, and append one end token. A null text is treated as
empty and costs only the end token, and long texts are never truncated. Each input row is scored independently,
including duplicates. Empty input returns no rows, and a model trained on empty input costs eight bits per byte.
Extra columns are ignored regardless of their names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    left,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from clerkwork.functions.numbers import integer_array, integer_divide
from clerkwork.llm.batches import (
    MB,
    split_by_text_size,
    iter_groups,
    sizes_to_offsets,
    release_freed_memory,
)
from clerkwork.llm.context_mixing import (
    COST_UNIT,
    Mixer,
    Shard,
    choose_table_bits,
    compute_table_predictions,
)
from clerkwork.llm.tables import doc_id, stored, text_or_empty
from clerkwork.llm.word_pairs import (
    HEAD,
    LONG,
    TAIL,
    Pairs,
    Placement,
    dictionary_encode_strings,
    dictionary_encode_words,
    compress_int_arrays,
    decompress_int_arrays,
    whole_word_byte_lengths,
)
from clerkwork.schemas import BIGINT, BINARY, INT, build_schema, select_fields
from clerkwork.session import temporary_settings

# Target number of training tokens per shard of each kind. A task holds one shard in memory at a time.
SHARD_TOKENS = 3_000_000
TRAINING_ROUNDS = 8

# Frequent prefixes are estimated from a count-weighted sample of words. They only determine which shard and
# training round a count is assigned to; no counts are dropped.
FREQUENT_PREFIXES = 1 << 15
_DRAWN_WORDS = 1 << 16
_DRAWN_CHARACTERS = 64

_TEXT_BYTES = 8 * MB
_PAIRS_IN_MEMORY = 1 << 22
_SLICE_CELLS = 1 << 18
# Each counting task emits a full table, so give it enough shards to amortize that cost.
_SHARDS_PER_TABLE = 16
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BYTES)}

# When scoring, a pack's owner indices are relative to ``first_row``. One extra row per batch lists its document IDs.
_PACK_SCHEMA = build_schema(
    task=INT, shard=BIGINT, pack=BINARY, first_row=BIGINT, doc_ids=ArrayType(BIGINT)
)
_SUM_COLUMNS = ["n_tokens", "n_known", "n_bytes", "log_counts", "bits"]
_PARTIAL_SCORE_SCHEMA = select_fields(_PACK_SCHEMA, "first_row", "doc_ids", "pack")
_TOTALS_SCHEMA = build_schema(doc_id=BIGINT, **dict.fromkeys(_SUM_COLUMNS, BIGINT))
# Like costs, logarithms are shuffled as fixed-point integers, which are compact and sum exactly in any order.
_LOG_UNIT = 2**-32

Batches = Iterator[pa.RecordBatch]
CountBatches = Iterator[tuple[pa.Array, np.ndarray]]


class CorpusStats(NamedTuple):
    """Corpus statistics shared by all tasks. ``heads`` is sorted and has at most 256 counts per frequent prefix.

    ``predictions`` holds the byte-context prediction table as compressed slices.
    """

    placement: Placement
    table_bits: list[int]
    heads: Broadcast | None = None
    predictions: Broadcast | None = None

    def merged(self, kind: int, parts: list[Pairs]) -> tuple[Pairs, list[np.ndarray]]:
        """Merge ``parts``. A head is predicted against all others, so head shards include even heads with no pairs."""
        return Pairs.merged(parts, *(self.heads.value[:1] if kind == HEAD else []))

    def shard(self, kind: int, pairs: Pairs) -> Shard:
        skip_lengths = (
            self.placement.head_lengths(pairs.strings)
            if kind == TAIL
            else np.zeros(len(pairs.strings), np.int8)
        )
        return Shard(pairs, skip_lengths, self.table_bits)

    def totals(self, kind: int, pairs: Pairs) -> np.ndarray:
        """Return the corpus-wide count of each string. Only heads span multiple shards."""
        if kind != HEAD:
            return pairs.string_totals()
        heads, counts = self.heads.value
        if pairs.strings is heads:
            return counts.to_numpy()
        return counts.take(pc.index_in(pairs.strings, heads)).fill_null(0).to_numpy()

    def table(self) -> np.ndarray:
        return np.concatenate(
            [
                np.frombuffer(zstandard.decompress(part), np.int8)
                for part in self.predictions.value
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` (``word, count``) and ``shards`` are DataFrames that grow with the corpus.

    ``tasks`` holds the number of tasks assigned to each shard.
    """

    shared: CorpusStats
    mixer: Mixer
    vocabulary: DataFrame
    shards: DataFrame
    tasks: np.ndarray
    n_tokens: int
    n_types: int


def train_language_model(
    docs: DataFrame, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train a language model on the ``text`` column of ``docs``."""
    texts = docs.select(text_or_empty().alias("text"))
    sc = docs.sparkSession.sparkContext
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        word_counts = texts.mapInArrow(_count_words, "word string, count long")
        vocabulary = stored(
            word_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
        )
        n_types, n_tokens = vocabulary.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        placement, tasks_per_shard = _place(vocabulary, n_tokens, shard_tokens)
        shards = _count_pairs(texts, placement, tasks_per_shard)

        coded_shards = shards.where(col("shard") < LONG * placement.width)
        shared = CorpusStats(placement, choose_table_bits(n_tokens))
        scoring_predictions, training_predictions = map(
            sc.broadcast, _compute_byte_predictions(coded_shards, shared)
        )
        shared = shared._replace(
            heads=sc.broadcast(_collect_head_counts(shards, placement.width))
        )
        mixer = _train_mixer(
            coded_shards, shared._replace(predictions=training_predictions)
        )
        training_predictions.unpersist()
    return LanguageModel(
        shared._replace(predictions=scoring_predictions),
        mixer,
        vocabulary,
        shards,
        tasks_per_shard,
        n_tokens,
        n_types,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, copies: int = 1
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and:

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them were seen in training;
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing;
    - ``score``, ``bits`` and ``bits_per_byte``: the context-mixing model's log10 probability and cost.

    To score a corpus N times larger than the training corpus, set ``copies`` to N to replicate shards and spread the load.
    """
    # Sort so that row numbering is deterministic across task retries.
    texts = docs.select(doc_id(), text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    first_task = sizes_to_offsets(model.tasks * copies)
    start_task, end_task = (
        get(integer_array(first_task), col("shard").cast(INT) + offset)
        for offset in (0, 1)
    )
    model_packs = model.shards.withColumn(
        "task", explode(sequence(start_task, end_task - 1).cast(ArrayType(INT)))
    )
    query_packs = texts.mapInArrow(
        partial(_route_to_shards, model.shared.placement, first_task), _PACK_SCHEMA
    )
    all_packs = model_packs.select(*_PACK_SCHEMA.names).union(query_packs)
    partitioned_packs = _repartition_packs(
        all_packs, "task", first_task[LONG * model.shared.placement.width]
    )
    partial_scores = partitioned_packs.mapInArrow(
        partial(_score_partition, model.shared, model.mixer), _PARTIAL_SCORE_SCHEMA
    )
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        by_batch = partial_scores.repartition("first_row").sortWithinPartitions(
            "first_row", col("doc_ids").isNull()
        )
        totals = stored(
            by_batch.mapInArrow(_sum_partial_scores, _TOTALS_SCHEMA), "scores"
        )
    totals = totals.withColumns(
        {"log_counts": col("log_counts") * _LOG_UNIT, "bits": col("bits") * COST_UNIT}
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (
            col("log_counts")
            - col("n_tokens") * log10(model.n_tokens + model.n_types + 1)
        ).alias("base_score"),
        (col("bits") * -log10(2)).alias("score"),
        "bits",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _place(
    vocabulary: DataFrame, n_tokens: int, shard_tokens: int
) -> tuple[Placement, np.ndarray]:
    """Plan shards and their task counts. Priority sampling also finds prefixes shared only by rare words, like URLs."""
    priority = col("count") * 2.0**53 / (shiftrightunsigned(xxhash64("word"), 11) + 1)
    ranked = vocabulary.select(
        left("word", lit(_DRAWN_CHARACTERS)).alias("word"),
        "count",
        priority.alias("rank"),
    )
    sample = ranked.orderBy(desc("rank"), "word").limit(_DRAWN_WORDS).toArrow()
    words = sample["word"].combine_chunks()
    counts = sample["count"].to_numpy()
    priority_threshold = (
        int(pc.min(sample["rank"]).as_py()) if len(sample) == _DRAWN_WORDS else 0
    )
    width = TRAINING_ROUNDS * max(1, ceil(n_tokens / (TRAINING_ROUNDS * shard_tokens)))
    placement = Placement.for_words(
        words, np.maximum(counts, priority_threshold), FREQUENT_PREFIXES, width
    )
    return placement, 1 + (placement.loads(words, counts) // shard_tokens).astype(
        np.int64
    )


def _count_pairs(
    texts: DataFrame, placement: Placement, tasks_per_shard: np.ndarray
) -> DataFrame:
    """Count pairs into one pack per shard, partitioned by training round. Skewed shards aggregate in two stages."""
    packs = texts.mapInArrow(
        partial(_route_to_shards, placement, sizes_to_offsets(tasks_per_shard)),
        _PACK_SCHEMA,
    )
    packs = _repartition_packs(
        packs, "task", tasks_per_shard[: LONG * placement.width].sum()
    ).mapInArrow(_merge_shard_packs, _PACK_SCHEMA)
    if tasks_per_shard.max() > 1:
        packs = _repartition_packs(packs, "shard", LONG * placement.width).mapInArrow(
            _merge_shard_packs, _PACK_SCHEMA
        )
    training_round = integer_divide(
        col("shard") % placement.width * TRAINING_ROUNDS, placement.width
    )
    return stored(
        packs.withColumn("lesson", training_round),
        "word-pairs",
        partition_by=["lesson"],
    )


def _repartition_packs(packs: DataFrame, id_column: str, partitions: int) -> DataFrame:
    """Give each ``id_column`` value of the coded shards its own partition. The cheap long-word shards share them."""
    repartitioned = packs.repartitionById(
        int(partitions), (col(id_column) % int(partitions)).cast(INT)
    )
    return repartitioned.sortWithinPartitions("shard", "first_row")


def _coalesce_shards(shards: DataFrame, width: int) -> DataFrame:
    return shards.coalesce(
        max(
            shards.sparkSession.sparkContext.defaultParallelism,
            width // _SHARDS_PER_TABLE,
        )
    )


def _collect_head_counts(shards: DataFrame, width: int) -> tuple[pa.Array, pa.Array]:
    def count_heads(batches: Batches) -> Batches:
        shard_pairs = (Pairs.unpack(row["pack"]) for row in _rows(batches))
        for heads, counts in _combine_counts(
            (pairs.strings, pairs.string_totals()) for pairs in shard_pairs
        ):
            yield pa.record_batch({"head": heads, "count": counts})

    head_shards = _coalesce_shards(shards.where(col("shard") < width), width)
    head_counts = (
        head_shards.mapInArrow(count_heads, "head binary, count long")
        .groupBy("head")
        .sum("count")
        .toArrow()
    )
    return tuple(
        column.combine_chunks() for column in head_counts.sort_by("head").columns
    )


def _compute_byte_predictions(
    shards: DataFrame, shared: CorpusStats
) -> list[list[bytes]]:
    """Return two sliced byte-context prediction tables: one for scoring and a leave-one-out one for training."""
    width = shared.placement.width
    n_cells = sum(1 << bits for bits in shared.table_bits)
    slice_starts = list(range(0, n_cells, _SLICE_CELLS))

    def encode_predictions(counts: np.ndarray) -> list[bytes]:
        return [
            zstandard.compress(compute_table_predictions(counts, left_out).tobytes())
            for left_out in (0, 1)
        ]

    def aggregate_slices(batches: Batches) -> Batches:
        for group in iter_groups(batches, "start"):
            counts = 0
            for row in _rows(group):
                counts = counts + np.frombuffer(
                    zstandard.decompress(row["counts"]), np.int64
                )
            yield pa.record_batch(
                {"start": [row["start"]], "predictions": [encode_predictions(counts)]}
            )

    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    partial_counts = _coalesce_shards(shards, width).mapInArrow(
        partial(_count_bytes, shared), "start long, counts binary"
    )
    partial_counts = partial_counts.repartition(
        min(parallelism, len(slice_starts)), "start"
    ).sortWithinPartitions("start")
    predictions_by_start = dict(
        partial_counts.mapInArrow(
            aggregate_slices, "start long, predictions array<binary>"
        ).collect()
    )
    slice_predictions = [
        predictions_by_start.get(start)
        or encode_predictions(np.zeros(min(_SLICE_CELLS, n_cells - start)))
        for start in slice_starts
    ]
    return [list(map(bytes, table)) for table in zip(*slice_predictions, strict=True)]


def _count_bytes(shared: CorpusStats, batches: Batches) -> Batches:
    """Yield a task's count table in slices. No cell exceeds the bytes read, so uint32 is safe while that total fits."""
    release_freed_memory()
    table = np.zeros(sum(1 << bits for bits in shared.table_bits), np.uint32)
    n_bytes = 0
    for row in _rows(batches):
        pairs = Pairs.unpack(row["pack"])
        n_bytes += int(
            pairs.string_totals() @ pc.binary_length(pairs.strings).to_numpy()
        )
        if n_bytes > np.iinfo(table.dtype).max:
            table = table.astype(np.int64)
        shared.shard(row["shard"] // shared.placement.width, pairs).count_bytes(table)
    for start in range(0, len(table), _SLICE_CELLS):
        counts = zstandard.compress(
            table[start : start + _SLICE_CELLS].astype(np.int64).tobytes(), 1
        )
        yield pa.record_batch({"start": [start], "counts": [counts]})


def _train_mixer(shards: DataFrame, shared: CorpusStats) -> Mixer:
    mixer = Mixer()
    for training_round in range(TRAINING_ROUNDS):
        round_shards = shards.where(col("lesson") == training_round)
        partial_sums = round_shards.mapInArrow(
            partial(_train_on_partition, shared, mixer), "at long, sum double"
        )
        indices, sums = (
            column.to_numpy()
            for column in partial_sums.groupBy("at").sum("sum").toArrow().columns
        )
        mixer = mixer.taught(
            np.bincount(indices, sums, sum(field.size for field in mixer))
        )
    return mixer


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts for a partition. The end token is counted as the empty string."""

    def iter_batch_counts() -> CountBatches:
        for batch in split_by_text_size(batches, _TEXT_BYTES):
            words, tokens, _ = dictionary_encode_words(batch["text"])
            yield pa.concat_arrays([words, pa.array([b""])]), np.append(
                np.bincount(tokens), len(batch)
            )

    for words, counts in _combine_counts(iter_batch_counts()):
        yield pa.record_batch({"word": words.view(pa.string()), "count": counts})


def _combine_counts(partial_counts: CountBatches) -> CountBatches:
    """Sum counts per string before the shuffle (map-side combine), flushing whenever the buffer fills a batch."""
    buffer = None
    for strings, counts in partial_counts:
        if buffer:
            strings, indices = dictionary_encode_strings(
                pa.concat_arrays([buffer[0], strings])
            )
            counts = np.bincount(indices, np.append(buffer[1], counts)).astype(np.int64)
        buffer = strings, counts
        if strings.nbytes >= _TEXT_BYTES:
            yield buffer
            buffer = None
    if buffer:
        yield buffer


def _route_to_shards(
    placement: Placement, first_task: np.ndarray, batches: Batches
) -> Batches:
    """Pack each batch's pairs by shard and assign tasks. Batches with ``doc_id`` are for scoring, others for counting."""
    partition_id = TaskContext.get().partitionId()
    schema = to_arrow_schema(_PACK_SCHEMA)
    first_row = partition_id << 33
    for round_robin_index, batch in enumerate(
        split_by_text_size(batches, _TEXT_BYTES + MB), partition_id
    ):
        is_scoring, rows = "doc_id" in batch.schema.names, []
        for shard, pairs in placement.deal(batch["text"], is_scoring):
            task = first_task[shard] + round_robin_index % (
                first_task[shard + 1] - first_task[shard]
            )
            rows.append({"task": task, "shard": shard, "pack": pairs.pack()})
        if is_scoring:
            rows.append(
                {
                    "task": round_robin_index % first_task[-1],
                    "shard": -1,
                    "doc_ids": batch["doc_id"].to_pylist(),
                }
            )
        yield pa.RecordBatch.from_pylist(
            [row | {"first_row": first_row} if is_scoring else row for row in rows],
            schema,
        )
        first_row += len(batch)


def _merge_shard_packs(batches: Batches) -> Batches:
    """Merge each shard's packs into one. A shard with a single pack is passed through unchanged."""
    for group in iter_groups(batches, "shard"):
        rows = _rows(group)
        row, second_row = next(rows), next(rows, None)
        if second_row:
            merged = []
            for _, parts in _portions(chain([row, second_row], rows)):
                merged = [Pairs.merged([*merged, *parts])[0]]
            row["pack"] = merged.pop().pack()
        yield pa.RecordBatch.from_pylist([row], to_arrow_schema(_PACK_SCHEMA))


def _portions(rows: Iterable[dict]) -> Iterator[tuple[list[dict], list[Pairs]]]:
    """Yield rows and their unpacked pairs in chunks sized to fit in memory."""
    buffered_rows, parts, size = [], [], 0
    for row in rows:
        parts.append(Pairs.unpack(row.pop("pack")))
        buffered_rows.append(row)
        size += len(parts[-1].counts) + len(parts[-1].owners) // 8
        if size >= _PAIRS_IN_MEMORY:
            yield buffered_rows, parts
            buffered_rows, parts, size = [], [], 0
    if buffered_rows:
        yield buffered_rows, parts


def _train_on_partition(shared: CorpusStats, mixer: Mixer, batches: Batches) -> Batches:
    for row in _rows(batches):
        kind = row["shard"] // shared.placement.width
        pairs = Pairs.unpack(row["pack"])
        if kind == HEAD:
            pairs = pairs.among(shared.heads.value[0])
        sums = mixer.study(
            shared.shard(kind, pairs).bits(
                shared.table(), shared.totals(kind, pairs), left_out=1
            )
        )
        yield pa.record_batch({"at": np.flatnonzero(sums), "sum": sums[sums != 0]})


def _score_partition(shared: CorpusStats, mixer: Mixer, batches: Batches) -> Batches:
    """Yield one row of partial scores per shard and text batch. A shard's training counts, if any, must come first."""
    schema = to_arrow_schema(_PARTIAL_SCORE_SCHEMA)
    for group in iter_groups(batches, "shard"):
        rows = _rows(group)
        first = next(rows)
        if first["shard"] < 0:
            yield from (
                pa.RecordBatch.from_pylist([row], schema)
                for row in chain([first], rows)
            )
            continue
        model_pairs = (
            [Pairs.unpack(first["pack"])] if first["first_row"] is None else []
        )
        for query_rows, query_pairs in _portions(
            rows if model_pairs else chain([first], rows)
        ):
            partial_scores = _compute_partial_scores(
                shared,
                mixer,
                first["shard"] // shared.placement.width,
                model_pairs,
                query_pairs,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    row | {"pack": scores}
                    for row, scores in zip(query_rows, partial_scores)
                ],
                schema,
            )


def _compute_partial_scores(
    shared: CorpusStats,
    mixer: Mixer,
    kind: int,
    model_pairs: list[Pairs],
    query_pairs: list[Pairs],
) -> Iterator[bytes]:
    """Yield the compressed per-document partial sums for each part in ``query_pairs``."""
    pairs, indices_by_part = shared.merged(
        kind,
        [
            *model_pairs,
            *(part._replace(counts=0 * part.counts) for part in query_pairs),
        ],
    )
    totals = shared.totals(kind, pairs)
    byte_lengths = whole_word_byte_lengths(pairs.strings)
    bits = np.zeros(len(pairs.counts))
    if kind != LONG:
        bits = (
            mixer.costs(
                shared.shard(kind, pairs).bits(shared.table(), totals), len(bits)
            )
            / COST_UNIT
        )
    word_counts = totals * (byte_lengths > 0)
    string_metrics = np.column_stack(
        [
            byte_lengths > 0,
            word_counts > 0,
            byte_lengths,
            np.log10(word_counts + 1) / _LOG_UNIT,
        ]
    )
    for part, pair_indices in zip(
        query_pairs, indices_by_part[len(model_pairs) :], strict=True
    ):
        doc_indices, occurrences = part.owners.astype(np.intp), pair_indices.astype(
            np.intp
        ).repeat(part.counts)
        unique_doc_indices = np.flatnonzero(np.bincount(doc_indices))
        metrics = *string_metrics.take(pairs.string.take(occurrences), 0).T, bits.take(
            occurrences
        )
        sums = (
            np.rint(np.bincount(doc_indices, metric)[unique_doc_indices]).astype(
                np.int64
            )
            for metric in metrics
        )
        yield compress_int_arrays([np.diff(unique_doc_indices, prepend=0), *sums])


def _sum_partial_scores(batches: Batches) -> Batches:
    """Sum partial scores per document. Each text batch's ``doc_ids`` row must precede its partial scores."""
    for group in iter_groups(batches, "first_row"):
        rows = _rows(group)
        doc_ids = pa.array(next(rows)["doc_ids"], pa.int64())
        totals = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
        for row in rows:
            index_deltas, *sums = decompress_int_arrays(row["pack"])
            totals[:, np.cumsum(index_deltas)] += sums
        yield pa.record_batch([doc_ids, *totals], _TOTALS_SCHEMA.names)
