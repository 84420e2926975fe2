import random
import tracemalloc
from collections import Counter
from math import exp, log, log2, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from clerkwork.llm import context_mixing, lm_scoring, word_pairs
from clerkwork.llm.context_mixing import HASH_FACTOR, Mixer, Shard
from clerkwork.llm.lm_scoring import score_documents, train_language_model
from clerkwork.llm.queries import language_model_scores
from clerkwork.llm.word_pairs import Pairs
from tests.llm.corpora import make_documents_df, random_text, tokenize
from tests.support import assert_rows_equal

RNG = random.Random(1)
TRAINING_ROWS = [
    *((doc_id, random_text(RNG, 300)) for doc_id in range(100)),
    (100, None),
]
TRAINING_ROWS += [(101, "Z" * 100 + " " + "z" * 32 + "ka")]
UNSEEN_TEXT = random_text(RNG, 400)
ROWS_TO_SCORE = [
    *[
        (1, UNSEEN_TEXT),
        (2, UNSEEN_TEXT.upper().replace(" ", " \n\t")),
        (3, UNSEEN_TEXT[::-1]),
        (4, random_text(RNG, 400, "bb")),
    ],
    *[
        (5, None),
        (6, ""),
        (7, " \r\n"),
        (8, "z" * 100),
        (8, "z" * 100),
        (None, "ka É"),
        (9, random_text(RNG, 100_000)),
    ],
    *[
        (10, TRAINING_ROWS[0][1]),
        (
            11,
            " ".join("z" * size for size in (30, 31, 32, 33, 62, 63, 64))
            + " \0 "
            + "я" * 40,
        ),
    ],
]


@pytest.fixture(scope="module", autouse=True)
def few_frequent_prefixes():
    """Lower FREQUENT_PREFIXES so that words in a small corpus also have tails."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "FREQUENT_PREFIXES", 300)
        yield


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TRAINING_ROWS))


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_documents(make_documents_df(spark, ROWS_TO_SCORE), model).collect()


def expected_baseline_scores(
    training_texts: list[str], texts_to_score: list[str]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), " "]
    )
    freqs_by_doc = [
        [counts[token] for token in [*tokenize(text), " "]] for text in texts_to_score
    ]
    smoothed_total = counts.total() + len(counts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            round(sum(log10((n + 1) / (smoothed_total + 1)) for n in freqs), 4),
        )
        for freqs in freqs_by_doc
    ]


def iter_bit_contexts(text: str | None, table_bits: list[int]):
    """Yield each bit of a text with its four contexts, its byte's offset in the chunk and the previous byte."""
    words = [f"{word} ".encode() for word in [*tokenize(text), ""]]
    chunk_starts = (
        (word, start) for word in words for start in [0, *range(32, len(word), 31)]
    )
    chunks = [
        b"\t" + word[start : start + 31] if start else word[:32]
        for word, start in chunk_starts
    ]
    for prev_chunk, chunk in zip([b" ", *chunks], chunks):
        for offset, value in enumerate(chunk):
            history = (prev_chunk + chunk[:offset])[-4:]
            hashes = [
                int.from_bytes(history[-length:]) * HASH_FACTOR % 2**32
                for length in (2, 4)
            ]
            for bit_index in range(8):
                bit_prefix, bit = divmod(256 + value >> 7 - bit_index, 2)
                slots = [
                    hash_value >> 33 - n_bits ^ bit_prefix
                    for hash_value, n_bits in zip(hashes, table_bits)
                ]
                contexts = [
                    *enumerate(slots),
                    (chunk[:offset], bit_prefix),
                    (prev_chunk, chunk[:offset], bit_prefix),
                ]
                yield bit, contexts, offset, history[-1]


def test_unigram_baseline_matches_brute_force_for_common_rare_and_long_words(scores):
    expected = expected_baseline_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in ROWS_TO_SCORE]
    )
    actual = [(*row[:3], round(row.base_score, 4)) for row in scores]
    assert_rows_equal(
        actual,
        [(doc_id, *values) for (doc_id, _), values in zip(ROWS_TO_SCORE, expected)],
    )


def test_score_matches_bit_by_bit_context_mixing(model, scores):
    table_bits, (weights, _, outcomes) = model.shared.table_bits, model.mixer
    counts = Counter(
        (key, bit)
        for _, text in TRAINING_ROWS
        for bit, keys, *_ in iter_bit_contexts(text, table_bits)
        for key in keys
    )

    def compute_bit_cost(bit, contexts, offset, prev_byte):
        context_counts = [(counts[key, bit], counts[key, 1 - bit]) for key in contexts]
        gate = min(offset, 3)
        for n_same, n_opposite in context_counts[2:]:
            gate = (
                gate * 12
                + 2 * min(5, (n_same + n_opposite).bit_length())
                + (0 in (n_same, n_opposite))
            )
        inputs = [
            min(127, max(-127, round(12 * log((n_same + 0.4) / (n_opposite + 0.4)))))
            for n_same, n_opposite in context_counts
        ]
        level = min(
            48, max(-48, round(float(weights[:, gate] @ np.array(inputs, float)) / 3))
        )
        n_correct, n_incorrect = (
            outcomes[prev_byte, 48 + signed_level] + 100 / (1 + exp(-signed_level / 4))
            for signed_level in (level, -level)
        )
        return log2(1 + exp(-0.25 * level / 4 - 0.75 * log(n_correct / n_incorrect)))

    rows_by_id = {row.doc_id: row for row in scores}
    for doc_id, text in (row for row in ROWS_TO_SCORE if row[0] != 9):
        bits = sum(
            compute_bit_cost(*bit_context)
            for bit_context in iter_bit_contexts(text, table_bits)
        )
        assert (rows_by_id[doc_id].bits, rows_by_id[doc_id].score) == pytest.approx(
            (bits, -bits * log10(2)), rel=1e-5
        )


def test_in_distribution_text_has_lower_bits_per_byte(scores):
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scores}
    # The text generator produces 9.5 bits of entropy per six bytes.
    assert 9.5 / 6 < bits_per_byte[9] < 1.9
    assert bits_per_byte[1] < 2 < 4 < min(bits_per_byte[3], bits_per_byte[4])


def test_score_is_independent_of_case_whitespace_and_adjacent_rows(scores):
    score_by_id = {row.doc_id: row.score for row in scores}
    assert (
        score_by_id[1] == score_by_id[2]
        and score_by_id[5] == score_by_id[6] == score_by_id[7]
    )
    assert all(row.score < 0 for row in scores)


def test_next_byte_probabilities_sum_to_one(model):
    # Repeat the same context 256 times, once for each possible next byte.
    strings = pa.array([b"mi" + bytes([value]) for value in range(256)])
    counts = np.bincount(list(b"nnk "), None, 256)
    pairs = Pairs(
        pa.array([b"kalo "]), strings, np.zeros(256, int), np.arange(256), counts
    )
    bits = Shard(pairs, np.full(256, 2), model.shared.table_bits).bits(
        model.shared.table(), 7 * counts + (counts == 0)
    )
    assert (2 ** -model.mixer.costs(bits, 256)).sum() == pytest.approx(1, abs=1e-4)


def test_scores_are_independent_of_shard_size_partitioning_and_hot_shards(
    spark, scores, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_PAIRS_IN_MEMORY", 100)
    model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS, partitions=2), shard_tokens=945
    )
    assert model.tasks.max() > 1
    rescored_df = score_documents(
        make_documents_df(spark, ROWS_TO_SCORE, partitions=2), model
    )
    assert_rows_equal(rescored_df, scores)
    assert sorted(row.bits for row in rescored_df.collect()) == sorted(
        row.bits for row in scores
    )


def test_word_pair_counts_do_not_collide_across_millions_of_contexts(spark):
    # Synthetic words. All first words share a suffix, so predicting the second word requires the entire first word.
    rng = random.Random(2)
    first_words, second_words = (
        ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60_000)]
        for _ in range(2)
    )
    pairs = [
        f"{first}-and-so {second}" for first, second in zip(first_words, second_words)
    ]
    mismatched_pairs = [
        f"{first}-and-so {second}"
        for first, second in zip(first_words, second_words[1:])
    ]
    texts = [" ".join(rng.sample(pairs, len(pairs))) for _ in range(3)]
    model = train_language_model(make_documents_df(spark, enumerate(texts)))
    scores_df = score_documents(
        make_documents_df(
            spark, enumerate([" ".join(pairs[:500]), " ".join(mismatched_pairs[:500])])
        ),
        model,
    )
    bits = dict(scores_df.select("doc_id", "bits").collect())
    # Predicting the second word saves log2(60,000), or nearly 16 bits.
    assert (bits[1] - bits[0]) / 500 > 12


def test_held_out_documents_are_scored_but_excluded_from_training(spark, sample):
    sample.add_view("documents")
    texts = sample.rows("SELECT doc_id, text FROM documents")
    docs = [
        (doc_id, crc32(str(doc_id).encode()) % 7 == 2, text) for doc_id, text in texts
    ]
    training_texts = [text for _, held_out, text in docs if not held_out]
    n_tokens = sum(len(tokenize(text)) + 1 for text in training_texts)
    rows = language_model_scores(spark, sample.path).collect()
    expected = [
        (*doc[:2], *baseline, n_tokens)
        for doc, baseline in zip(
            docs, expected_baseline_scores(training_texts, [doc[2] for doc in docs])
        )
    ]
    assert_rows_equal(
        [(*row[:4], round(row.base_score, 4), row.train_tokens) for row in rows],
        expected,
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_model_trained_on_empty_input_scores_eight_bits_per_byte(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )


@pytest.mark.parametrize("occurrences", [3, 2**31])
def test_byte_context_counts_are_exact_and_use_narrow_dtype_until_overflow(
    model, occurrences
):
    corpus_stats = model.shared._replace(table_bits=[21, 24])
    pairs = Pairs(
        pa.array([b"kalo "]),
        pa.array([b"m"]),
        np.zeros(1, int),
        np.zeros(1, int),
        np.array([occurrences]),
    )
    packs = pa.record_batch({"shard": [0] * 3, "pack": [pairs.pack()] * 3})
    tracemalloc.start()
    try:
        compressed_slices = [
            batch["counts"][0].as_py()
            for batch in lm_scoring._count_bytes(corpus_stats, iter([packs]))
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    count_arrays = (
        np.frombuffer(zstandard.decompress(compressed), np.int64)
        for compressed in compressed_slices
    )
    assert [count for counts in count_arrays for count in counts[counts != 0]] == [
        3 * occurrences
    ] * 16
    assert (peak_bytes < 100 << 20) == (3 * occurrences < 2**32)


def test_word_suffix_is_mixed_once_across_all_preceding_words(monkeypatch):
    prev_words = pa.array([b"%04d " % i for i in range(1000)])
    batch_sizes = []
    original_levels = Mixer._levels
    pairs = Pairs(
        prev_words,
        pa.array([b"internationalisation "]),
        np.arange(1000),
        *np.indices((2, 1000))[0],
    )
    monkeypatch.setattr(
        Mixer,
        "_levels",
        lambda self, bits: batch_sizes.append(len(bits.weights))
        or original_levels(self, bits),
    )
    Mixer().costs(
        Shard(pairs, np.zeros(1, int), [10, 10]).bits(
            np.zeros(2048, np.int8), pairs.string_totals()
        ),
        1000,
    )
    assert sum(batch_sizes) == 1000 * len("int") + len("ernationalisation ")


@pytest.mark.parametrize("left_out", [0, 1])
def test_suffix_sharing_preserves_costs_and_training_stats(monkeypatch, left_out):
    rng = np.random.default_rng(3)
    texts = pa.array([text for _, text in TRAINING_ROWS + ROWS_TO_SCORE[-1:]])
    placement = word_pairs.Placement.for_words(
        pa.array(UNSEEN_TEXT.split()), np.ones(len(UNSEEN_TEXT.split())), 300, 1
    )
    table = rng.integers(-40, 40, 2048, np.int8)
    mixer = Mixer(rng.random(Mixer().weights.shape, np.float32))
    mixer = mixer._replace(outcomes=rng.integers(0, 500, mixer.outcomes.shape))
    monkeypatch.setattr(context_mixing, "_REST_BYTES_AT_ONCE", 500)
    pairs_by_shard = dict(placement.deal(texts, with_owners=False))
    for kind in (word_pairs.HEAD, word_pairs.TAIL):
        pairs = pairs_by_shard[kind]._replace(
            counts=rng.choice(
                [0, 1, 1, 2, 255, 256, 10**6], len(pairs_by_shard[kind].counts)
            )
        )
        shard, results = (
            lm_scoring.CorpusStats(placement, [10, 10]).shard(kind, pairs),
            [],
        )
        for _ in range(2):
            scoring_bits, training_bits = (
                shard.bits(table, pairs.string_totals(), left_out) for _ in range(2)
            )
            results.append(
                (
                    mixer.costs(scoring_bits, len(pairs.counts)),
                    mixer.study(training_bits),
                )
            )
            shard._rest_places = lambda rows, _: shard._lengths.take(pairs.string[rows])
        (costs, training_stats), (unshared_costs, unshared_training_stats) = results
        assert np.array_equal(costs, unshared_costs)
        np.testing.assert_allclose(
            training_stats, unshared_training_stats, rtol=1e-9, atol=1e-6
        )


@pytest.mark.parametrize("keys_collide", [False, True])
def test_dictionary_deduplicates_and_sorts_by_full_byte_string(
    monkeypatch, keys_collide
):
    monkeypatch.setattr(word_pairs, "_STRINGS_AT_ONCE", 50)
    if keys_collide:
        monkeypatch.setattr(word_pairs, "_folded", np.zeros_like)
    suffixes = [b"", b"\0", b"\1", b"a", b"\xff"]
    strings = [
        byte * size + suffix
        for byte in suffixes
        for size in [*range(20), 255, 256, 271]
        for suffix in suffixes
    ] * 2
    random.Random(4).shuffle(strings)
    dictionary, ranks = word_pairs.build_sorted_dictionary(
        [pa.array(strings)[chunk_slice] for chunk_slice in np.s_[:0, :70, 70:]]
    )
    assert dictionary.to_pylist() == sorted(set(strings))
    assert dictionary.take(np.concatenate(ranks)).to_pylist() == strings


@pytest.mark.parametrize("keys_collide", [False, True])
def test_words_split_on_ascii_whitespace_and_document_boundaries(
    monkeypatch, keys_collide
):
    if keys_collide:
        monkeypatch.setattr(word_pairs, "_folded", np.zeros_like)
    edge_cases = [
        "left out",
        "a",
        "B",
        "x".join(map(chr, range(200))),
        *(text for _, text in ROWS_TO_SCORE),
    ]
    for texts in (
        pa.array(edge_cases)[1:],
        pa.array([None, "", " "]),
        pa.array([], pa.string()),
    ):
        words, token_ids, n_words = word_pairs.dictionary_encode_words(texts)
        expected = [tokenize(text) for text in texts.to_pylist()]
        assert words.take(token_ids).to_pylist() == [
            word.encode() for doc_words in expected for word in doc_words
        ]
        assert n_words.tolist() == list(map(len, expected)) and len(
            words.unique()
        ) == len(words)


def test_task_pre_aggregates_word_counts_up_to_batch_limit(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TEXT_BYTES", 100)
    texts = ["the cat", "the dog", "the " + "x" * 100, "The end"]
    output_batches = lm_scoring._count_words(
        pa.record_batch({"text": [text]}) for text in texts
    )
    counts = [dict(zip(*batch.to_pydict().values())) for batch in output_batches]
    assert counts == [
        {"the": 3, "cat": 1, "dog": 1, "x" * 100: 1, "": 3},
        {"the": 1, "end": 1, "": 1},
    ]


def test_merges_packs_by_shard_and_skips_deserializing_single_pack():
    pairs = Pairs(
        pa.array([b"kalo "]),
        pa.array([b"m"]),
        np.zeros(1, int),
        np.zeros(1, int),
        np.array([2]),
    )
    packs = pa.record_batch(
        {"shard": [0, 0, 0, 16], "pack": [pairs.pack()] * 3 + [b"made up, and no pack"]}
    )
    merged = {
        row["shard"]: row["pack"]
        for batch in lm_scoring._merge_shard_packs(iter([packs]))
        for row in batch.to_pylist()
    }
    assert merged == {
        0: pairs._replace(counts=np.array([6])).pack(),
        16: b"made up, and no pack",
    }
