import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clerkwork.llm import passages
from clerkwork.llm.batches import flat_bytes
from clerkwork.llm.queries import repeated_passage_removal, repeated_passages
from clerkwork.llm.repeats import remove_repeats, find_repeat_groups
from clerkwork.llm.suffix_arrays import split_into_segments, find_maximal_repeats
from tests.llm.corpora import make_documents_df, random_text
from tests.support import assert_rows_equal


def make_corpus():
    rng = random.Random(2)
    passage = random_text(rng, 30, "cc")
    base_text = random_text(rng, 120)
    rows = [
        (doc_id, f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}")
        for doc_id in range(20, 50)
    ]
    for doc_id in range(50, 70):
        edit_offset = rng.randrange(len(base_text))
        rows.append(
            (
                doc_id,
                f"{base_text[:edit_offset]}#{base_text[edit_offset + rng.randrange(3) :]}",
            )
        )
    rows += [
        (doc_id, "".join(rng.choices("ab", [12, 1], k=300))) for doc_id in range(70, 80)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "x" * 49),
        (4, "x" * 49),
        (5, "y" * 50),
        (6, "y" * 50),
        (7, "y" * 400),
    ]
    rows += [
        (8, base_text[:30]),
        (9, base_text[30:60]),
        (None, base_text),
        (-4, "\0" * 70),
        (10, "\0" * 55 + "z"),
    ]
    repeated_text = random_text(rng, 15, "bb")
    long_text = random_text(rng, 40_000, "bb")
    rows += [
        (11, f"{repeated_text} {repeated_text}"),
        (11, repeated_text),
        (11, repeated_text),
        (12, repeated_text),
        (13, long_text),
        (14, long_text[5000:9000]),
    ]
    rng.shuffle(rows)
    return rows


def find_first_occurrences(rows, length):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None)
    ):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    return first_doc_by_window


def brute_force_dedup(rows, length):
    first_doc_by_window = find_first_occurrences(rows, length)
    for doc_id, text in rows:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        removed_spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), int(removed_mask.sum()), removed_spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@pytest.mark.parametrize(
    ("length", "hot_anchor_docs", "partitions"),
    [(50, 4096, 5), (50, 5, 1), (17, 12, 3)],
)
def test_remove_repeats_matches_brute_force(spark, length, hot_anchor_docs, partitions):
    rows = make_corpus()
    result = remove_repeats(
        make_documents_df(spark, rows, partitions), length, hot_anchor_docs
    )
    assert_rows_equal(result, brute_force_dedup(rows, length))


def test_removal_query_matches_brute_force_on_sample_corpus(spark, sample):
    sample.add_view("documents")
    expected = brute_force_dedup(sample.rows("SELECT doc_id, text FROM documents"), 50)
    expected_digests = [
        (*id_and_sizes, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in expected
    ]
    assert_rows_equal(repeated_passage_removal(spark, sample.path), expected_digests)


def test_groups_list_every_occurrence_and_cover_every_shared_window(spark):
    rows = [row for row in make_corpus() if row[0] is not None and 20 <= row[0] < 70]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    covered_positions = set()
    positions_by_passage = defaultdict(set)
    for passage, _, first_doc_id, doc_id, start in find_repeat_groups(
        make_documents_df(spark, rows)
    ).collect():
        assert (
            texts[doc_id][start : start + len(passage)] == passage
            and first_doc_id <= doc_id
        )
        positions_by_passage[bytes(passage)].add((doc_id, start))
        covered_positions.update(
            (doc_id, start + offset) for offset in range(len(passage) - 49)
        )
    positions_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        for start in range(len(text) - 49):
            positions_by_window[text[start : start + 50]].add((doc_id, start))
    assert covered_positions == {
        position
        for positions in positions_by_window.values()
        if len({doc for doc, _ in positions}) > 1
        for position in positions
    }
    for passage, positions in positions_by_passage.items():
        assert positions == {
            (doc, start)
            for doc, start in positions_by_window[passage[:50]]
            if texts[doc].startswith(passage, start)
        }


def brute_force_groups(rows, length=50):
    occurrences_by_window = defaultdict(list)
    for doc_id, text in sorted(
        {(doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None}
    ):
        for start in range(len(text) - length + 1):
            occurrences_by_window[text[start : start + length]].append(
                (doc_id, text, start)
            )

    def all_match_at(occurrences, offset):
        byte_values = {
            text[start + offset] if 0 <= start + offset < len(text) else None
            for _, text, start in occurrences
        }
        return len(byte_values) == 1 and None not in byte_values

    groups = {}
    for occurrences in (
        occurrences
        for occurrences in occurrences_by_window.values()
        if occurrences[0][0] != occurrences[-1][0]
    ):
        first_doc_id, text, first_start = occurrences[0]
        if all_match_at(occurrences, -1) and len(
            occurrences_by_window[text[first_start - 1 : first_start + length - 1]]
        ) == len(occurrences):
            continue
        left, right = 0, length
        while all_match_at(occurrences, left - 1):
            left -= 1
        while all_match_at(occurrences, right):
            right += 1
        passage = text[first_start + left : first_start + right]
        groups[passage] = [
            (len(occurrences), first_doc_id, doc_id, start + left)
            for doc_id, _, start in occurrences
        ]
    return [
        (passage, *member) for passage, members in groups.items() for member in members
    ]


@pytest.mark.parametrize("hot_anchor_docs", [4096, 2])
def test_long_repeat_forms_one_group_with_or_without_hot_anchors(
    spark, hot_anchor_docs
):
    passage = random.Random(5).randbytes(500).hex()
    rows = [
        *make_corpus(),
        (90, f"<{passage}>"),
        (91, f"[{passage}] {passage}"),
        (92, passage[300:700]),
    ]
    actual = find_repeat_groups(
        make_documents_df(spark, rows), hot_anchor_docs=hot_anchor_docs
    ).collect()
    assert sorted((bytes(row.passage), *row[1:]) for row in actual) == sorted(
        brute_force_groups(rows)
    )
    assert sorted(row[3:] for row in actual if row.passage == passage.encode()) == [
        (90, 1),
        (91, 1),
        (91, 1003),
    ]


@pytest.mark.parametrize(("length", "hot_anchor_docs"), [(16, 4096), (16, 3), (50, 6)])
def test_nested_and_periodic_repeats_across_blocks_match_brute_force(
    spark, monkeypatch, length, hot_anchor_docs
):
    rng = random.Random(length + hot_anchor_docs)
    lines = [
        "".join(rng.choices("ab\0é", k=rng.randrange(1, 3 * length))) for _ in range(12)
    ]
    lines += ["a" * length, "ab" * length]
    texts = ["".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(60)]
    rows = [
        (rng.randrange(-5, 90), text[rng.randrange(3) :])
        for text in rng.choices(texts, k=120)
    ]
    monkeypatch.setattr(passages, "TEXT_BYTES_PER_BLOCK", 40 * length)
    actual = find_repeat_groups(
        make_documents_df(spark, rows), length, hot_anchor_docs
    ).collect()
    assert sorted((bytes(row.passage), *row[1:]) for row in actual) == sorted(
        brute_force_groups(rows, length)
    )


def test_interior_of_long_repeat_is_not_materialized(spark, monkeypatch):
    rng, row_counts = random.Random(7), []
    passage = rng.randbytes(20_000).hex()
    rows = [(1, f"<{passage}>"), (2, f"<{passage}>"), (3, f"[{passage}]")]
    original_stored = passages.stored

    def store_and_count(df, label):
        stored_df = original_stored(df, label)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(passages, "stored", store_and_count)
    actual = find_repeat_groups(make_documents_df(spark, rows)).collect()
    assert sorted((bytes(row.passage), *row[1:]) for row in actual) == sorted(
        brute_force_groups(rows)
    )
    assert len(row_counts) <= 3 and max(row_counts) < 50


def test_passages_query_matches_brute_force_on_small_corpora(spark, tables):
    tables.add_view("documents")
    groups = brute_force_groups(tables.rows("SELECT doc_id, text FROM documents"))
    expected = [
        (hashlib.sha256(passage).hexdigest(), len(passage), *rest)
        for passage, *rest in groups
    ]
    assert_rows_equal(repeated_passages(spark, tables.path), expected)


def test_input_without_repeats_returns_no_groups(spark):
    assert (
        find_repeat_groups(
            make_documents_df(spark, [(1, None), (2, ""), (3, "y" * 400)])
        ).collect()
        == []
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=3, max_size=9), min_size=2, max_size=5, unique=True)
)
def test_interval_scan_finds_exactly_the_maximal_repeats(strings):
    positions_by_substring = defaultdict(list)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for stop in range(start + 3, len(string) + 1):
                positions_by_substring[string[start:stop]].append((index, start))

    def is_extensible(repeat, extend):
        return any(
            len(positions_by_substring.get(extend(repeat, letter), ()))
            == len(positions_by_substring[repeat])
            for letter in "ab"
        )

    expected = {
        (repeat, *position)
        for repeat, positions in positions_by_substring.items()
        if len(positions) > 1
        and not is_extensible(repeat, lambda a, b: a + b)
        and not is_extensible(repeat, lambda a, b: b + a)
        for position in positions
    }
    repeats = find_maximal_repeats(
        *flat_bytes(pa.array(strings)),
        np.zeros(len(strings)),
        np.zeros(len(strings), bool),
        3,
    )
    occurrences = zip(
        repeats.segment.tolist(),
        repeats.offset.tolist(),
        repeats.length.tolist(),
        strict=True,
    )
    assert {
        (strings[index][start : start + size], index, start)
        for index, start, size in occurrences
    } == expected


def test_each_window_is_in_one_segment_and_equal_windows_share_anchor():
    texts = [text for _, text in make_corpus()]
    data, offsets = flat_bytes(pa.array(texts))
    anchor_by_window, n_windows = {}, 0
    for _, start, length, anchor in zip(
        *split_into_segments(data, offsets, 50), strict=True
    ):
        for window_start in range(start, start + length - 49):
            n_windows += 1
            assert (
                anchor_by_window.setdefault(
                    data[window_start : window_start + 50].tobytes(), anchor
                )
                == anchor
            )
    assert n_windows == np.maximum(np.diff(offsets) - 49, 0).sum()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_remove_repeats_handles_input_without_text(spark, rows):
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows)), brute_force_dedup(rows, 50)
    )
