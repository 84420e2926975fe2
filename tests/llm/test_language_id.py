import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from clerkwork.llm.batches import splitmix64
from clerkwork.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_identifier,
    sample_training_spans,
)
from clerkwork.llm.queries import read_corpus_table, language_predictions
from tests.llm.corpora import SYLLABLES, make_documents_df, random_text
from tests.support import assert_rows_equal


def make_labelled_rows(seed, count):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [10, 3, 1], k=count)
    return [
        (doc_id, random_text(rng, rng.randrange(3, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "kalo", None),
        (2, "123", "digits"),
        (3, "", "bb"),
    ]
    return train_language_identifier(
        make_documents_df(spark, [*make_labelled_rows(0, 500), *edge_cases]),
        sample_bytes=40_000,
    )


def test_identifies_held_out_texts_including_rarest_language(spark, model):
    rows = make_labelled_rows(1, 300)
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "accepted"),
        [(row[0], row[2], True) for row in rows],
    )
    assert predictions_df.where(~col("score").between(0, 1)).isEmpty()


def test_scores_match_mean_subword_embedding_reference(spark, model):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 2, 'aa')} {random_text(rng, 1, 'bb')} {random_text(rng, 1, 'cc')}",
        )
        for doc_id in range(40)
    ]
    for (_, text), prediction in zip(
        rows,
        sorted(identify_languages(make_documents_df(spark, rows), model).collect()),
        strict=True,
    ):
        padded_words = [f"<{word}>".encode() for word in text.split()]
        ngrams = [
            word[i : i + size]
            for word in padded_words
            for size in range(1, 6)
            for i in range(len(word) - size + 1)
        ]
        hashes = splitmix64(
            np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)
        )
        logits = (
            model.embeddings[hashes % len(model.embeddings)].mean(axis=0, dtype=float)
            @ model.output
        )
        exp_logits = np.exp(
            logits * model.sharpness * len(ngrams) / (len(ngrams) + model.half_length)
        )
        assert prediction.lang_pred == model.languages[exp_logits.argmax()]
        assert prediction.score == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )


def test_epoch_covers_every_word_and_balances_spans_across_languages():
    word_offsets = np.array([0, 100_000, 100_050])
    n_words = np.array([90_000, 1, 300])
    labels = np.array([0, 0, 1])
    spans = sample_training_spans(
        word_offsets, n_words, labels, np.random.default_rng(0)
    ).tolist()
    word_counts = Counter(
        (word, label)
        for start, size, label in spans
        for word in range(start, start + size)
    )
    doc_spans = zip(word_offsets, n_words, labels, strict=True)
    assert set(word_counts) == {
        (word, label)
        for start, size, label in doc_spans
        for word in range(start, start + size)
    }
    assert {count for (_, label), count in word_counts.items() if label == 0} == {1}
    assert sum(label for *_, label in spans) * 2 == len(spans)


def test_scores_are_calibrated_with_20_percent_label_noise(spark):
    rng = random.Random(4)
    pairs = rng.choices(
        [("aa", "aa"), ("bb", "bb"), ("aa", "bb"), ("bb", "aa")], [4, 4, 1, 1], k=5000
    )
    rows = [
        (doc_id, random_text(rng, 20, true_lang), label)
        for doc_id, (true_lang, label) in enumerate(pairs)
    ]
    noisy_model = train_language_identifier(make_documents_df(spark, rows[:4000]))
    predictions = identify_languages(
        make_documents_df(spark, rows[4000:]), noisy_model
    ).collect()
    accuracy = np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions])
    assert accuracy > 0.75 and np.mean(
        [row.score for row in predictions]
    ) == pytest.approx(accuracy, abs=0.06)


def test_tie_predicts_first_language_and_is_rejected(spark, model):
    uniform_model = replace(model, output=np.zeros_like(model.output))
    prediction = identify_languages(
        make_documents_df(spark, [(1, "schung")]), uniform_model
    ).first()
    assert prediction[1:] == ("aa", pytest.approx(1 / 3), False)


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    rows = make_labelled_rows(5, 90)
    is_held_out = [crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in rows]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text, "zz" if is_held_out[doc_id] else lang)
            for doc_id, text, lang in rows
        ],
    )
    docs_df.write.parquet(folder("corpus/documents.parquet"))
    predictions_df = language_predictions(spark, folder("corpus")).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert_rows_equal(
        predictions_df,
        [(doc_id, is_held_out[doc_id], lang) for doc_id, _, lang in rows],
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(2)
    text = f"{random_text(rng, 3000, 'aa')} {random_text(rng, 200_000, 'cc')}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 …"),
        (4, "这是 中文 ελληνικά γράμματα"),
        *[(5, "KALO, mina!")] * 2,
    ]
    docs_df = make_documents_df(spark, rows)
    predictions = {
        row.doc_id: row for row in identify_languages(docs_df, model).collect()
    }
    assert [predictions[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0, False)] * 3
    assert predictions[4].lang_pred in SYLLABLES and not predictions[4].accepted
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert_rows_equal(filtered_df.select("doc_id"), [(5,), (5,)])


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_identifier(make_documents_df(spark, []))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "kalo")]), model),
        [(1, "und", 0.0, False)],
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    labels_df = read_corpus_table(spark, sample.path).select("doc_id", "lang")
    held_out_df = (
        language_predictions(spark, sample.path)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, acceptance_rate = held_out_df.select(
        expr("avg(int(lang = lang_pred))"), expr("avg(int(accepted))")
    ).first()
    assert accuracy > 0.98 and acceptance_rate > 0.98
