import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clerkwork.llm.pieces import Encoder, Vocabulary
from clerkwork.llm.queries import piece_encodings
from clerkwork.llm.tokenization import DEFAULT_MODEL, decode_documents, encode_documents
from tests.llm.corpora import SYLLABLES, make_documents_df, random_text
from tests.support import assert_rows_equal

RNG = random.Random(6)
TEXTS = [
    *(
        "",
        " ",
        "   lead and trail   ",
        "a" * 500,
        " " * 100,
        "line\r\nbreaks\n\n\ttabs",
        "<s> <unk> <0x41>",
        "\0",
    ),
    *("International understanding, 12345 times!", "这是中文 🙂🙃 é"),
    *(random_text(RNG, 50_000, "bb"), random_text(RNG, 99, "cc")),
]


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return Encoder(Vocabulary(model_file))


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rows = [*enumerate(TEXTS), (None, None), (1, " ")]
    encoded_df = encode_documents(make_documents_df(spark, rows))
    expected_ids = [None if text is None else library.encode(text) for _, text in rows]
    assert_rows_equal(
        encoded_df,
        [
            (row[0], ids, len(ids or []), True)
            for row, ids in zip(rows, expected_ids, strict=True)
        ],
    )
    assert_rows_equal(decode_documents(encoded_df), rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(max_size=30), st.text("the ringsa.\n", max_size=40)),
        max_size=4,
    )
)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(encoder, library, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.vocabulary.decode(token_ids).to_pylist() == texts
    assert all(
        ids == library.encode(text)
        for text, ids in zip(texts, token_ids.to_pylist())
        if "▁" not in text
    )


def test_literal_whitespace_marker_round_trips(encoder):
    assert encoder.vocabulary.decode(
        encoder.encode(pa.array(["▁a ▁"]))
    ).to_pylist() == ["▁a ▁"]


def test_unigram_model_selects_highest_scoring_segmentation(model_file):
    vocabulary = Vocabulary(model_file)
    vocabulary.is_bpe = False
    encoder = Encoder(vocabulary)

    def compute_best_score(text):
        prefixes = (
            text[:length]
            for length in range(1, len(text) + 1)
            if text[:length] in vocabulary.ids
        )
        return max(
            (
                vocabulary.scores[vocabulary.ids[piece]]
                + compute_best_score(text[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    for word in (
        " internationally",
        " understanding",
        " schungverkeit",
        "rereread",
        " a",
    ):
        ids = encoder.segment(word)
        assert "".join(vocabulary.texts[id_] for id_ in ids) == word
        assert sum(vocabulary.scores[id_] for id_ in ids) == compute_best_score(word)
    assert vocabulary.decode(encoder.encode(pa.array(TEXTS))).to_pylist() == TEXTS


def test_unigram_token_ids_match_sentencepiece(model_file, library):
    # In the serialized trainer spec, the model type (2 for BPE, 1 for unigram) precedes the vocabulary size (32,000).
    unigram_proto = model_file.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    texts = [
        *(
            random_text(random.Random(seed), 12, lang)
            for seed in range(50)
            for lang in SYLLABLES
        ),
        "这是中文 🙂 é\0",
        "",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=unigram_proto).encode(
        texts
    )
    assert (
        Encoder(Vocabulary(unigram_proto)).encode(pa.array(texts)).to_pylist()
        == expected
        != library.encode(texts)
    )


def test_piece_encodings_query_matches_sentencepiece(spark, tables, library):
    tables.add_view("documents")
    rows = tables.rows("SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, None if text is None else library.encode(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        piece_encodings(spark, tables.path),
        [(doc_id, ids, len(ids or []), True) for doc_id, ids in expected],
    )


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        encode_documents(make_documents_df(spark, []))


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(spark, library):
    ids = [
        library.bos_id(),
        *library.encode("ok"),
        library.piece_to_id("<0xC3>"),
        library.eos_id(),
    ]
    encoded_df = spark.range(1).select(
        lit(1).alias("doc_id"), lit(ids).alias("token_ids")
    )
    assert_rows_equal(decode_documents(encoded_df), [(1, "ok�")])


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="fall back to bytes"):
        Vocabulary(b"")


def test_empty_table_round_trips(spark):
    assert (
        decode_documents(encode_documents(make_documents_df(spark, []))).collect() == []
    )
