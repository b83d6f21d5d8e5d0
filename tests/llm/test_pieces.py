import os
from unittest.mock import patch

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flockwise.llm import PieceModel, decode_ids, encode_texts, pieces
from flockwise.llm.jobs import PIECE_MODEL_FILE
from flockwise.llm.pieces import PieceDecoder, PieceEncoder
from flockwise.runtime import create_local_df
from tests.llm.support import collect_sorted_by_id, corpus, generate_random_words, prose

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel.load(MODEL_PATH)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)

FRAGMENTS = st.one_of(
    st.sampled_from(list(MODEL.ids)),
    st.sampled_from(
        [" ", "  ", "▁", "\n", "\r", "\t", "\0", "<s>", "<0x41>", "\ufffd"]
    ),
    st.builds(str.__mul__, st.sampled_from(" a-=*.0"), st.integers(1, 70)),
    st.text(max_size=5),
)


@pytest.mark.parametrize("long_word", [256, 2], ids=["side by side", "word by word"])
@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=3))
def test_encode_matches_sentencepiece(long_word, texts):
    with patch.object(pieces, "LONG_WORD", long_word):
        encoded = ENCODER.encode(texts)
    for text, ids in zip(texts, encoded, strict=True):
        assert ids.tolist() == REFERENCE_TOKENIZER.encode(text)
        assert (
            DECODER.decode(ids)
            == REFERENCE_TOKENIZER.decode(ids.tolist())
            == text.replace("▁", " ")
        )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 2),
            st.integers(3, 275),
            st.integers(0, 31_999),
            st.just(MODEL.ids[" "]),
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(ids):
    assert DECODER.decode(ids) == REFERENCE_TOKENIZER.decode(ids)


def test_merge_priority_overrides_longest_match():
    scores = {"cd": -1.0, "ab": -2.0, "abc": -3.0, **dict.fromkeys(" abcd", -9.0)}
    model = PieceModel(
        {piece: token_id for token_id, piece in enumerate(scores)}, scores, [], []
    )
    tokens = [
        list(scores)[token_id]
        for token_id in PieceEncoder(model).encode(["abc abcd"])[0]
    ]
    assert tokens == [" ", "abc", " ", "ab", "cd"]


def test_decode_rejects_out_of_range_ids():
    for ids in ([-1], [32_000]):
        with pytest.raises(ValueError, match="ids must lie"):
            DECODER.decode(ids)


def test_encode_decode_round_trips_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        prose(1, 3000),
        "".join(generate_random_words(2, 20_000)),
        " " * 50_001,
    ]
    df = corpus(spark, texts).withColumns({"token_ids": lit("old"), "decoded": lit(0)})
    encoded_df = encode_texts(df, MODEL, decode=True)
    assert encoded_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert [row[2:] for row in collect_sorted_by_id(encoded_df)] == [
        (REFERENCE_TOKENIZER.encode(text or ""), text or "") for text in texts
    ]
    decoded_df = decode_ids(encode_texts(df, MODEL), MODEL)
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in texts
    ]


def test_handles_null_ids_and_empty_input(spark):
    df = create_local_df(
        spark,
        [(0, None), (1, [None, *REFERENCE_TOKENIZER.encode("a b")])],
        "doc_id long, token_ids array<long>",
    )
    assert [row.decoded for row in collect_sorted_by_id(decode_ids(df, MODEL))] == [
        "",
        "a b",
    ]
    assert decode_ids(encode_texts(corpus(spark, []), MODEL), MODEL).collect() == []
