"""Tests for SentencePiece token IDs and unigram token counts against reference tokenizers run on whole texts."""

import random
import struct
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from duewatch.llm.chunk_table import ChunkTable, concat_token_ids
from duewatch.llm.pieces import PieceModel, decode_pieces, encode_pieces
from duewatch.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    edge_case_rows,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SPACINGS = (
    " ",
    "a ",
    "a  ",
    " a",
    "a" + " " * 40 + "b",
    "▁",
    "a▁ b",
    "a\n b \n",
    "abc d",
    "─ ▂",
)
ROWS = [
    *((i, generate_text(i, 60)) for i in range(30)),
    *enumerate(SPACINGS, 100),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def table(model_file):
    return ChunkTable(PieceModel(Path(model_file).read_bytes()))


def unigram_model(scores):
    """Serialize a synthetic unigram model from piece scores by encoding its protobuf fields manually."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


@pytest.mark.parametrize("table_bytes", [0, 500, 1 << 20])
def test_token_ids_match_sentencepiece_for_any_cache_size(
    spark, model_file, library, table_bytes
):
    docs = with_clashing_columns(create_documents_df(spark, ROWS), "IDS")
    result = encode_pieces(
        docs, model_file, decoded=True, table_bytes=table_bytes
    ).collect()
    encoded = [
        (row[0], library.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in ROWS
    ]
    expected = [(doc_id, len(ids), ids, library.decode(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids, row.decoded) for row in result], expected
    )
    assert_clashing_columns_kept(result)


@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nab") | st.characters(codec="utf-8"), max_size=30),
        min_size=1,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_chunking_preserves_token_ids(table, library, texts):
    sequences = concat_token_ids(
        *table.look_up([text.encode() for text in texts]), [], []
    )
    assert [ids.tolist() for ids in sequences] == library.encode(texts)


def test_encode_decode_round_trip(spark, model_file):
    rows = [(1, "  two  spaces\n梦😀 "), (2, "")]
    encoded_df = encode_pieces(
        create_documents_df(spark, rows), model_file, begin_and_end=False
    ).select("doc_id", "ids")
    decoded_df = decode_pieces(
        encoded_df.union(spark.sql("SELECT 3, null")), model_file
    )
    assert_same_rows(decoded_df.select("doc_id", "decoded"), [*rows, (3, None)])


def test_token_counts_match_unigram_tokenizer(spark, model_file, library):
    vocabulary = [
        (library.id_to_piece(id_), library.get_score(id_))
        for id_ in range(3, library.piece_size())
    ]
    unigram = Tokenizer(Unigram([("<unk>", 0.0), *vocabulary], 0, True))
    expected = [
        (row[0], len(unigram.encode(library.normalize(row[1] or "")))) for row in ROWS
    ]
    result = count_tokens(
        with_clashing_columns(create_documents_df(spark, ROWS), "n_tokens"),
        model_file,
        500,
    ).collect()
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)
    assert_clashing_columns_kept(result)


@pytest.mark.parametrize("seed", range(5))
def test_token_counts_match_sentencepiece_for_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    pieces = [
        prefix + "".join(suffix)
        for prefix in "▁abc"
        for size in range(4)
        for suffix in product("abc", repeat=size)
    ]
    model = unigram_model(
        {piece: -rng.randint(1, 3) for piece in ["▁", *rng.sample(pieces, 60)]}
    )
    reference = SentencePieceProcessor(model_proto=model)
    counter = ChunkTable(UnigramCounter(model))
    for text in (
        "".join(rng.choices("abc xé", [5, 5, 5, 1, 1, 1], k=40)) for _ in range(300)
    ):
        assert counter.look_up([text.encode()])[0].to_numpy().sum() == len(
            reference.encode(text)
        )


def test_rejects_model_with_multi_word_pieces():
    with pytest.raises(ValueError, match="span several words"):
        PieceModel(unigram_model({"▁": -1, "a▁b": -1}))


@pytest.mark.parametrize("operator", [encode_pieces, count_tokens])
def test_empty_input(spark, model_file, operator):
    assert operator(create_documents_df(spark, []), model_file).collect() == []
