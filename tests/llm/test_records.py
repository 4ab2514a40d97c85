"""Tests for record files, using write/read round trips and independent parsing of the raw bytes."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from duewatch.llm.records import (
    CorruptRecord,
    decode_record,
    read_records,
    encode_record,
    write_records,
)
from duewatch.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import assert_same_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
ROWS = [
    *((i * 7 % 50, generate_text(i, i)) for i in range(50)),
    (60, "e ́ ́é Σ ΑΣ \x1c"),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    docs = with_clashing_columns(create_documents_df(spark, ROWS), "start", "part")
    write_records(
        docs,
        str(path),
        TextEncoder(spark, tokenizer_file(WORDS), 2, by_word=True),
        file_bytes=1000,
    )
    return path


def reference_token_ids(tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in ROWS
    ]


def test_records_match_reference_tokenizer_and_are_sorted_by_doc_id(spark, folder):
    records = read_records(spark, str(folder)).collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in records], reference_token_ids(WORDS)
    )
    doc_ids = [row.doc_id for row in records]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in records] == list(
        accumulate((row.n_tokens for row in records[:-1]), initial=0)
    )


def test_files_can_be_read_sequentially_without_index(folder):
    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    files = list(folder.glob("*.records"))
    n_records = 0
    for data in (file.read_bytes() for file in files):
        while data:
            end = 12 + struct.unpack_from("<Q", data)[0]
            assert (data[8:12], data[end : end + 4]) == (
                compute_masked_crc(data[:8]),
                compute_masked_crc(data[12:end]),
            )
            data, n_records = data[end + 4 :], n_records + 1
    assert len(files) > 4 and n_records == len(ROWS)


def test_random_order_is_deterministic_per_seed(spark, folder):
    ordered, shuffled, same_seed, other_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and shuffled != other_seed and shuffled != ordered
    assert sorted(shuffled, key=lambda row: row.start) == ordered


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(spark, tokenizer_file(BYTES), 2, by_word=True)
    write_records(
        create_documents_df(spark, ROWS),
        str(tmp_path),
        TextEncoder(spark, tokenizer_file(BYTES), 2),
    )
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "0000000-00000-lost.records").write_bytes(b"\x07\x00")
    records = read_records(spark, str(tmp_path), packed=True).collect()
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records],
        reference_token_ids(BYTES),
    )


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    encoder = TextEncoder(spark, tokenizer_file(WORDS), 2)
    write_records(create_documents_df(spark, []), str(tmp_path), encoder)
    assert read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_records(create_documents_df(spark, ROWS), str(tmp_path), encoder)


def test_detects_corruption_or_truncation_at_any_offset():
    frame = encode_record(7, np.array([1, 70_000]))
    assert decode_record(frame)[1].tolist() == [1, 70_000]
    for offset in range(len(frame)):
        # Deliberately truncate the record or flip a bit at this offset.
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                decode_record(corrupted)
