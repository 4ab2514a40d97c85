"""Tests for the corpus jobs on the sample tables, checked against pure-Python references and the tokenizer libraries."""

import runpy
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duewatch.llm import queries
from tests.llm import test_jaccard, test_quality, test_repeats
from tests.llm.corpus import create_documents_df, generate_text, tokenizer_file
from tests.support import assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def id_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_toxicity_f1_score_on_holdout_set(spark):
    scores = queries.toxicity_scores(spark, sample_dir("sf0.1")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{sample_dir('sf0.1')}/labels.parquet").to_pandas()
    )
    for predictions in (holdout.predicted, holdout.rejected):
        assert (
            2
            * (predictions * holdout.toxic).sum()
            / (predictions.sum() + holdout.toxic.sum())
            > 0.85
        )


def test_token_records(spark, folder, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in rows
    ]
    rows_with_offsets = zip(rows, accumulate(map(len, sequences), initial=0), sequences)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(id_bytes(ids)))
        for (doc_id, _), start, ids in rows_with_offsets
    ]
    assert_same_rows(queries.token_records(spark, folder), expected)


def test_near_duplicate_clusters(spark, folder, rows):
    expected = [row[:3] for row in test_jaccard.brute_force(rows, 3, 0.9)]
    assert_same_rows(queries.near_copy_classes(spark, folder), expected)


def test_key_shards(spark, folder, rows):
    result = queries.key_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {8}


def test_quality_verdicts(spark, folder, rows):
    quality_df = queries.quality_verdicts(spark, folder)
    assert_same_rows(
        quality_df.select(*test_quality.COUNT_COLUMNS),
        [test_quality.brute_force(*row) for row in rows],
    )
    labeled = (
        quality_df.where("not base_failed")
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .toPandas()
    )
    assert (labeled.kept == labeled.quality).mean() > 0.95


def test_repeated_passages(spark, folder, rows):
    reference_results = zip(
        test_repeats.brute_force(rows, 400),
        test_repeats.brute_force_passages(rows, 250, 51),
    )
    expected = [
        (
            *id_and_sizes,
            len(spans),
            sha256(remaining_bytes).hexdigest(),
            sum(end - start for start, end in passages),
            len(passages),
        )
        for (*id_and_sizes, spans, remaining_bytes, _), passages in reference_results
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_reports_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    long_words, short_words, at_limit = (
        " ".join(map(str, words))
        for words in (range(10_000, 10_051), range(51), range(2000, 2050))
    )
    texts = [
        text
        for passage in (long_words, short_words, at_limit)
        for text in (f"one <{passage}> two", f"three ({passage}) four")
    ]
    create_documents_df(
        spark, enumerate([*texts, generate_text("clean", 200), "", None])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in result] == [0] * 9
    assert [row.n_passage_bytes for row in result] == [len(long_words)] * 2 + [
        len(short_words)
    ] * 2 + [0] * 5
    assert [row.n_passages for row in result] == [1] * 4 + [0] * 5


def test_piece_round_trip(spark, folder, rows):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (id_bytes(ids), tokenizer.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, folder), expected)


def test_balanced_mixture_meets_target_shares_capped_by_available_tokens(spark):
    mixed = (
        queries.balanced_mixture(spark, sample_dir("sf0.01"))
        .toPandas()
        .fillna({"topic": -1})
    )
    mixed["expected"] = mixed.n_tokens * mixed.probability
    for column, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.7)):
        totals = mixed.groupby(column)[["n_tokens", "expected"]].sum()
        input_shares = totals.n_tokens / totals.n_tokens.sum()
        target_shares = (
            0.6 * input_shares**exponent / (input_shares**exponent).sum()
        ).clip(upper=input_shares)
        assert list(totals.expected / totals.n_tokens.sum()) == pytest.approx(
            list(target_shares), abs=1e-3
        )


@pytest.mark.parametrize("job", ["unigram_token_counts", "document_fingerprints"])
def test_cli_writes_one_row_per_document(
    spark, folder, rows, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        "sys.argv",
        ["duewatch.llm", job, "--data-dir", folder, "--output", f"{tmp_path}/result"],
    )
    runpy.run_module("duewatch.llm", run_name="__main__")
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == [
        doc_id for doc_id, _ in rows
    ]
