"""Tests for repeated substring removal, validated against a brute-force sliding window count."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from duewatch.llm import suffix_array
from duewatch.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "spans", "kept_bytes", "kept_text")


def brute_force(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    for row, data in zip(rows, texts):
        mask = bytearray(b"." * len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        kept_segments = [
            data[slice(*match.span())] for match in re.finditer(rb"\.+", mask)
        ]
        text = row[1] and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        yield row[0], len(data), mask.count(b"x"), spans, b"".join(kept_segments), text


def brute_force_passages(rows, length, n_words):
    def get_candidate_spans(data):
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        ngram_spans = {
            (first[0], last[1])
            for first, last in zip(word_spans, word_spans[n_words - 1 :])
        }
        return ngram_spans | {(i, i + length) for i in range(len(data) - length + 1)}

    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        data[start:end] for data in texts for start, end in get_candidate_spans(data)
    )
    for data in texts:
        mask = bytearray(b"." * len(data))
        for start, end in get_candidate_spans(data):
            if substring_counts[data[start:end]] > 1:
                mask[start:end] = b"x" * (end - start)
        repeated_spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield [
            (start, end)
            for start, end in repeated_spans
            if len(data[start:end].split()) >= n_words
        ]


def build_corpus():
    passage = generate_text("passage", 70)
    base_text = generate_text("base", 400)
    rng = random.Random(1)
    rows = [
        (i, f"{generate_text(i, i % 50)} {passage} {generate_text(-i, i % 30)}")
        for i in range(40)
    ]
    rows += [(100 + i, mutate_text(base_text, i, i % 7)) for i in range(20)]
    rows += [(200 + i, "".join(rng.choices("ab", [9, 1], k=600))) for i in range(5)]
    return [
        *rows,
        (300, "abc" * 300),
        (301, generate_text("twice", 80) * 2),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(("length", "max_bucket"), [(400, 8192), (400, 3), (37, 2)])
def test_matches_brute_force(spark, length, max_bucket):
    result = remove_repeats(
        create_documents_df(spark, build_corpus()), length, max_bucket
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS), brute_force(build_corpus(), length)
    )


def test_salted_plan_handles_skewed_passages(strained_spark):
    result = remove_repeats(
        create_documents_df(strained_spark, build_corpus()), 100, max_bucket=10
    )
    assert_same_rows(result.select(*RESULT_COLUMNS), brute_force(build_corpus(), 100))


def test_reports_passages_without_changing_removed_spans(strained_spark):
    rows = [*build_corpus(), *[(400, generate_text("hot row", 80))] * 20]
    rows += [
        (
            500 + i,
            f"{generate_text(500 + i, 9)} {generate_text(i // 2, 45 + i // 2)} {i}",
        )
        for i in range(20)
    ]
    expected = [
        (*row, passages)
        for row, passages in zip(
            brute_force(rows, 400), brute_force_passages(rows, 250, 51)
        )
    ]
    assert any(passages and not n_removed for _, _, n_removed, *_, passages in expected)
    result = remove_repeats(
        create_documents_df(strained_spark, rows), 400, passage_words=51
    )
    assert_same_rows(result.select(*RESULT_COLUMNS, "passages"), expected)


def test_empty_input_returns_no_passages(spark):
    assert (
        remove_repeats(create_documents_df(spark, []), passage_words=51).collect() == []
    )


def test_match_requires_full_window_within_one_document(spark):
    window = "0123456789abcdefghij"
    rows = [
        (1, f"<{window}>"),
        (2, f"({window})"),
        (3, window[:19]),
        (4, window[19:]),
        (5, f"é{window.upper()}é"),
    ]
    rows.append((6, f"©{window.upper()}è"))
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "SPANS", "n_bytes"
    )
    result = remove_repeats(docs_df, 20).orderBy("doc_id").collect()
    assert [row.kept_text for row in result] == ["<>", "()", window[:19], "j", "", ""]
    assert [row.n_removed for row in result] == [20, 20, 0, 0, 22, 22]
    assert result[4].kept_bytes == b"\xc3\xa9"
    assert_clashing_columns_kept(result)


def test_long_periodic_texts_produce_few_segments(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, f"<{'a' * 2_000_000}>"),
            (2, "word " * 1_000_000 + "!"),
            (3, f"({'a' * 400})"),
        ],
    )
    assert_same_rows(
        remove_repeats(docs_df).select("doc_id", "kept_text"),
        [(1, "<>"), (2, "!"), (3, "()")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_rejects_windows_shorter_than_two_ngrams(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(create_documents_df(spark, []), 15)


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_refinement_sorts_all_suffixes(monkeypatch, alphabet):
    monkeypatch.setattr(suffix_array, "_SLICE", 7)
    ngrams = np.random.default_rng(alphabet).integers(alphabet, size=300)
    expected = sorted(range(len(ngrams)), key=lambda i: ngrams[i:].tolist())
    assert suffix_array.sort_suffixes(ngrams, len(ngrams)).tolist() == expected
