"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from duewatch.llm import jaccard
from duewatch.llm.frames import stored
from duewatch.llm.jaccard import JaccardJoin, prefix_filter_keys
from duewatch.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    }


def brute_force(rows, n, threshold):
    ngram_sets = []
    for row in rows:
        words = tuple((row[1] or "").encode().lower().split())
        ngram_sets.append(
            {words[start : start + n] for start in range(max(len(words) - n + 1, 1))}
            - {()}
        )
    pairs = similar_pairs(ngram_sets, Fraction(str(threshold)))
    labels = list(range(len(rows)))
    for i, j in pairs:
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for index, row in enumerate(rows):
        ids = [
            other[0]
            for other, label in zip(rows, labels)
            if label == labels[index] and other[0] is not None
        ]
        yield row[0], len(ngram_sets[index]), min(ids, default=None), sum(
            index in pair for pair in pairs
        )


def build_corpus():
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 150)]
    for step in range(15):
        chain.append(mutate_text(chain[-1], step, 2))
    rows = [(i, mutate_text(base, i, i % 5)) for i in range(60)]
    rows += [(100 + i, f"{generate_text(i, i)} {passage}") for i in range(25)]
    rows += [(300 - i, text) for i, text in enumerate(chain)]
    return [
        *rows,
        (400, "a b"),
        (401, "A\tb"),
        (402, "b a"),
        (403, "É"),
        (404, "é"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "block_ngrams"),
    [(3, 0.9, 1 << 19), (3, 0.9, 600), (1, 0.5, 900)],
)
def test_clusters_match_brute_force(spark, n, threshold, block_ngrams):
    result = JaccardJoin(n, threshold, block_ngrams, counter_bits=12).classes(
        create_documents_df(spark, build_corpus())
    )
    assert_same_rows(
        result, [row[:3] for row in brute_force(build_corpus(), n, threshold)]
    )


def test_similar_pairs_are_counted_once_across_buckets_and_blocks(strained_spark):
    join = JaccardJoin(5, 0.8, block_ngrams=600, counter_bits=16)
    result = join.classes(
        create_documents_df(strained_spark, build_corpus()), count_links=True
    )
    assert_same_rows(result, brute_force(build_corpus(), 5, 0.8))


@pytest.mark.parametrize(
    ("own_words", "with_original"),
    [(1, False), (9, True), (9, False), (60, False)],
    ids=[
        "near copies",
        "linked only through the original",
        "just too different",
        "shared passage",
    ],
)
def test_large_bucket_avoids_pairwise_block_join(
    spark, monkeypatch, own_words, with_original
):
    """A single counter hides n-gram frequencies, as in a huge corpus. Pairing blocks would replicate each row 30 times."""
    base = generate_text("base", 100)
    block_row_counts = []
    rows = [
        (i, " ".join([base, *(f"{i}.{j}" for j in range(own_words))]))
        for i in range(300)
    ]
    rows += [(300, base)] if with_original else []
    rows += [
        (301 + doc_id, f"{text} again") for doc_id, text in rows[:3] if own_words == 60
    ]

    def store_and_count(df):
        stored_df = stored(df)
        block_row_counts.append(
            stored_df.count() if "connected" in stored_df.columns else 0
        )
        return stored_df

    monkeypatch.setattr(jaccard, "stored", store_and_count)
    result = JaccardJoin(3, 0.9, block_ngrams=1000, counter_bits=0).classes(
        create_documents_df(spark, rows)
    )
    assert_same_rows(result, [row[:3] for row in brute_force(rows, 3, 0.9)])
    assert len(rows) <= sum(block_row_counts) < 8 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (3, ten_words),
        (2, ten_words[:-2]),
        (None, ten_words),
        (4, ten_words[:-6]),
        (5, "z"),
        (5, "z"),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (None, "y")]), "keeper", "copy"
    )
    deduped_df = JaccardJoin(1, 0.9, counter_bits=8).keep_one_per_class(docs)
    assert deduped_df.columns == docs.columns
    result = deduped_df.collect()
    expected = [
        (2, ten_words[:-2]),
        (4, ten_words[:-6]),
        (5, "z"),
        (6, None),
        (7, ""),
        (7, ""),
        (None, "y"),
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert_clashing_columns_kept(result)


def test_empty_input(spark):
    assert (
        JaccardJoin(counter_bits=8).classes(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 3), Fraction(1, 2), Fraction(3, 5), Fraction(4, 5), Fraction(1)],
)
def test_prefix_tree_and_prefix_filter_find_all_similar_pairs(threshold):
    rng = random.Random(7)
    sets = [set(rng.sample(range(1, 13), rng.randint(1, 12))) for _ in range(150)]
    sets += [set(rng.sample(range(1, 200), rng.randint(150, 199))) for _ in range(40)]
    sorted_sets = [np.array(sorted(items), np.uint64) for items in sets]
    expected = similar_pairs(sets, threshold)
    actual = [
        sorted((i, j))
        for i, matches in PrefixTree(sorted_sets).similar(threshold)
        for j in matches
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    prefix_keys = [set(prefix_filter_keys(items, threshold)) for items in sorted_sets]
    assert all(prefix_keys[i] & prefix_keys[j] for i, j in expected)
