"""Tests for raking: expected token counts meet the target marginals, and sampling follows the probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from duewatch.llm.mixing import mix_to_targets, rake, with_tokens_and_topic
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

COLUMNS = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [8, 2] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, None, source, lang, rng.choice([0, 0, 1]), rng.randint(1, 100))
        )
    return spark.createDataFrame(rows, COLUMNS)


def token_shares(rows, group_column, weight_column):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_column]] += row.n_tokens * row[weight_column]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_all_three_marginals_are_met(docs):
    targets = {
        "source": {"web": 0.4, "books": 0.35, None: 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": 0.0,
    }
    rows = mix_to_targets(docs, targets, keep_share=0.4).collect()
    for column, target_shares in {**targets, "topic": {0: 0.5, 1: 0.5}}.items():
        assert token_shares(rows, column, "probability") == pytest.approx(
            target_shares, abs=1e-5
        )
        assert token_shares(rows, column, "selected") == pytest.approx(
            target_shares, abs=0.02
        )
    total_tokens = sum(row.n_tokens for row in rows)
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        0.4 * total_tokens, rel=1e-5
    )
    assert_same_rows(
        mix_to_targets(docs.repartition(3), targets, keep_share=0.4).drop(
            "probability"
        ),
        [(*row[:-2], row.selected) for row in rows],
    )


def test_undersized_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    rows = [
        (1, "", "small", "", 0, 10),
        (2, "", "large", "", 0, 80),
        (3, "", "unlisted", "", 0, 10),
    ]
    rows += [(4, "", "large", "", 0, None), (5, "", "large", "", 0, -3)]
    mixed_df = mix_to_targets(
        spark.createDataFrame(rows, COLUMNS),
        {"source": {"small": 1, "large": 1, "absent": 5}},
        0.5,
    )
    assert_same_rows(
        mixed_df.select("doc_id", "probability"),
        [(1, 1.0), (2, 0.5), (3, 0.0), (4, 0.5), (5, 0.5)],
    )


def test_raking_preserves_odds_ratio():
    margins = [
        (np.array([0, 0, 1, 1]), np.array([10.0, 10])),
        (np.array([0, 1, 0, 1]), np.array([5.0, 15])),
    ]
    a, b, c, d = rake(np.array([100.0, 50, 30, 200]), margins)
    assert a * d == pytest.approx(b * c)


def test_warns_on_conflicting_targets():
    with pytest.warns(UserWarning, match="cannot all be met"):
        rake(
            np.array([10.0, 10]),
            [(np.arange(2), np.array([1.0, 5])), (np.arange(2), np.array([5.0, 1]))],
        )


def test_distributed_raking_matches_in_memory_raking(docs):
    targets = {"source": {"web": 2, None: 1}, "topic": 0.5}
    in_memory_df, distributed_df = (
        mix_to_targets(docs, targets, 0.3, max_cells=max_cells)
        .select("source", "topic", "probability")
        .distinct()
        for max_cells in (6, 5)
    )
    assert_same_rows(distributed_df, in_memory_df)


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_to_targets(docs, {"lang": {"en": -1}})


@pytest.mark.filterwarnings("ignore:the targets cannot")
def test_every_edge_case_row_gets_a_sampling_decision(spark):
    edge_case_df = with_clashing_columns(
        create_documents_df(spark, edge_case_rows()), "Topic", "draw", "selected"
    )
    result = mix_to_targets(with_tokens_and_topic(edge_case_df)).collect()
    assert len(result) == len(edge_case_rows())
    assert all(0 <= row.probability <= 1 and row.selected is not None for row in result)
    assert {(row.n_tokens, row.topic) for row in result if not row.text} == {(0, None)}
    assert_clashing_columns_kept(result)


def test_empty_input(spark):
    assert (
        mix_to_targets(with_tokens_and_topic(create_documents_df(spark, []))).collect()
        == []
    )
