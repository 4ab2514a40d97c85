"""Tests for the toxicity classifier, using made-up words as placeholders for insults."""

import numpy as np
import pytest

from duewatch.llm import text_cnn, toxicity
from duewatch.llm.text_cnn import TextCnn, TrainingConfig, hash_words
from duewatch.llm.toxicity import (
    apply_thresholds,
    calibrate_thresholds,
    screen_toxicity,
    train_classifier,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

INSULTS = ("grumbo", "Snarfle!", "blörk")


def labelled_rows(start, stop):
    insult_by_id = {i: INSULTS[i % 3] if i % 4 == 0 else "" for i in range(start, stop)}
    return [
        (i, f"{generate_text(i, 30)} {word} {generate_text(-i, i % 20)}", "en")
        for i, word in insult_by_id.items()
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_classifies_unseen_documents_by_their_words(spark):
    unseen_rows = [
        *labelled_rows(1000, 1040),
        (2000, f"{generate_text('long', 70_000)} grumbo"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*labelled_rows(0, 400), *unseen_rows, *edge_case_rows()]
        ),
        "Score",
        "language",
    )
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    result = screen_toxicity(docs_df, labels(spark, label_rows)).collect()
    assert len(result) == docs_df.count()
    assert all(
        row.rejected == any(word in (row.text or "") for word in INSULTS)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if not (row.text or "").strip()}) == 1
    assert_clashing_columns_kept(result)


def test_rejects_nothing_without_toxic_examples(spark):
    result = screen_toxicity(
        create_documents_df(spark, edge_case_rows()), labels(spark, [])
    ).collect()
    assert [(row.score, row.rejected) for row in result] == [(0.0, False)] * len(
        edge_case_rows()
    )


def test_rejects_nothing_with_only_toxic_examples(spark):
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(901, 906)])
    result = screen_toxicity(
        create_documents_df(spark, edge_case_rows()), labels_df
    ).collect()
    assert [(row.score, row.rejected) for row in result] == [(0.5, False)] * len(
        edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        screen_toxicity(
            create_documents_df(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, labelled_rows(0, 200))
    labels_df = labels(spark, [(i, i % 2) for i in range(200)])
    config = TrainingConfig(min_steps=2)
    weights, repartitioned_weights = (
        train_classifier(df, labels_df, 10, training=config).weights
        for df in (docs_df, docs_df.repartition(7))
    )
    assert all(
        np.array_equal(weights[name], repartitioned_weights[name]) for name in weights
    )
    assert (
        len(weights["buckets"])
        < len(train_classifier(docs_df, labels_df, training=config).weights["buckets"])
        / 3
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "timid": (0.105, 0.305),
        "eager": (0.855, 0.955),
        "clear": (0.1, 0.9),
        None: (0.205, 0.505),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    schema = "doc_id long, calibrates boolean, lang string, score double, toxic int"
    scored_df = spark.createDataFrame(
        [(i, True, *row) for i, row in enumerate(rows)], schema
    )
    result = apply_thresholds(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    ).collect()
    expected = {"timid": 0.3, "eager": 0.86, "clear": 0.7, None: 0.5, "rare": 0.7}
    assert {row.lang: row.threshold for row in result} == expected
    assert all(row.rejected == bool(row.toxic) for row in result if row.lang != "rare")


def test_calibration_uses_all_held_out_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MAX_EXAMPLES", 1)
    rows = [(i, generate_text(i, 20), "es") for i in range(24)]
    labels_df = labels(spark, [(i, i % 2) for i in range(24)])
    result = screen_toxicity(create_documents_df(spark, rows), labels_df)
    assert result.filter("calibrates").count() == 23
    assert [row.lang for row in calibrate_thresholds(result, labels_df).collect()] == [
        "es"
    ]


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(i, 3)} {'you fool' if i % 2 else 'fool you'} {generate_text(-i, 3)}".encode()
        for i in range(700)
    ]
    targets = np.arange(len(texts)) % 2
    model = TextCnn.fit(
        hash_words(texts[:500]), targets[:500], TrainingConfig(min_steps=400)
    )
    assert ((model.score(texts[500:]) > 0.5) == targets[500:]).all()


def test_chunked_scoring_matches_single_pass(monkeypatch):
    texts = [generate_text(i, 50).encode() for i in range(20)]
    model = TextCnn.fit(
        hash_words(texts), np.arange(20) % 2, TrainingConfig(min_steps=5)
    )
    single_pass_scores = model.score(texts)
    monkeypatch.setattr(text_cnn, "_POSITIONS_PER_PASS", 4)
    assert model.score(texts) == pytest.approx(single_pass_scores, rel=1e-4)
