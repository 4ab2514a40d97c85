"""Tests for the sensitivity of I-Match fingerprints to text changes."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from duewatch.llm.fingerprints import build_lexicon, fingerprint, fingerprint_similarity
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan

BAND = (log(2), log(60))
CORPUS = [(i, f"the {generate_text(i, 300)}") for i in range(150)]
BASE = generate_text("base", 300)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, CORPUS), BAND)


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark, lexicon):
    doc_freqs = Counter(term for _, text in CORPUS for term in set(text.split()))
    terms = [
        (term,)
        for term, count in doc_freqs.items()
        if 2 * count <= len(CORPUS) <= 60 * count
    ]
    assert_same_rows(
        lexicon, spark.createDataFrame(terms, "term string").select(F.xxhash64("term"))
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    words = BASE.split()
    same_terms = "THE; unheardof, " + "\n".join(reversed(words * 2)).upper()
    texts = [
        BASE,
        same_terms,
        mutate_text(BASE, 1, 20),
        " ".join(words[:200]) + generate_text("tail", 100),
        generate_text("other", 300),
    ]
    fingerprints_df = fingerprint(
        create_documents_df(spark, enumerate(texts)), lexicon
    ).orderBy("doc_id")
    scores = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", F.lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    ]
    assert (
        1 == scores[0] == scores[1] > scores[2] > scores[3] > scores[4]
        and scores[2] > 0.4
        and scores[4] < 0.05
    )


def similarity_to_first(spark, texts, background_texts):
    docs = create_documents_df(spark, enumerate([*texts, *background_texts]))
    fingerprints_df = (
        fingerprint(docs, build_lexicon(docs))
        .filter(F.col("doc_id") < len(texts))
        .orderBy("doc_id")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", F.lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    ]


@pytest.mark.parametrize("n_edits", [0, 8])
def test_near_duplicates_match_when_cluster_is_a_third_of_corpus(spark, n_edits):
    half_overlap = f"{' '.join(BASE.split()[:150])} {generate_text('tail', 150)}"
    texts = [
        BASE,
        BASE.upper(),
        BASE.replace(" ", ", ", 1),
        mutate_text(BASE, 1, 20),
        half_overlap,
        generate_text("other", 300),
    ]
    cluster = [mutate_text(BASE, seed, n_edits) for seed in range(75)]
    scores = similarity_to_first(
        spark, texts, [*cluster, *(text for _, text in CORPUS)]
    )
    assert (
        1 == scores[1] == scores[2] > scores[3] > 0.4 > scores[4] > 0.05 > scores[5]
    ), scores


def test_text_without_lexicon_terms_matches_its_near_duplicates(spark):
    rare_text = " ".join(f"rare{i}" for i in range(200))
    texts = [
        rare_text,
        f"{rare_text.upper()},",
        rare_text.replace("rare7 ", ""),
        rare_text.replace("rare", "other"),
    ]
    scores = similarity_to_first(spark, texts, [f"filler {i}" for i in range(4100)])
    assert 1 == scores[1] > scores[2] > 0.7 and scores[3] == 0, scores


def test_edge_case_rows_are_preserved_with_one_fingerprint_per_distinct_text(
    spark, lexicon
):
    fingerprints_df = fingerprint(
        with_clashing_columns(
            create_documents_df(spark, edge_case_rows()), "term", "Fingerprint"
        ),
        lexicon,
    )
    result = fingerprints_df.withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert len({row.fingerprint for row in result}) == len(
        {row[1] or "" for row in edge_case_rows()}
    )
    assert {row.own for row in result} == {1.0}
    assert_clashing_columns_kept(result)
    assert "Python" not in get_physical_plan(
        fingerprints_df
    ) and "Arrow" not in get_physical_plan(fingerprints_df)


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert fingerprint(docs, build_lexicon(docs)).collect() == []
