"""Tests for data skew: heavily duplicated rows (ID included) are spread across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from duewatch.llm.fingerprints import IDF_RANGE, build_lexicon, fingerprint
from duewatch.llm.frames import TEXT_KEY, join_by_text, text_key
from duewatch.llm.jaccard import JaccardJoin
from duewatch.llm.repeats import remove_repeats
from tests.llm import test_repeats
from tests.llm.corpus import create_documents_df, mutate_text, generate_text
from tests.support import assert_same_rows, largest_partition_share, get_physical_plan

DUPLICATED_TEXT = generate_text("hot", 120)
OTHER_ROWS = [
    (2, mutate_text(DUPLICATED_TEXT, 1, 1)),
    (3, generate_text(3, 120)),
    *((None, generate_text(seed, 20)) for seed in range(10, 30)),
]
ROWS = [*[(1, DUPLICATED_TEXT)] * 400, *[(None, None)] * 40, *OTHER_ROWS]


@pytest.fixture(scope="module")
def docs(strained_spark):
    return (
        create_documents_df(strained_spark, ROWS)
        .select("doc_id", "text")
        .repartition(16)
    )


def test_salted_join_spreads_duplicates_across_partitions(docs):
    keyed_df = docs.select("doc_id", *text_key())
    lookup_df = keyed_df.select(*TEXT_KEY).distinct().withColumn("found", F.lit(True))
    unsalted_df = keyed_df.join(lookup_df, TEXT_KEY)
    salted_df = join_by_text(keyed_df, lookup_df)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.6 < largest_partition_share(unsalted_df)
    )


def test_distinct_texts_with_null_ids_are_not_salted(strained_spark):
    keyed_df = create_documents_df(strained_spark, OTHER_ROWS).select(*text_key())
    assert "_salt" not in get_physical_plan(join_by_text(keyed_df, keyed_df.distinct()))


def test_deduplication_keeps_one_copy_and_all_rows_without_words(docs):
    deduped_df = JaccardJoin(counter_bits=8).keep_one_per_class(docs)
    assert_same_rows(
        deduped_df, [(1, DUPLICATED_TEXT), *[(None, None)] * 40, *OTHER_ROWS[1:]]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)


def test_deduplication_without_hot_keys_shuffles_only_join_inputs(strained_spark):
    deduped_df = JaccardJoin(counter_bits=8).keep_one_per_class(
        create_documents_df(strained_spark, [(1, DUPLICATED_TEXT), *OTHER_ROWS[:2]])
    )
    assert get_physical_plan(deduped_df).count("Exchange") == 2
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (3,)])


def test_removes_text_from_all_duplicates_without_partition_skew(docs):
    trimmed_df = remove_repeats(docs, min_bytes=64).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(
        trimmed_df, [row[:3] for row in test_repeats.brute_force(ROWS, 64)]
    )
    assert largest_partition_share(trimmed_df.filter("n_removed > 0")) < 0.6


@pytest.mark.parametrize("idf_band", [(0, 10), IDF_RANGE])
def test_duplicates_get_same_fingerprint_without_partition_skew(docs, idf_band):
    fingerprints_df = fingerprint(docs, build_lexicon(docs, idf_band))
    rows = fingerprints_df.collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in ROWS])
    assert len({row.fingerprint for row in rows if row.doc_id == 1}) == 1
    assert largest_partition_share(fingerprints_df) < 0.6
