"""Tests for quality metrics against a pure-Python reference, and for per-group outlier bounds."""

import random
import re
from collections import Counter

from duewatch.llm.quality import (
    drop_low_quality_documents,
    fit_outlier_bounds,
    apply_quality_rules,
    with_counts,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def evaluate_quality(docs):
    counts_df = with_counts(docs)
    return apply_quality_rules(counts_df, fit_outlier_bounds(counts_df))


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices(["a ", "b ", "\n", "#|", "\r", "é "], k=i)))
        for i in range(150)
    ]
    rows += [
        (200 + n_filler, " ".join(map(str, [*range(5), *range(5 + n_filler)])))
        for n_filler in (39, 40)
    ] + edge_case_rows()
    evaluated_df = evaluate_quality(
        with_clashing_columns(
            create_documents_df(spark, rows), "words", "N_WORDS", "kept", "signals"
        )
    )
    result = evaluated_df.collect()
    assert_same_rows(
        [[row[name] for name in COUNT_COLUMNS] for row in result],
        [brute_force(*row[:2]) for row in rows],
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert_clashing_columns_kept(result)
    assert "Python" not in get_physical_plan(
        evaluated_df
    ) and "Arrow" not in get_physical_plan(evaluated_df)


def test_outlier_bounds_are_per_group_with_fallback_to_parent_group(spark):
    def generate_markup_text(seed):
        return generate_text(seed, 60).replace(" ", "* ", 30)

    rows = [(i, generate_text(i, 60), "en", "books") for i in range(300)]
    rows += [(i, generate_markup_text(i), "en", None) for i in range(300, 350)]
    rows += [(i, generate_markup_text(i), "md", f"site {i}") for i in range(350, 400)]
    rows += [(i, generate_text(i, 60), "de", "books") for i in range(400, 700)]
    groups = {
        -1: ("en", "books"),
        -2: ("en", None),
        -3: ("en", "rare"),
        -4: ("md", "rare"),
        -5: ("rare", None),
    }
    rows += [
        (doc_id, generate_markup_text("probe"), *group)
        for doc_id, group in groups.items()
    ]
    rejected_df = (
        evaluate_quality(create_documents_df(spark, rows))
        .filter("not kept")
        .select("doc_id", "failed_rules")
    )
    assert_same_rows(
        rejected_df, [(-1, ["symbols"]), (-3, ["symbols"]), (-5, ["symbols"])]
    )


def test_only_base_rule_applies_when_corpus_is_too_small_for_outlier_bounds(spark):
    result = evaluate_quality(
        create_documents_df(
            spark,
            [(1, generate_text(1, 10).replace(" ", "# ")), (2, generate_text(2, 9))],
        )
    )
    assert_same_rows(result.select("doc_id", "kept"), [(1, True), (2, False)])


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [(i, generate_text(i, 60), "en", None) for i in range(60)]
    nav_menu_row = (60, generate_text(60, 60).replace(" ", " | "), "en", None)
    assert_same_rows(
        drop_low_quality_documents(
            create_documents_df(spark, [*rows, nav_menu_row, (61, None)])
        ),
        rows,
    )


def test_empty_input(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
