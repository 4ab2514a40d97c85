"""DataFrame-based quality filters with adaptive thresholds per language and source.

Typical values vary by group: German words are longer than English ones, and forums have more symbols than novels.
Each signal therefore gets per-group outlier bounds, estimated from mergeable quantile sketches.
Unlike a fixed percentile cutoff, these bounds reject nothing in a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.frames import (
    WORD_PATTERN,
    bind,
    pack_row,
    stored,
    unpack_row,
    text_or_empty,
)
from duewatch.scale.joins import lookup_join

_WINDOW_WORDS = 5
_INLIER_QUANTILES = (0.2, 0.8)


class Rule(NamedTuple):
    """A quality rule that checks whether a ratio of two counts is an outlier within its group.

    `least_spread` is a floor on the interquantile range, for cases such as most documents having the value 0.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    has_lower_fence: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", 1.0, has_lower_fence=True),
    Rule("symbols", "n_symbols", "n_words", 0.04),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.06),
    Rule("stutter", "n_stutters", "n_words", 0.08),
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules and the `base_failed` flag. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `n_stutters`: words identical to the previous word;
    - `base_failed`: fewer than 10 words, or more than 20% repeated words. These limits apply to every group.

    Texts are never truncated. Null and empty texts have all-zero counts and fail the base rule.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_df = docs.select(
        pack_row(),
        bind(words, _word_counts).alias("words"),
        bind(lines, _line_counts).alias("lines"),
        F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")).alias("n_symbols"),
    ).select("row", "words.*", "lines.*", "n_symbols")
    counts = {name: F.col(name).cast("long") for name in counts_df.columns[1:]}
    base_failed = (counts["n_words"] < 10) | (
        100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )
    return unpack_row(counts_df, **counts, base_failed=base_failed)


def fit_outlier_bounds(
    counts_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    spread_multiplier: float = 3.0,
    min_docs: int = 50,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute each rule's `low` and `high` bounds per language and source, per language, and for the whole corpus.

    Uses all rows that pass the base rule. Each task builds partial quantile sketches and only those are shuffled
    and merged, so a hot source does not cause skew. Null languages and sources are treated as regular values.

    Args:
        spread_multiplier: How far the bounds extend beyond the 20th-80th percentile range, in multiples of its width.
        min_docs: Minimum number of documents for a group to get its own bounds.
        accuracy: Sketch accuracy. A quantile's rank error is at most the group size divided by this value.
    """
    sketches = (
        F.percentile_approx(rule.signal(), _INLIER_QUANTILES, accuracy).alias(rule.name)
        for rule in rules
    )
    groups = counts_df.filter("not base_failed").rollup("lang", "source")
    quantiles = groups.agg(
        F.grouping_id().alias("left_out"), F.count("*").alias("n_docs"), *sketches
    )
    lang_source_key, lang_key, global_key = _group_names()
    group_key = (
        F.when(F.col("left_out") == 0, lang_source_key)
        .when(F.col("left_out") == 1, lang_key)
        .otherwise(global_key)
    )
    bounds = F.struct(
        *(_compute_bounds(rule, spread_multiplier).alias(rule.name) for rule in rules)
    )
    return stored(
        quantiles.filter(F.col("n_docs") >= min_docs).select(
            group_key.alias("group"), bounds.alias("fences")
        )
    )


def apply_quality_rules(
    counts_df: DataFrame, bounds_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failed_rules`, the names of the rules whose bounds a row violates, and the `kept` flag.

    Each row uses the bounds for its language and source, falling back to its language and then the whole corpus.
    Bounds are inclusive. If none are available, only the base rule applies. All input rows are returned.
    """
    group_keys = [
        key.alias(f"group_{level}") for level, key in enumerate(_group_names())
    ]
    signals = F.struct(*(rule.signal().alias(rule.name) for rule in rules))
    rows = counts_df.select(
        pack_row(), "base_failed", signals.alias("signals"), *group_keys
    )
    for level in range(len(group_keys)):
        rows = lookup_join(
            rows,
            bounds_df.toDF(f"group_{level}", f"fences_{level}"),
            f"group_{level}",
            "left",
        )
    bounds = F.coalesce(*(f"fences_{level}" for level in range(len(group_keys))))
    violations = (
        F.when(
            ~F.col("signals")[name].between(bounds[name].low, bounds[name].high), name
        )
        for name, *_ in rules
    )
    failed_rules = F.array_compact(F.array(*violations))
    return unpack_row(
        rows,
        failed_rules=failed_rules,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute counts, fit outlier bounds and return the rows that pass all rules, with their original columns."""
    counts_df = stored(
        with_counts(docs.select(pack_row(), "lang", "source", "text")).drop("text")
    )
    return unpack_row(
        apply_quality_rules(
            counts_df, fit_outlier_bounds(counts_df, rules), rules
        ).filter("kept")
    )


def _group_names() -> list[Column]:
    """Return a row's group keys, from most to least specific."""
    key_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    return [F.to_json(F.array(*key_cols)), F.to_json(F.array(key_cols[0])), F.lit("[]")]


def _compute_bounds(rule: Rule, spread_multiplier: float) -> Column:
    lower_quantile = F.col(rule.name)[0]
    upper_quantile = F.col(rule.name)[1]
    margin = spread_multiplier * F.greatest(
        upper_quantile - lower_quantile, F.lit(rule.least_spread)
    )
    lower_bound = lower_quantile - margin if rule.has_lower_fence else F.lit(0.0)
    return F.struct(lower_bound.alias("low"), (upper_quantile + margin).alias("high"))


def _line_counts(lines: Column) -> Column:
    n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def _word_counts(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    windows = F.transform(
        start_words,
        lambda _, i: F.xxhash64(
            *(words[i + offset] for offset in range(_WINDOW_WORDS))
        ),
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        bind(windows, _count_repeated_words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).alias(
            "n_stutters"
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the window hashes makes duplicates adjacent, which keeps the cost near linear for long texts.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    indexed_windows = F.transform(
        windows, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        bind(
            bind(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
