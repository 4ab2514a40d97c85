"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), using DataFrames.

Very common terms carry little information and very rare ones are mostly typos, so a signature hashes only
mid-frequency terms. Changing a single term still changes that hash, so a fingerprint also includes signatures
over random subsets of the lexicon. Smaller subsets tolerate more edits.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.frames import (
    bind,
    pack_row,
    stored,
    stores_only_result,
    unpack_row,
    text_or_empty,
)
from duewatch.scale.joins import lookup_join

# Selects terms that occur in at most 1 in 5 and at least 1 in 2,000 distinct texts.
IDF_RANGE = (log(5), log(2000))

# Fraction of the lexicon sampled for each random subset: two at 1/2, three at 1/4, and so on to ten at 1/512.
# Small subsets work best for long texts.
SUBSET_FRACTIONS = tuple(
    0.5**exponent for exponent in range(1, 10) for _ in range(exponent + 1)
)

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_MAX_BROADCAST_TERMS = 1_000_000

# A text with at least this fraction of its terms below the IDF range may belong to a large near-duplicate cluster.
_CROWD_SHARE = 0.8


@stores_only_result
def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Return the 64-bit `term` hashes whose IDF, ln(texts / texts containing the term), is within `idf_band`.

    A term is a lowercased sequence of letters and digits. Texts with identical term sets count once. Terms that are
    too common only because of a large near-duplicate cluster are retained. Regardless of corpus size, the lexicon
    has at most exp(upper IDF bound) times as many terms as an average text.
    """
    term_sets_df = docs.select(
        F.sort_array(
            F.transform(_extract_terms(), lambda term: F.xxhash64(term))
        ).alias("terms")
    ).distinct()
    texts_df = stored(
        term_sets_df.select(
            F.xxhash64("terms").alias("key"), F.size("terms").alias("n_terms"), "terms"
        )
    )
    n_texts = texts_df.count()
    doc_freq_df = (
        _explode_terms(texts_df)
        .groupBy("term")
        .count()
        .withColumn("idf", F.log(n_texts / F.col("count")))
    )
    doc_freq_df = stored(doc_freq_df.filter(F.col("idf") <= idf_band[1]))
    common_terms_df = doc_freq_df.filter(F.col("idf") < idf_band[0])

    common_counts_df = (
        lookup_join(
            _explode_terms(texts_df), common_terms_df.select("term"), "term", "semi"
        )
        .groupBy("key", "n_terms")
        .count()
    )
    cluster_df = stored(
        common_counts_df.filter(
            F.col("count") >= _CROWD_SHARE * F.col("n_terms")
        ).select("key")
    )
    cluster_freq_df = (
        _explode_terms(texts_df.join(cluster_df, "key", "semi"))
        .groupBy("term")
        .agg(F.count("*").alias("in_crowd"))
    )
    non_cluster_freq = F.col("count") - F.col("in_crowd")
    non_cluster_idf = F.log(
        F.try_divide(F.lit(n_texts - cluster_df.count()), non_cluster_freq)
    )
    restored_df = common_terms_df.join(cluster_freq_df, "term").filter(
        (non_cluster_freq == 0) | (non_cluster_idf >= idf_band[0])
    )
    return (
        doc_freq_df.filter(F.col("idf") >= idf_band[0])
        .select("term")
        .union(restored_df.select("term"))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
) -> DataFrame:
    """Replace `text` with `fingerprint`: hex signatures joined by "-", starting with the full-lexicon signature.

    A subset containing none of the text's terms has an empty signature. A text with fewer than `min_terms` lexicon
    terms risks false matches, so its remaining terms serve as a secondary lexicon, with the same subsets. If it has
    fewer than `min_terms` terms in total, its first signature falls back to a hash of the raw text. Null text is
    treated as empty, texts are never truncated, and identical texts get identical fingerprints. All rows are
    preserved, including those with null or duplicate ids.
    """
    # Prepend an empty sentinel term to each row. Only the sentinel holds the other columns and counts duplicate rows.
    packed_row = pack_row().dropFields("text")
    is_sentinel = F.col("row").isNotNull()
    # Group duplicates only within an input partition, which bounds the group size for heavily duplicated rows.
    row_hash = F.xxhash64(
        F.to_json(packed_row), packed_row.cast("string"), F.spark_partition_id()
    )
    group_keys = [row_hash.alias("others"), F.xxhash64(text_or_empty()).alias("whole")]
    terms_df = docs.select(packed_row.alias("row"), *group_keys, "text").withColumn(
        "text", F.explode(F.array_prepend(_extract_terms(), ""))
    )
    sentinel_row = F.when(F.col("text") == "", F.col("row")).alias("row")
    hashed_df = terms_df.select(
        "others", "whole", sentinel_row, F.xxhash64("text").alias("term")
    )
    lookup_df = lexicon.select("term", F.lit(True).alias("listed"))
    texts_df = (
        lookup_join(hashed_df, lookup_df, "term", "left", _MAX_BROADCAST_TERMS)
        .groupBy("others", "whole")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.count_if(is_sentinel).alias("copies"),
            F.collect_set(F.when(F.col("listed"), F.hash("term"))).alias("primary"),
            F.collect_set(
                F.when(~is_sentinel & F.col("listed").isNull(), F.hash("term"))
            ).alias("secondary"),
        )
    )
    selected_terms = F.when(F.size("primary") >= min_terms, F.col("primary")).otherwise(
        F.concat("primary", "secondary")
    )
    texts_df = texts_df.withColumn("terms", F.sort_array(selected_terms))

    full_signature = F.when(
        F.size("terms") >= min_terms, F.xxhash64("terms")
    ).otherwise(F.col("whole"))
    subset_signatures = F.transform(
        F.array(*(F.lit(int(fraction * 2**32) - 2**31) for fraction in fractions)),
        _subset_signature,
    )
    fingerprints_df = texts_df.select(
        "row",
        "copies",
        F.concat_ws("-", F.hex(full_signature), subset_signatures).alias("fingerprint"),
    )
    exploded_df = fingerprints_df.select(
        "row", "fingerprint", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return unpack_row(exploded_df, fingerprint=F.col("fingerprint"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures in two fingerprints, ignoring those empty in both."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return bind(
        F.array_compact(matches),
        lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags),
    )


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TERM_PATTERN), 0)
    )


def _explode_terms(texts_df: DataFrame) -> DataFrame:
    return texts_df.select("key", "n_terms", F.explode("terms").alias("term"))


def _subset_signature(limit: Column, seed: Column) -> Column:
    """Hash the subset of the sorted `terms` whose seeded 32-bit hash is below `limit`."""
    subset_terms = F.filter("terms", lambda term: F.hash(term, seed) < limit)
    return bind(
        subset_terms,
        lambda terms: F.when(
            F.size(terms) > 0, F.hex(F.pmod(F.xxhash64(terms), 2**32))
        ).otherwise(""),
    )
