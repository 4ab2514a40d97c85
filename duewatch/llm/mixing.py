"""Sample a corpus to match source, language and topic targets using iterative proportional fitting (raking)."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.llm.frames import (
    WORD_PATTERN,
    pack_row,
    stored,
    stores_only_result,
    unpack_row,
    text_or_empty,
)
from duewatch.scale.joins import lookup_join
from duewatch.sources.small_frames import create_literal_df

# Target token distribution for a column: either a weight per value, or an exponent applied to the current
# proportions. An exponent of 1 preserves the distribution and 0 makes it uniform.
Target = Mapping[object, float] | float

# Downweight the largest sources, languages and topics.
BALANCED_TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.7}

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 5000

# Cap weights to prevent overflow when targets conflict.
_MAX_WEIGHT = 1e100


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add proxy `n_tokens` and `topic` columns to a corpus that does not have them yet.

    `n_tokens` is the word count. `topic` is a MinHash of the words with at least seven letters, modulo `n_topics`,
    so texts that share more of those words are more likely to get the same topic. It is null for texts with no
    such words.
    """
    long_words = F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}{7,}"), 0)
    min_hash = F.array_min(
        F.transform(long_words, lambda word: F.xxhash64(F.lower(word)))
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    return docs.withColumns(
        {
            "n_tokens": n_words.cast("long"),
            "topic": F.pmod(min_hash, n_topics).cast("int"),
        }
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    keep_share: float = 0.6,
    seed: int = 0,
    max_cells: int = 200_000,
) -> DataFrame:
    """Add `probability` and `selected`, so that the selected rows' `n_tokens` meet all targets in expectation.

    Tokens are summed per cell (a combination of target column values), cell weights are raked to the targets, and
    each row is sampled with its cell's probability. Sampling is without replacement: a value with too few tokens
    for its target is selected in full, and the shortfall is redistributed among the other values. Conflicting
    targets trigger a warning, and the weights from the last iteration are used.

    All input rows are returned. Null is treated as a regular value, and values missing from explicit weights get
    zero weight. Null or negative token counts are treated as zero. Sampling hashes the seed and `doc_id`, falling
    back to `n_tokens` for null IDs, so reruns select the same rows and duplicate IDs get the same random value.
    The text is not inspected.

    Args:
        keep_share: Fraction of all tokens to select.
        max_cells: Maximum number of cells to collect and fit in memory. Above this, the same algorithm runs in Spark.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one target, and a keep_share above 0 and at most 1"
        )
    target_params = (
        target.values() if isinstance(target, Mapping) else [target]
        for target in targets.values()
    )
    if not all(0 <= param < inf for params in target_params for param in params):
        raise ValueError("weights and exponents must be finite and not negative")
    values = F.struct(*(docs[name] for name in targets))
    token_sum = F.sum(F.greatest(F.col("n_tokens"), F.lit(0)))
    cell_totals = docs.groupBy(values.alias("values")).agg(token_sum.alias("tokens"))
    cells = stored(cell_totals.withColumn("cell", F.to_json("values")))
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    fit = _fit_in_memory if n_cells <= max_cells else _fit_in_spark
    probabilities = fit(cells, targets, keep_share * (total_tokens or 0))

    random_value = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.coalesce("doc_id", "n_tokens")), 11
        )
        / 2.0**53
    )
    rows = docs.select(
        pack_row(), F.to_json(values).alias("cell"), random_value.alias("draw")
    )
    joined = lookup_join(rows, probabilities, "cell", "left", max_cells)
    return unpack_row(
        joined,
        probability=F.col("probability"),
        selected=F.col("draw") < F.col("probability"),
    )


def rake(
    cell_tokens: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute each cell's sampling fraction by iterative proportional fitting.

    A margin is a pair of arrays: the value index of each cell and the token target of each value. For each margin
    in turn, cell weights are scaled by the ratio of target to expected tokens. Weights may exceed 1, but sampling
    fractions are capped at 1.
    """
    weights = np.ones(len(cell_tokens))

    def scale_to_margin(margin_idx: int) -> float:
        value_indices, target_tokens = margins[margin_idx]
        expected_tokens = np.bincount(
            value_indices, cell_tokens * weights.clip(max=1), len(target_tokens)
        )
        factors = np.divide(
            target_tokens,
            expected_tokens,
            out=np.sign(target_tokens),
            where=expected_tokens > 0,
        )
        np.minimum(weights * factors[value_indices], _MAX_WEIGHT, out=weights)
        return np.abs(expected_tokens - target_tokens).sum() / max(
            target_tokens.sum(), 1
        )

    _scale_until_converged(scale_to_margin, len(margins))
    return weights.clip(max=1)


def _scale_until_converged(
    scale_to_margin: Callable[[int], float], n_margins: int
) -> None:
    """Scale to each margin in turn until all relative errors are within tolerance, or warn at the iteration limit."""
    for _ in range(_MAX_ITERATIONS):
        max_error = max(map(scale_to_margin, range(n_margins)))
        if max_error < _TOLERANCE:
            return
    warnings.warn(
        f"the targets cannot all be met; {max_error:.2%} of the tokens stay misplaced",
        stacklevel=2,
    )


def _solve_tokens_per_weight(
    budget: float, compute_totals: Callable[[float], Sequence[float | None]]
) -> float:
    """Find the tokens per unit weight that fill the budget, with each value capped at its available tokens.

    `compute_totals(rate)` returns the total tokens of values capped at that rate and the total weight of the rest.
    """
    rate = 0.0
    while True:
        capped_tokens, uncapped_weight = compute_totals(rate)
        next_rate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _fit_in_memory(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    rows = sorted(cells.collect(), key=lambda row: row["cell"])
    cell_tokens = np.array([row["tokens"] for row in rows], float)

    def build_margin(col_idx: int, target: Target) -> tuple[np.ndarray, np.ndarray]:
        value_to_idx = {}
        value_indices = np.array(
            [
                value_to_idx.setdefault(row["values"][col_idx], len(value_to_idx))
                for row in rows
            ],
            np.int64,
        )
        available = np.bincount(value_indices, cell_tokens).astype(float)
        if isinstance(target, Mapping):
            weights = np.array([target.get(value, 0) for value in value_to_idx], float)
        else:
            weights = np.where(available > 0, available**target, 0)

        def compute_totals(rate: float) -> Sequence[float]:
            is_capped = available <= rate * weights
            return available[is_capped].sum(), weights[~is_capped].sum()

        return value_indices, np.minimum(
            available, _solve_tokens_per_weight(budget, compute_totals) * weights
        )

    fractions = rake(
        cell_tokens,
        [
            build_margin(col_idx, target)
            for col_idx, target in enumerate(targets.values())
        ],
    )
    probabilities = list(zip((row["cell"] for row in rows), fractions.tolist()))
    return create_literal_df(
        cells.sparkSession,
        probabilities,
        StructType.fromDDL("cell string, probability double"),
    )


@stores_only_result
def _fit_in_spark(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    available, expected_tokens, target_tokens, fraction = (
        F.col("stock"),
        F.col("taken"),
        F.col("wanted"),
        F.least("weight", F.lit(1.0)),
    )

    def build_margin(name: str, target: Target) -> tuple[Column, DataFrame]:
        value = F.col("values")[name]
        value_totals = stored(
            cells.groupBy(value.alias("value")).agg(F.sum("tokens").alias("stock"))
        )
        if isinstance(target, Mapping):
            cases = (
                F.when(F.col("value").eqNullSafe(label), float(label_weight))
                for label, label_weight in target.items()
            )
            weight = F.coalesce(*cases, F.lit(0.0))
        else:
            weight = F.when(available > 0, F.pow(available, float(target))).otherwise(
                0.0
            )

        def compute_totals(rate: float) -> Sequence[float | None]:
            is_capped = available <= rate * weight
            return value_totals.agg(
                F.sum(F.when(is_capped, available)), F.sum(F.when(~is_capped, weight))
            ).first()

        capped_target = F.least(
            available, _solve_tokens_per_weight(budget, compute_totals) * weight
        ).alias("wanted")
        return F.to_json(F.array(value)), value_totals.select(
            F.to_json(F.array("value")).alias("key"), capped_target
        )

    margins = [build_margin(name, target) for name, target in targets.items()]
    weighted = cells.withColumn("weight", F.lit(1.0))

    def scale_to_margin(margin_idx: int) -> float:
        nonlocal weighted
        join_key, margin_targets = margins[margin_idx]
        keyed = weighted.withColumn("key", join_key)
        totals = stored(
            keyed.groupBy("key")
            .agg(F.sum(F.col("tokens") * fraction).alias("taken"))
            .join(margin_targets, "key")
        )
        factor = F.coalesce(
            F.try_divide(target_tokens, expected_tokens), F.signum(target_tokens)
        )
        scaled = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
        weighted = stored(
            lookup_join(keyed, totals, "key", "inner").select(
                *cells.columns, scaled.alias("weight")
            )
        )
        return totals.agg(
            F.sum(F.abs(expected_tokens - target_tokens))
            / F.greatest(F.sum(target_tokens), F.lit(1))
        ).first()[0]

    _scale_until_converged(scale_to_margin, len(margins))
    return weighted.select("cell", fraction.alias("probability"))
