"""Document toxicity scoring with a convolutional classifier and per-language rejection thresholds.

Labels are a DataFrame of `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and a document with
conflicting labels counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from duewatch.functions.columns import isin_integers
from duewatch.llm.blocks import (
    TextFunction,
    split_into_blocks,
    map_batches,
    map_texts,
    get_text_bytes,
)
from duewatch.llm.frames import (
    TEXT_KEY,
    pack_row,
    skew_join,
    stored,
    text_key,
    unpack_row,
    text_or_empty,
)
from duewatch.llm.text_cnn import TextCnn, TrainingConfig, hash_words
from duewatch.scale.joins import lookup_join, salted_join
from duewatch.scale.skew import find_heavy_keys
from duewatch.sources.schemas import BIGINT, struct_of
from duewatch.sources.small_frames import create_literal_df

DEFAULT_THRESHOLD = 0.7

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100

_MAX_EXAMPLES, _MAX_BYTES = 6000, 16 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = _MAX_EXAMPLES,
    max_bytes: int = _MAX_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train the classifier in a single task on a bounded, hash-based sample of untruncated labelled texts.

    Texts are deduplicated. A fifth of them is held out, so some remain for calibration even when labels are scarce.

    Args:
        max_examples, max_bytes: limits on the sample's text count and UTF-8 size. Sampling alternates between classes.
    """
    return _fit(
        docs, _sample_training_examples(docs, labels, max_examples, max_bytes), training
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[Row]:
    """Return the keys, sizes and labels of the texts sampled for training."""
    is_holdout = F.pmod(F.xxhash64(text_or_empty()), 5) == 0
    doc_sizes = docs.filter(~is_holdout).select(
        "doc_id", *text_key(), F.octet_length(text_or_empty()).alias("size")
    )
    candidates = stored(
        salted_join(
            doc_sizes,
            _aggregate_labels(labels),
            "doc_id",
            "inner",
            find_heavy_keys("doc_id", docs),
        )
        .groupBy("text_key", "size")
        .agg(F.min("doc_key").alias("doc_key"), F.max("toxic").alias("toxic"))
    )
    by_label = (
        candidates.filter(F.col("toxic") == label)
        .orderBy("text_key")
        .take(max_examples)
        for label in (0, 1)
    )
    examples, remaining_bytes = [], max_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*by_label))):
        if row.size <= remaining_bytes and len(examples) < max_examples:
            remaining_bytes -= row.size
            examples.append(row)
    return examples


def _fit(docs: DataFrame, examples: Sequence[Row], training: TrainingConfig) -> TextCnn:
    if not examples:
        return TextCnn.fit([], np.empty(0), training)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {}
        for block in split_into_blocks(batches):
            words.update(
                zip(block["text_key"].to_pylist(), hash_words(get_text_bytes(block)))
            )
        model = TextCnn.fit(
            [words[row.text_key] for row in examples],
            np.array([row.toxic for row in examples]),
            training,
        )
        yield pa.record_batch({"model": [model.to_bytes()]})

    keys = [(row.doc_key, row.text_key) for row in examples]
    sample = create_literal_df(
        docs.sparkSession, keys, struct_of(doc_key=BIGINT, text_key=BIGINT)
    )
    texts = (
        docs.select(*text_key(), "text")
        .join(F.broadcast(sample), TEXT_KEY, "semi")
        .dropDuplicates(["text_key"])
    )
    (model_row,) = map_batches(
        texts.repartition(1), fit_partition, "model binary"
    ).collect()
    return TextCnn.from_bytes(model_row.model)


def score_documents(
    docs: DataFrame, model: TextCnn, keep_text: bool = True
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 that depends only on the text.

    All rows are preserved, and long texts are never truncated. Null texts are scored as empty strings.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def init_task() -> TextFunction:
        classifier = TextCnn(weights.value)
        return lambda texts: [classifier.score(texts)]

    return map_texts(docs, init_task, "score double", keep_text)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` for each `lang` that maximizes F1 on all held-out labelled documents.

    Ties go to the threshold nearest the default, then to the higher one. Languages with fewer than
    `min_examples` of either class are omitted. Null is treated as its own language.
    """
    binned = scored.filter("calibrates").select(
        "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    )
    histogram = (
        skew_join(binned, _aggregate_labels(labels), ["doc_id"], "inner")
        .groupBy("lang", "step", "toxic")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_toxic = F.col("toxic") == 1
    is_flagged = F.col("step") >= F.col("cut")
    grid = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    ).groupBy("lang", "cut")
    metrics = grid.agg(
        F.try_divide(
            2 * count_where(is_toxic & is_flagged),
            count_where(is_toxic) + count_where(is_flagged),
        ).alias("f1"),
        F.least(count_where(is_toxic), count_where(~is_toxic)).alias("examples"),
    ).filter(F.col("examples") >= min_examples)
    sort_key = F.struct(
        "f1", -F.abs(F.col("cut") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)), "cut"
    )
    return stored(
        metrics.groupBy("lang").agg(
            (F.max_by("cut", sort_key) / _THRESHOLD_STEPS).alias("threshold")
        )
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the `threshold` for each row's language (or the default) and a `rejected` flag for scores at or above it."""
    join_key = F.to_json(F.array("lang")).alias("language")
    packed = scored.select(pack_row(), "score", join_key)
    joined = lookup_join(
        packed, thresholds.select(join_key, "threshold"), "language", "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unpack_row(joined, threshold=threshold, rejected=F.col("score") >= threshold)


def screen_toxicity(
    docs: DataFrame, labels: DataFrame, keep_text: bool = True
) -> DataFrame:
    """Train, score and calibrate, returning every row with `score`, `calibrates`, `threshold` and `rejected`.

    `calibrates` is true for every text outside the training sample, and all such rows with a label are used to tune
    the thresholds. Unless the training sample contains both classes, no score reaches the default threshold.
    """
    examples = _sample_training_examples(docs, labels, _MAX_EXAMPLES, _MAX_BYTES)
    in_training_set = isin_integers("text_key", (row.text_key for row in examples))
    with_holdout_flag = unpack_row(
        docs.select(pack_row(), *text_key()), calibrates=~in_training_set
    )
    scored = stored(
        score_documents(
            with_holdout_flag, _fit(docs, examples, TrainingConfig()), keep_text
        )
    )
    return apply_thresholds(scored, calibrate_thresholds(scored, labels))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
