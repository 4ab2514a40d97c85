"""Corpus processing jobs. Each applies one operator to the full `documents` table in a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm import quality
from duewatch.llm.fingerprints import build_lexicon, fingerprint
from duewatch.llm.frames import stored, text_or_empty
from duewatch.llm.jaccard import JaccardJoin
from duewatch.llm.mixing import mix_to_targets, with_tokens_and_topic
from duewatch.llm.pieces import encode_pieces
from duewatch.llm.records import read_records, write_records
from duewatch.llm.repeats import count_covered_bytes, remove_repeats
from duewatch.llm.sharding import assign_shards, shard_for_key
from duewatch.llm.token_counts import count_tokens
from duewatch.llm.token_ids import TextEncoder
from duewatch.llm.toxicity import DEFAULT_THRESHOLD, screen_toxicity
from duewatch.sources.workspace import resolve_work_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and the per-language threshold."""
    docs = read_table(spark, data_dir).select("doc_id", "lang", "text")
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return screen_toxicity(docs, train_labels, keep_text=False).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as binary records, read them back, and return each record's token offset and checksum."""
    output_dir = resolve_work_dir(spark, work_dir)
    encoder = TextEncoder(
        spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2, by_word=True
    )
    write_records(read_table(spark, data_dir), output_dir, encoder)
    records = read_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return JaccardJoin(n=3, threshold=0.9).classes(read_table(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return fingerprint(docs, build_lexicon(docs))


def key_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned with `n_shards + 1` shards."""
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(doc_stats, n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the outlier bounds for its language and source."""
    docs = read_table(spark, data_dir).select("doc_id", "lang", "source", "text")
    counts_df = stored(quality.with_counts(docs).drop("text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = quality.apply_quality_rules(
        counts_df, quality.fit_outlier_bounds(counts_df)
    )
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate substrings of at least 400 bytes, and hash the remainder.

    A duplicate passage of more than 50 words can be shorter than 400 bytes. `n_passage_bytes` and `n_passages`
    count passages of more than 50 words regardless of byte length.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs, min_bytes=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        count_covered_bytes("passages").alias("n_passage_bytes"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return encode_pieces(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using the SentencePiece vocabulary as a unigram model."""
    docs = read_table(spark, data_dir).select("doc_id", "lang", "source", "text")
    return count_tokens(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, balancing sources, languages and topics."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "lang", "text")
    return mix_to_targets(stored(with_tokens_and_topic(docs).drop("text")))
