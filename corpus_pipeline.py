"""Pipeline that turns raw documents into the token ids of a training mixture: `run(spark, sf_dir)`.

The input directory contains the Parquet tables `documents` and `labels`. Each stage consumes the full output of
the previous stage. All stages except the last preserve their input columns, including any extra ones. All columns
are nullable and the table may be empty; see the operators in `duewatch.llm` for how these cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.frames import pack_row, stores_only_result, unpack_row
from duewatch.llm.jaccard import JaccardJoin
from duewatch.llm.mixing import mix_to_targets, with_tokens_and_topic
from duewatch.llm.pieces import encode_pieces
from duewatch.llm.queries import PIECE_MODEL, read_table, tokenizer_path
from duewatch.llm.repeats import remove_repeats
from duewatch.llm.toxicity import screen_toxicity

# Low enough to catch fifty words of prose, high enough to ignore a stock phrase or a licence line.
MIN_DUPLICATE_BYTES = 200

# Passages of over fifty words qualify even below the byte threshold (e.g. a list of numbers).
MIN_DUPLICATE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as an empty string."""
    screened_df = screen_toxicity(
        _select_operator_inputs(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(screened_df.filter("not rejected"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id in each cluster.

    Documents with no words are always kept.
    """
    return JaccardJoin(n=5, threshold=0.8).keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages and drop documents that become empty as a result.

    `n_chars` is recomputed for modified texts. Other rows, including those with null or empty text, are unchanged.
    """
    deduped_df = remove_repeats(
        _select_operator_inputs(docs),
        MIN_DUPLICATE_BYTES,
        min_words=MIN_DUPLICATE_WORDS,
    )
    filtered_df = deduped_df.filter("n_removed = 0 or kept_text != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
        F.col("row.n_chars")
    )
    return _restore_columns(
        filtered_df.withColumns(
            {
                "text": F.col("kept_text"),
                "row": filtered_df.row.withField("n_chars", n_chars),
            }
        ),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count, downweighting the largest sources, languages and topics."""
    mixed_df = mix_to_targets(
        with_tokens_and_topic(_select_operator_inputs(docs, "source", "lang"))
    )
    return _restore_columns(mixed_df.filter("selected"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing `text` with `ids`, `n_tokens` and the round-tripped `decoded` text."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    A stage's intermediate tables are cleaned up before the next stage starts.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stores_only_result(stage)(spark, docs, sf_dir)
    return docs


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, packing all but `text` into `row` to avoid collisions with its output."""
    return docs.select(
        pack_row().dropFields("text").alias("row"), "doc_id", "text", *columns
    )


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return unpack_row(packed_df, text=F.col("text")).select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )
