"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "doc_key",
    "text_key",
    "bucket",
    "digest",
    "count",
    "cell",
    "_salt",
    "_rank",
    "odd.name",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "vé", "zü", "on", "th")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced, deleted or duplicated."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text((seed, edit_index), 1)], [words[pos]] * 2]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (901, None, None, None),
        (902, "", "en", None),
        (903, " \t\n\x0b\x0c\r ", None, "web"),
        (None, generate_text("no id", 90), "en", "web"),
        (None, generate_text("no id either", 90), "en", "web"),
        (None, None, None, None),
        (904, generate_text("row twice", 90), "de", "web"),
        (904, generate_text("row twice", 90), "de", "web"),
        (905, generate_text("one id", 90), "de", "books"),
        (905, generate_text("two texts", 90), "de", "books"),
        (906, generate_text("very long", 40_000), "en", "books"),
        (907, "x" * 3000, "en", "web"),
        (
            908,
            "  Ünḯcode ▁ 梦😀 a b \x00 İΣ <s> <|endoftext|> it's 12,5 ",
            "fr",
            "web",
        ),
        (-(2**63), "one", "fr", "web"),
        (2**63 - 1, "One", "fr", "web"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, lang, source). Omitted trailing values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns. Each holds its own name."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_kept(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)
