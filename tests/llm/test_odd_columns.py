"""Tests that operators pass through extra columns of any type, even if their names collide with intermediate columns."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duewatch import llm
from duewatch.llm import quality
from duewatch.llm.fingerprints import build_lexicon, fingerprint
from duewatch.llm.frames import stored
from duewatch.llm.jaccard import JaccardJoin
from duewatch.llm.mixing import mix_to_targets, with_tokens_and_topic
from duewatch.llm.pieces import encode_pieces
from duewatch.llm.repeats import remove_repeats
from duewatch.llm.sharding import assign_shards
from duewatch.llm.toxicity import screen_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_same_rows

EDGE_CASE_TYPES = {
    "a_map": "map('k', array(named_struct('x', doc_id)))",
    "a_time": "timestamp_micros(doc_id)",
    "a_decimal": "cast(doc_id / 3 as decimal(20, 5))",
    "some_bytes": "x'ff00'",
}

OPERATORS = {
    "toxicity": lambda docs: screen_toxicity(
        docs, docs.select("doc_id", F.lit(0).alias("toxic"))
    ),
    "near copies": lambda docs: JaccardJoin(counter_bits=8).keep_one_per_class(docs),
    "fingerprints": lambda docs: fingerprint(docs, build_lexicon(docs)),
    "shards": lambda docs: assign_shards(docs, 2),
    "quality": lambda docs: quality.apply_quality_rules(
        quality.with_counts(docs), quality.fit_outlier_bounds(quality.with_counts(docs))
    ),
    "repeats": remove_repeats,
    "mixing": lambda docs: mix_to_targets(with_tokens_and_topic(docs)),
    "pieces": lambda docs: encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return three documents with a column for every snake_case string literal in the package source."""
    source_code = "".join(
        file.read_text(encoding="utf-8")
        for file in Path(llm.__file__).parent.glob("*.py")
    )
    column_names = sorted(
        set(re.findall(r'"([a-z_]+)"', source_code)) - set(DOCUMENT_SCHEMA.names)
    )
    base_df = create_documents_df(
        spark, [(1, generate_text(1, 100)), (2, generate_text(2, 100)), (3, None)]
    )
    edge_case_exprs = (f"{expr} AS {name}" for name, expr in EDGE_CASE_TYPES.items())
    return stored(
        base_df.selectExpr(
            "*",
            *edge_case_exprs,
            *(f"date '2026-07-01' AS `{name}`" for name in column_names),
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_unless_overwritten_by_output(docs, name):
    result = OPERATORS[name](docs)
    preserved_columns = [
        column for column, dtype in docs.dtypes if (column, dtype) in result.dtypes
    ]
    assert (
        set(docs.columns) - set(result.columns) <= {"text"}
        and len(docs.columns) - len(preserved_columns) <= 10
    )
    assert set(EDGE_CASE_TYPES) <= set(preserved_columns)
    assert_same_rows(result.select(preserved_columns), docs.select(preserved_columns))
