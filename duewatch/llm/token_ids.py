"""Batch text encoding with a Hugging Face `tokenizers` file."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duewatch.llm.chunk_table import ChunkTable, concat_token_ids


class TextEncoder:
    """Encodes texts as token ids, without the tokenizer's special tokens, and appends `end_id` to each.

    Args:
        tokenizer_file: only needs to exist on the driver.
        by_word: encode each distinct word once per worker, which is several times faster. Only valid for tokenizers
            that split on whitespace and discard it; one that fails a spot check for this raises `ValueError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        if by_word:
            probe = " It's\tan\r\n odd,  1 "
            text_ids, *ids_per_word = _Segmenter(definition, by_word).segment(
                [probe, *probe.split()]
            )
            if text_ids != [id_ for ids in ids_per_word for id_ in ids]:
                raise ValueError(
                    "this tokenizer's ids depend on white space, so it cannot encode word by word"
                )
        self._end_id, self._by_word = end_id, by_word
        # Workers cache broadcast values between tasks, so the lookup table stored in this dict is reused too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        state = self._state.value
        if "table" not in state:
            state["table"] = ChunkTable(_Segmenter(state["definition"], self._by_word))
        return concat_token_ids(*state["table"].look_up(texts), [], [self._end_id])


class _Segmenter:
    result_type = pa.list_(pa.int32())

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        column = pa.array(texts, pa.binary()).view(pa.string())
        if not self._by_word:
            return column, np.arange(len(texts) + 1)
        words = pc.ascii_split_whitespace(column)
        return words.flatten(), words.offsets.to_numpy()

    def segment(self, chunks: list[str]) -> list:
        return [
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        ]
