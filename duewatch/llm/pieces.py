"""SentencePiece encoding and decoding, using a lookup table of the corpus's distinct marker-prefixed words."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from duewatch.llm.blocks import TextFunction, map_texts
from duewatch.llm.chunk_table import (
    CHUNK_BLOCK_BYTES,
    SHARED_TABLE_BYTES,
    build_chunk_table,
    to_token_id_array,
    get_token_id_type,
    concat_token_ids,
)
from duewatch.llm.frames import pack_row, unpack_row
from duewatch.llm.hashing import sizes_to_offsets

# SentencePiece replaces spaces with this marker and prepends one to the text.
WORD_BOUNDARY_MARKER = "▁"


class PieceModel:
    """A SentencePiece model whose pieces never cross word boundaries.

    A word is a run of boundary markers plus everything up to the next marker. Because no piece spans words, each
    word is tokenized the same way regardless of context. Models without this property raise `ValueError`.
    """

    result_type = pa.list_(pa.int32())

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pieces = self.processor.id_to_piece(
            list(range(self.processor.piece_size()))
        )
        if (
            self.processor.normalize("a b")
            != f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b"
        ):
            raise ValueError("the model does not put a marker before every word")
        if any(
            map(
                re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}").search,
                self.pieces,
            )
        ):
            raise ValueError("the model has pieces that span several words")

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Apply the model's normalisation and split the texts into marker-prefixed words."""
        normalised = [self.processor.normalize(text) for text in texts]
        joined = b"".join(normalised)
        marker = WORD_BOUNDARY_MARKER.encode()
        data = np.frombuffer(joined, np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        marker_starts = np.flatnonzero(data == marker[0])
        marker_starts = marker_starts[
            (data[marker_starts + 1] == marker[1])
            & (data[marker_starts + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_starts[np.diff(marker_starts, prepend=0) != len(marker)]] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def segment(self, chunks: list[str]) -> list:
        """Return the token IDs of each word. SentencePiece adds the leading marker itself, except for empty input."""
        id_lists = self.processor.encode(
            [word[1:].replace(WORD_BOUNDARY_MARKER, " ") for word in chunks],
            num_threads=1,
        )
        return [
            ids or [self.processor.piece_to_id(WORD_BOUNDARY_MARKER)]
            for ids in id_lists
        ]


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    begin_and_end: bool = True,
    packed: bool = False,
    decoded: bool = False,
    table_bytes: int = SHARED_TABLE_BYTES,
) -> DataFrame:
    """Replace `text` with `n_tokens` and `ids`, matching SentencePiece's encoding of the full text.

    Spark tokenizes the corpus's distinct words into a lookup table. Each task then looks up the words of its own
    documents, which avoids shuffling the texts.

    All input rows are returned, regardless of their other columns. Null text is treated as empty and yields only
    the BOS and EOS IDs. Texts are never truncated.

    Args:
        model_file: Path to the model, which only needs to exist on the driver.
        begin_and_end: Add the model's BOS and EOS IDs.
        packed: Return the IDs as little-endian uint32 values in a binary column.
        decoded: Also return the `decoded` column of `decode_pieces`, computed in the same pass.
        table_bytes: Size limit for the words in the shared lookup table. Rarer words are tokenized on demand.
    """
    model = Path(model_file).read_bytes()
    processor = PieceModel(model).processor
    bos_ids, eos_ids = (
        [id_] if begin_and_end and id_ >= 0 else []
        for id_ in (processor.bos_id(), processor.eos_id())
    )
    open_table = build_chunk_table(docs, lambda: PieceModel(model), table_bytes)

    def create_encoder() -> TextFunction:
        table = open_table()

        def encode(texts: list[bytes]) -> list:
            sequences = concat_token_ids(*table.look_up(texts), bos_ids, eos_ids)
            columns = [
                [len(ids) for ids in sequences],
                to_token_id_array(sequences, packed),
            ]
            if decoded:
                columns.append(
                    [
                        table.segmenter.processor.decode(ids.tolist())
                        for ids in sequences
                    ]
                )
            return columns

        return encode

    result_schema = f"n_tokens long, ids {get_token_id_type(packed)}" + (
        ", decoded string" if decoded else ""
    )
    return map_texts(
        docs,
        create_encoder,
        result_schema,
        keep_text=False,
        block_bytes=CHUNK_BLOCK_BYTES,
    )


def decode_pieces(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """Add a `decoded` column by decoding the `ids` array with SentencePiece. Null arrays decode to null."""
    model = Path(model_file).read_bytes()

    def decode(batches):
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [
                (
                    processor.decode(ids.values.to_numpy().tolist())
                    if ids.is_valid
                    else None
                )
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"row": batch["row"], "decoded": pa.array(texts, pa.string())}
            )

    input_df = encoded_docs.select(pack_row(), "ids")
    decoded_df = input_df.mapInArrow(
        decode, input_df.selectExpr("row", "string(null) AS decoded").schema
    )
    return unpack_row(decoded_df, decoded=decoded_df["decoded"])
