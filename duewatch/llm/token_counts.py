"""Token counting for unigram tokenizers, without materializing the tokens."""

from __future__ import annotations

from math import inf
from pathlib import Path

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from duewatch.llm.blocks import TextFunction, map_texts
from duewatch.llm.chunk_table import (
    CHUNK_BLOCK_BYTES,
    SHARED_TABLE_BYTES,
    build_chunk_table,
)
from duewatch.llm.hashing import sizes_to_offsets
from duewatch.llm.pieces import PieceModel

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class UnigramCounter(PieceModel):
    """Token counter that treats the pieces and scores of a SentencePiece model as a unigram vocabulary."""

    result_type = pa.int64()

    def __init__(self, model: bytes) -> None:
        super().__init__(model)
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(self.pieces))
            if not any(check(id_) for check in special_checks)
        ]
        scores = {self.pieces[id_]: processor.get_score(id_) for id_ in normal_ids}
        self._automaton = Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (-len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._spells_bytes = any(map(processor.is_byte, range(len(self.pieces))))

    def segment(self, chunks: list[str]) -> list:
        """Return the token count of each boundary-marked word."""
        return [self.count(word) for word in chunks]

    def count(self, word: str) -> int:
        """Count tokens with a Viterbi search that stores the best score and count per position, without backpointers.

        Matches are ordered by end position, longest first. Only a strictly better score replaces an
        earlier one, so ties go to the longest final piece, matching the tokenizers' own behavior.
        """
        matches = self._automaton.iter(word)
        unknown_score = self._unknown_score
        if not self._alphabet.issuperset(word):
            unknown_matches = [
                (i, (-1, unknown_score))
                for i, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches])
        # Entry i represents the prefix through character i; the last entry represents the empty prefix.
        best = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_scores = [0.0] * (len(word) + 1)
        for end, (prev_offset, score) in matches:
            path_score = best[end + prev_offset] + score
            if path_score > best[end]:
                if score != unknown_score:
                    n_tokens = 1
                elif self._spells_bytes:
                    n_tokens = len(word[end].encode())
                else:
                    n_tokens = int(last_scores[end - 1] != unknown_score)
                best[end], counts[end], last_scores[end] = (
                    path_score,
                    counts[end + prev_offset] + n_tokens,
                    score,
                )
        return counts[len(word) - 1]


def count_tokens(
    docs: DataFrame, model_file: str, table_bytes: int = SHARED_TABLE_BYTES
) -> DataFrame:
    """Replace `text` with `n_tokens`, the length of its best-scoring segmentation, excluding BOS and EOS tokens.

    An Aho-Corasick automaton finds vocabulary matches for a count-only Viterbi search, which runs once per
    distinct boundary-marked word. Scores are summed in double precision. Out-of-vocabulary characters count as one
    token per byte if the model has byte fallback; otherwise a run of them is one token. Scores from non-unigram
    models are used as they are, so the result may differ from such a model's own segmentation.

    All rows are preserved, regardless of their other columns. Null and empty texts have no tokens, and long texts
    are never truncated.

    Args:
        table_bytes: size limit for the words in the shared lookup table. Rarer words are counted on the fly.
    """
    model = Path(model_file).read_bytes()
    open_table = build_chunk_table(docs, lambda: UnigramCounter(model), table_bytes)

    def init_task() -> TextFunction:
        table = open_table()

        def count_block(texts: list[bytes]) -> list:
            counts, offsets = table.look_up(texts)
            cumulative_counts = sizes_to_offsets(counts.to_numpy())[offsets]
            return [cumulative_counts[1:] - cumulative_counts[:-1]]

        return count_block

    return map_texts(
        docs, init_task, "n_tokens long", keep_text=False, block_bytes=CHUNK_BLOCK_BYTES
    )
