"""Count tokens for a unigram vocabulary using Viterbi search, without materializing the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ridgepole.llm.batches import map_partitions, run_sums
from ridgepole.llm.chunks import (
    CHUNK_SLICE_BYTES,
    ChunkCache,
    broadcast_vocabulary,
    vocabulary_path,
)
from ridgepole.llm.documents import select_texts

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_SCORE_STEPS = 1024
# BPE merge ranks start after the 256 base byte tokens.
_FIRST_MERGE_RANK = 257
# Protobuf fields appended to a model to stop its normaliser from adding or removing spaces.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


def count_tokens(
    docs: DataFrame, model_path: str | None = None, check: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each document; null or empty text has zero tokens.

    The SentencePiece model provides the normalisation, pieces and scores. The count is the length
    of the highest-scoring segmentation, as produced by a unigram tokenizer with this vocabulary,
    excluding BOS and EOS tokens. A BPE model is also treated as a unigram vocabulary, which closely
    approximates the BPE count. ``check`` adds ``n_model_tokens``, the count from the model itself.
    """
    path = model_path or vocabulary_path("piece_bpe_32k.model")
    model_broadcast = broadcast_vocabulary(docs.sparkSession, path)
    count_cols = ["n_tokens", "n_model_tokens"][: 1 + check]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        text_processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        word_processor = SentencePieceProcessor(
            model_proto=model_broadcast.value + _KEEP_SPACES
        )
        counter = UnigramCounter.of(text_processor)
        cache = ChunkCache(
            _find_space_split_points, pa.list_(pa.int64(), len(count_cols))
        )

        def count_word_tokens(words: list[str]) -> Iterator[tuple]:
            model_counts = (
                [map(len, word_processor.encode(words, num_threads=1))]
                if check and words
                else []
            )
            return zip(map(counter.count, words), *model_counts)

        for batch in batches:
            normalised = [
                text_processor.normalize(t).replace(SPACE_MARK, " ")
                for t in batch["text"].to_pylist()
            ]
            counts, bounds = cache.lookup(
                pa.array(normalised, pa.large_string()), count_word_tokens
            )
            columns = counts.flatten().to_numpy().reshape(-1, len(count_cols)).T
            yield [batch["doc_id"], *(run_sums(column, bounds) for column in columns)]

    schema = ", ".join(f"{name} long" for name in ["doc_id", *count_cols])
    return map_partitions(
        select_texts(docs), count_partition, schema, CHUNK_SLICE_BYTES
    )


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-special piece to its score, replacing space markers with plain spaces."""
    special_token_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(is_special(i) for is_special in special_token_checks)
    }


def log_probabilities(scores: Mapping[str, float]) -> Mapping[str, float]:
    """Return unigram scores unchanged, or convert integer BPE ranks to Zipf log probabilities.

    Converted scores are rounded to a binary fraction so that sums are exact and ties are preserved.
    """
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = math.log(len(scores)) + 1
    return {
        piece: -round(math.log(rank * harmonic_sum) * _SCORE_STEPS) / _SCORE_STEPS
        for rank, piece in enumerate(ranked_pieces, _FIRST_MERGE_RANK)
    }


class UnigramCounter:
    """Counts the tokens in a text's highest-scoring unigram segmentation.

    Ties between paths to a position are broken by the longest final piece. A character that is not
    itself in the vocabulary may be consumed as unknown. With byte fallback it counts as one token
    per byte; otherwise, a run of unknown characters counts as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> UnigramCounter:
        """Build a counter from a model's vocabulary."""
        scores = log_probabilities(piece_scores(model))
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError(
                "Expected a vocabulary whose pieces do not reach into the next word"
            )
        return cls(scores, any(map(model.is_byte, range(model.get_piece_size()))))

    def count(self, text: str) -> int:
        """Return the number of tokens in a normalised text."""
        best_scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_positions = []
        if not self._characters.issuperset(text):
            unknown_positions = [
                pos
                for pos in reversed(range(len(text)))
                if text[pos] not in self._characters
            ]
        run_end = -1
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        for last_pos, (length, score) in self._pieces.iter(text):
            while unknown_positions and unknown_positions[-1] < last_pos:
                run_end = self._pass_unknown(
                    text, unknown_positions.pop(), best_scores, counts, run_end
                )
            end = last_pos + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        while unknown_positions:
            run_end = self._pass_unknown(
                text, unknown_positions.pop(), best_scores, counts, run_end
            )
        return counts[-1]

    def _pass_unknown(
        self, text: str, pos: int, best_scores: list, counts: list, run_end: int
    ) -> int:
        """Consume an unknown character if it scores best; return the latest unknown run's end."""
        score = best_scores[pos] + self._unknown_score
        if score <= best_scores[pos + 1]:
            return run_end
        added_tokens = (
            len(text[pos].encode()) if self._byte_fallback else int(run_end != pos)
        )
        best_scores[pos + 1], counts[pos + 1] = score, counts[pos] + added_tokens
        return pos + 1


def _find_space_split_points(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
