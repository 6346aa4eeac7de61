"""Token counting with a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds the vocabulary pieces ending at each character. The search tracks only the best
score at that position, its token count and its last piece. It follows the tokenizer's own rules:

- Scores are summed in double precision, and ties go to the longer last piece.
- An out-of-vocabulary character scores 10 below the lowest-scoring piece. It is encoded as bytes if the
  vocabulary supports byte fallback; otherwise a run of such characters is one token.
- In a unigram vocabulary any piece may follow any other. In a BPE vocabulary, a piece may follow another
  only if merging their characters reproduces both. Exactly one segmentation satisfies this for all adjacent
  pieces: the one produced by running BPE on the whole text.
"""

from __future__ import annotations

import functools
import heapq
import math
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cellmart.llm.blocks import BlockFunction, map_texts

# SentencePiece's whitespace marker, and its penalty for an unknown character.
SPACE, _UNKNOWN_PENALTY = "▁", 10.0

# Pre-tokenization patterns, finest first: split at spaces and around runs of Latin letters, at spaces only, or not at all.
_LATIN = r"A-Za-z\u00C0-\u024F\u1E00-\u1EFF"
_WORD_PATTERNS = (
    re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(".+", re.DOTALL),
)

_REMEMBERED_WORDS = 1 << 19
_LONGEST_REMEMBERED = 64
_REMEMBERED_PAIRS = 1 << 20
_MAX_MODEL_BYTES = 64 << 20


def _is_bpe_boundary(scores: Mapping[str, float], prev_piece: str, piece: str) -> bool:
    """Return whether BPE on the concatenated pieces (highest score first, leftmost on ties) ends with ``piece``."""
    symbols = list(prev_piece + piece)
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            break
        merge_index = merge_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)
    return symbols[-1] == piece


class TokenCounter(dict):
    """Counts tokens in normalized text. The underlying dict caches the counts of recent words."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        trained_by_merges: bool = False,
    ):
        super().__init__()
        self._scores = scores
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (piece, -len(piece), score, True))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._longest_piece = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._any_order = not trained_by_merges
        self._follows: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tried = 0
        # Words can be counted independently if no token spans a word boundary. A run of unknown characters might.
        patterns = _WORD_PATTERNS[0 if byte_fallback else 1 if SPACE in scores else 2 :]
        self._words = next(
            pattern for pattern in patterns if all(map(pattern.fullmatch, scores))
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the best segmentation of a text."""
        return sum(map(self.__getitem__, self._words.findall(text)))

    def __missing__(self, word: str) -> int:
        token_count = self._search(word)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = token_count
        return token_count

    def _candidates(
        self, text: str
    ) -> Iterator[tuple[int, tuple[str, int, float, bool]]]:
        """Return all matching pieces and unknown characters, ordered by end position and then longest first."""
        if self._characters.issuperset(text):
            return self._pieces.iter(text)
        unknown = (
            (position, (character, -1, self._unknown_score, False))
            for position, character in enumerate(text)
            if character not in self._characters
        )
        return heapq.merge(self._pieces.iter(text), unknown, key=itemgetter(0))

    def _tokens_for_unknown(self, character: str, prev_piece: str) -> int:
        return (
            len(character.encode())
            if self._byte_fallback
            else int(not prev_piece or prev_piece in self._scores)
        )

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether an uncached pair of pieces is a valid BPE boundary, and cache the result."""
        self._pairs_tried += 1
        if self._pairs_tried % _REMEMBERED_PAIRS == 0:
            self._follows.clear()
        self._follows[piece][prev_piece] = allowed = _is_bpe_boundary(
            self._scores, prev_piece, piece
        )
        return allowed

    def _search(self, text: str) -> int:
        # Viterbi states for the most recent positions: (score, token count, last piece).
        states = deque(maxlen=self._longest_piece)
        best = (0.0, 0, "")
        unreachable = (-math.inf, 0, "")
        position = -1
        is_unigram = self._any_order
        boundary_cache = self._follows
        for end, (piece, offset, score, is_known) in self._candidates(text):
            if end != position:
                states.append(best)
                position, best = end, unreachable
            prev_score, token_count, prev_piece = states[offset]
            if prev_score + score > best[0]:
                allowed = is_unigram or boundary_cache[piece].get(prev_piece)
                if allowed or (allowed is None and self._may_follow(prev_piece, piece)):
                    best = (
                        prev_score + score,
                        token_count
                        + (
                            1
                            if is_known
                            else self._tokens_for_unknown(piece, prev_piece)
                        ),
                        piece,
                    )
        return best[1]


def _is_bpe_model(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which SentencePiece supports only for unigram models."""
    try:
        processor.nbest_encode("text", nbest_size=2)
    except RuntimeError:
        return True
    return False


@functools.lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> BlockFunction:
    """Build a token counter for a SentencePiece model. Each worker reuses it, and its word cache, across tasks."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    counter = TokenCounter(
        scores, any(map(processor.is_byte, piece_ids)), _is_bpe_model(processor)
    )

    def count_block(texts: pa.Array) -> Iterator[int]:
        return (counter.count(processor.normalize(text)) for text in texts.to_pylist())

    return count_block


def count_tokens(
    documents: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column of that name.

    ``model_file`` is the driver-local path of a unigram or BPE SentencePiece model. Texts are counted without
    truncation or BOS/EOS tokens, and special and user-defined token strings are treated as plain text.
    Null and empty texts have zero tokens. Duplicate rows are preserved, and empty input gives an empty result.
    """
    if Path(model_file).stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large to be sent to every task")
    counter_factory = functools.partial(
        _get_token_counter, Path(model_file).read_bytes()
    )
    return documents.withColumn(
        "n_tokens", map_texts(text_col, counter_factory, "long")
    )
