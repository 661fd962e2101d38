"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a word. The Viterbi pass over them tracks
only the best score and that path's token count, so it needs no lattice or backtracking.

Counts match the ``tokenizers`` library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer:
scores are summed in double precision, and ties go to the path with the longest final piece. Texts
are not normalized. Counting takes a single pass with no shuffle.
"""

import math
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from typing import NamedTuple

import ahocorasick
import sentencepiece
from pyspark.sql import Column

from gridledger.llm.tasks import WORD_CACHE_SIZE, map_texts

WORD_START = "▁"
# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """The pieces of a unigram tokenizer, with their scores."""

    scores: Mapping[str, float]
    # If true, unknown characters count as one token per byte. Otherwise each run counts as one.
    byte_fallback: bool = False


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the text pieces and their scores from a SentencePiece model.

    BPE models store integer ranks instead of log-probabilities, so scores are estimated with Zipf's
    law. The resulting unigram tokenizer approximates the BPE token counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = range(model.get_piece_size())
    regular_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked, 1)
        }
    return Vocabulary(scores, any(map(model.is_byte, ids)))


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text in linear time. Null or empty text counts as 0.

    Special token strings are treated as ordinary text. The result depends on no other column or
    row, so duplicate rows get the same count and empty input yields empty output.
    """
    return map_texts(text, partial(_make_text_counter, vocabulary), "long")


def _make_text_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    count_word_tokens = lru_cache(WORD_CACHE_SIZE)(_make_word_counter(vocabulary))

    def count_text_tokens(text: str) -> int:
        words = text.replace(WORD_START, " ").removeprefix(" ").split(" ")
        return sum(map(count_word_tokens, words)) if text else 0

    return count_text_tokens


def _make_word_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    # A match is (length, score, token count). A count of 0 marks an unknown character that can be
    # fused with adjacent unknown characters.
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    known_chars = {piece for piece in vocabulary.scores if len(piece) == 1}
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def find_matches(word: str):
        """Return matches ordered by end index, then by descending length."""
        if known_chars.issuperset(word):
            return automaton.iter(word)
        unknown_matches = [
            (
                index,
                (
                    1,
                    unknown_score,
                    len(char.encode()) if vocabulary.byte_fallback else 0,
                ),
            )
            for index, char in enumerate(word)
            if char not in known_chars
        ]
        return sorted(
            [*automaton.iter(word), *unknown_matches], key=lambda match: match[0]
        )

    def count_word_tokens(word: str) -> int:
        word = WORD_START + word
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_run_end = None
        for last_index, (length, score, num_tokens) in find_matches(word):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(start != unknown_run_end)
                    unknown_run_end = end
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[start] + num_tokens,
                )
        return token_counts[-1]

    return count_word_tokens
