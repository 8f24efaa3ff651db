"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a word into the pieces whose log probabilities add
up to the most. An Aho-Corasick automaton finds all pieces in one pass over the
word, in order of their ends and the longest first; for each position the best
sum and its number of pieces are enough to carry on. Where two splits are worth
the same, the one whose last piece is longer stays, as in the tokenizer. Words
are split at blanks, and each distinct word is counted once per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.memo import Memo

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0


def ranked_pieces(model_file: str | Path) -> dict[str, float]:
    """Pieces of a SentencePiece model with log probabilities by Zipf's law.

    For models that rank their pieces by frequency without giving
    probabilities: the piece of rank r has one in proportion to 1 / r. Control
    and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
    ids.sort(key=model.get_score, reverse=True)
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


def word_counter(pieces: dict[str, float], byte_fallback: bool = True) -> Callable[[str], int]:
    """A function that counts the pieces of one word.

    A character that no piece covers counts as its UTF-8 bytes; without
    ``byte_fallback``, a run of such characters counts as one piece.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    characters = {piece for piece in pieces if len(piece) == 1}
    unknown_score = min(pieces.values()) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        best, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        matches, unknown = automaton.iter(word), set()
        if not characters.issuperset(word):
            alone = [(i, (0, unknown_score)) for i, c in enumerate(word) if c not in characters]
            matches = sorted([*matches, *alone], key=itemgetter(0))
        for end, (length, score) in matches:
            start, end = end + 1 - (length or 1), end + 1
            score += best[start]
            if score > best[end]:
                best[end], more = score, 1
                if not length:
                    more = len(word[start].encode("utf-8", "replace")) if byte_fallback else start not in unknown
                    unknown.add(end)
                counts[end] = counts[start] + more
        return counts[-1]

    return count


def _words(text: str) -> list[str]:
    """The words with their start marks; a text that starts with a blank gets no other."""
    marked = text.replace(" ", f" {WORD_START}")
    return (marked if text.startswith(" ") else WORD_START + marked).split(" ")


@lru_cache(maxsize=2)
def _remembered(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> Memo:
    return Memo(word_counter(dict(pieces), byte_fallback), most=600_000)


def token_count(text: str | Column, pieces: dict[str, float], byte_fallback: bool = True) -> Column:
    """Number of tokens of each text; 0 where it is null or empty."""
    listed = tuple(pieces.items())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counts = _remembered(listed, byte_fallback)
        return pd.Series([sum(map(counts.__getitem__, _words(t))) if t else 0 for t in texts], dtype="int64")

    return counted(text)


def count_tokens(
    docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``n_tokens``; other columns are ignored."""
    return docs.select(id_col, token_count(F.col(text_col), pieces).alias("n_tokens"))
