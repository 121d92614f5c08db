"""Count the tokens a unigram tokenizer would produce, without producing them.

A unigram tokenizer splits a word into the vocabulary pieces with the greatest total
score. An Aho-Corasick automaton lists every piece that ends at each character in one
pass, and dynamic programming keeps only the best score and its number of pieces.
Ties are broken as the tokenizers library breaks them: of equal scores, the
split whose last piece is longest stands, and characters in no piece cost the
least score less ten, a run of them counting as one token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import text_udf, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
#: Runs without Unicode white space, which, unlike for ``str.split``, leaves out \x1c to \x1f.
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def ranked_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with log probabilities by Zipf's law.

    The file orders its pieces by rank and holds no probabilities; the piece of rank r
    gets -log(r + 1). Control pieces and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or tokenizer_file("piece_bpe_32k.model")
    )
    plain = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    return [(piece, -math.log(rank + 1)) for rank, piece in enumerate(plain, 1)]


class PieceCounter:
    """Counts the pieces of single words under a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.empty = not len(self.automaton)

    def count(self, word: str) -> int:
        size = len(word)
        score = [0.0] + [-math.inf] * size
        pieces = [0] * (size + 1)
        unknown = [False] * (size + 1)
        matches = iter(()) if self.empty else self.automaton.iter(word)
        found = next(matches, None)
        for end in range(1, size + 1):
            single = False
            best, start = -math.inf, 0
            while found and found[0] == end - 1:
                length, gain = found[1]
                single |= length == 1
                total = gain + score[end - length]
                if total > best:
                    best, start = total, end - length
                found = next(matches, None)
            new = 1
            if not single and self.unknown + score[end - 1] > best:
                best, start = self.unknown + score[end - 1], end - 1
                unknown[end] = True
                new = not unknown[start]
            score[end], pieces[end] = best, pieces[start] + new
        return pieces[size]


def count_tokens(
    docs: DataFrame, text: str, vocabulary: Sequence[tuple[str, float]], result: str = "n_tokens"
) -> DataFrame:
    """Add the token count of every whole text in a column ``result``.

    Words are what white space separates, each starting with a word mark. A null or
    blank text has no tokens. All input columns stay; one named ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def prepare() -> object:
        counter = PieceCounter(shared.value)
        known: dict[str, int] = {}

        def total(text: str | None) -> int:
            n = 0
            for word in WORD.findall(text or ""):
                pieces = known.get(word)
                if pieces is None:
                    pieces = counter.count(SPACE + word)
                    if len(known) < CACHED_WORDS:  # frequent words come early
                        known[word] = pieces
                n += pieces
            return n

        return lambda texts: [{"n": total(t)} for t in texts]

    udf = text_udf(docs.sparkSession, prepare, [("n", pa.int64())], "n long")
    return docs.withColumn(result, udf(text)["n"])
