"""Language identification by words first, backing off to character n-grams.

Training counts every word per language over all labelled texts. A known word scores
by its relative frequency in each language. A word outside the vocabulary scores by
its longest known character n-grams: of four letters, else three, two, one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import begin_work, few_at_once, stored, text_udf
from tessera.shipping import ship_to_workers

#: Most words and most n-grams a model holds for each language, however rare the language is.
MAX_WORDS = 100_000
MAX_GRAMS = 50_000
LONGEST_GRAM = 4
#: Words in a worker's memory before counts are handed on, and tokens it remembers before it starts anew.
MEMORY_WORDS = 300_000
UNKNOWN = "und"
HASH_SEED = 42
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def clean_word(token: str) -> str:
    """A lower-case token without the digits and marks around it; '' if no letter is left."""
    if token.isalpha():
        return token
    word = _EDGES.sub("", token)
    if word.isalpha():
        return word
    # Signs such as ½ and ² count as word characters, but aren't letters.
    letters = [i for i, sign in enumerate(word) if sign.isalpha()]
    return word[letters[0] : letters[-1] + 1] if letters else ""


def grams_of(word: str, n: int) -> list[str]:
    """The word's n-grams; longer ones than single letters also see its start and end."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class Keys:
    """Known words or n-grams by their 64-bit hashes, which take a tenth of the memory of their texts."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes  # ascending

    def find(self, keys: list[str]) -> np.ndarray:
        """The number of each of ``keys``, or -1 if it isn't known."""
        if not len(self.hashes) or not keys:
            return np.full(len(keys), -1)
        # Spark's xxhash64 of a text is this hash of its UTF-8 bytes, read as a signed number.
        wanted = np.array(
            [xxhash.xxh64_intdigest(k.encode("utf-8", "replace"), HASH_SEED) for k in keys], dtype=np.uint64
        ).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, at, -1)

    def rows(self, keys: list[str]) -> list[int]:
        """Numbers of those ``keys`` that are known."""
        found = self.find(keys)
        return found[found >= 0].tolist()


@dataclass
class LanguageModel:
    """Languages, and for each word and n-gram its log frequency per language."""

    languages: list[str]
    words: Keys
    word_scores: np.ndarray
    grams: Keys
    gram_scores: np.ndarray

    def longest_grams(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The known n-grams of each word, of the greatest length that has any: places in ``words`` and score rows."""
        left = np.arange(len(words))
        places, rows = [left[:0]], [left[:0]]
        for n in range(LONGEST_GRAM, 0, -1):
            grams = [grams_of(words[i], n) for i in left]
            place = np.repeat(left, [len(some) for some in grams])
            row = self.grams.find([gram for some in grams for gram in some])
            places.append(place[row >= 0])
            rows.append(row[row >= 0])
            left = np.setdiff1d(left, places[-1])
        return np.concatenate(places), np.concatenate(rows)

    def known_grams(self, word: str) -> list[int]:
        """Score rows of one word's known n-grams of the greatest length that has any."""
        return self.longest_grams([word])[1].tolist()

    def unseen_scores(self, words: list[str]) -> np.ndarray:
        """Mean scores of each word's n-grams, one row per word; 0 without any."""
        places, rows = self.longest_grams(words)
        times = np.maximum(np.bincount(places, minlength=len(words)), 1)
        scores = np.empty((len(words), len(self.languages)))
        for i in range(len(self.languages)):
            scores[:, i] = np.bincount(places, self.gram_scores[rows, i], len(words)) / times
        return scores


def count_words(labelled: DataFrame) -> DataFrame:
    """Occurrences of each word per language, from rows of text and lang."""
    ship_to_workers(labelled.sparkSession)

    def emptied(tokens: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        # Tokens leave memory as their words enter it.
        while tokens:
            lang, of = tokens.popitem()
            words = Counter()
            while of:
                token, n = of.popitem()
                if word := clean_word(token):
                    words[word] += n
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(words)), pa.array(list(words), pa.string()),
                 pa.array(list(words.values()), pa.int64())], names=["lang", "word", "n"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_work("count_words")
        tokens: dict[str, Counter] = {}
        for batch in batches:
            for part in few_at_once(batch):
                for text, lang in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    tokens.setdefault(lang, Counter()).update(text.lower().split())
                    if sum(map(len, tokens.values())) > MEMORY_WORDS:
                        yield from emptied(tokens)
        yield from emptied(tokens)

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    return (
        known.mapInArrow(run, "lang string, word string, n long")
        .groupBy("word", "lang").agg(F.sum("n").alias("n"))
    )


def _most_frequent(
    counts: DataFrame, key: str, most: int | None, languages: list[str]
) -> tuple[Keys, np.ndarray]:
    """The keys that are among the ``most`` frequent of any language, and their log frequency in each.

    ``counts`` has one row per key and language. For each language a histogram over steps
    of the count finds the least count that keeps within the bound, so no task sorts the
    whole vocabulary. Without ``most`` all keys are taken.
    """
    step = F.floor(F.log2("n") * 16)
    left, least = {}, {}
    sizes = counts.groupBy("lang", step.alias("step")).count().collect()
    for lang, at, size in sorted(sizes, key=lambda r: -r["step"]):
        left[lang] = left.get(lang, most or 0) - size
        if most is None or left[lang] >= 0:
            least[lang] = at
    bounds = counts.sparkSession.createDataFrame(list(least.items()), "lang string, least long")
    kept = (
        counts.join(F.broadcast(bounds), "lang", "left").groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
             F.max(step >= F.col("least")).alias("frequent"))
        .where("frequent")
    )
    times = [F.coalesce(F.try_element_at("by_lang", F.lit(lang)), F.lit(0)).alias(f"n{i}")
             for i, lang in enumerate(languages)]
    found = kept.select(F.xxhash64(key), *times).toArrow()
    hashes = found.column(0).to_numpy()
    order = np.argsort(hashes)
    table = np.empty((found.num_rows, len(languages)), dtype=np.float32)
    for i in range(len(languages)):
        column = found.column(i + 1).to_numpy() + 0.5
        table[:, i] = np.log(column / column.sum())[order]
    return Keys(hashes[order]), table


def train(
    labelled: DataFrame, max_words: int | None = MAX_WORDS, max_grams: int | None = MAX_GRAMS
) -> LanguageModel:
    """Learn a model from all rows of text and lang; rows with a null in either are skipped.

    Counting covers every text, and n-grams are counted over all words. The model keeps
    each language's ``max_words`` most frequent words and ``max_grams`` most frequent n-grams, so
    its size is bounded and a language keeps its own however large the others are. None keeps all.
    """
    counts = stored(count_words(labelled), "language-words")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    marked = F.concat(F.lit("<"), "word", F.lit(">"))

    def cut(text: Column, size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(places, lambda at: F.substring(text, at, F.lit(size)))

    # Single letters come from the bare word; a short word has no n-gram longer than itself and its marks.
    pieces = F.concat(cut(F.col("word"), 1), *[
        cut(marked, size) if size <= 3 else F.when(F.length(marked) >= size, cut(marked, size)).otherwise(
            F.array().cast("array<string>"))
        for size in range(2, LONGEST_GRAM + 1)
    ])
    grams = stored(counts.select(
        "lang", "n", F.explode(pieces).alias("gram"),
    ).groupBy("gram", "lang").agg(F.sum("n").alias("n")), "language-grams")
    return LanguageModel(
        languages, *_most_frequent(counts, "word", max_words, languages),
        *_most_frequent(grams, "gram", max_grams, languages),
    )


def identify(docs: DataFrame, text: str, model: LanguageModel, result: str = "language") -> DataFrame:
    """Add a struct ``result`` of lang and score (0 to 1) to every row.

    A null text, one without letters, and any text under a model without languages are
    'und' with score 0. Ties go to the language that sorts first. All input columns
    stay; one already named ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> object:
        model = shared.value
        # A known word's row, an unseen word's packed scores, or None for a token without letters.
        known: dict[str, int | bytes | None] = {}

        def look_up(tokens: list[str]) -> None:
            """Remember what is known of new tokens. One search for all costs far less than one for each."""
            words = [clean_word(token) for token in tokens]
            rows = model.words.find(words).tolist()
            known.update((token, row if word else None) for token, word, row in zip(tokens, words, rows, strict=True))
            unseen = [i for i, row in enumerate(rows) if row < 0 and words[i]]
            for i, scores in zip(unseen, model.unseen_scores([words[i] for i in unseen]), strict=True):
                known[tokens[i]] = scores.tobytes()

        def judge(tokens: Counter[str]) -> dict:
            rows, times, unseen, unseen_times, letters = [], [], [], [], 0
            for token, n in tokens.items():
                found = known[token]
                if found is None:
                    continue
                letters += n
                if isinstance(found, int):
                    rows.append(found)
                    times.append(n)
                else:
                    unseen.append(found)
                    unseen_times.append(n)
            if not letters or not model.languages:
                return {"lang": UNKNOWN, "score": 0.0}
            total = np.array(times) @ model.word_scores[np.array(rows, dtype=int)]
            total += np.array(unseen_times) @ np.frombuffer(b"".join(unseen)).reshape(-1, len(model.languages))
            # Mean evidence per word, over at most 20 words, so long texts don't all score 1.
            evidence = total / letters * min(letters, 20)
            chances = np.exp(evidence - evidence.max())
            best = int(evidence.argmax())
            return {"lang": model.languages[best], "score": float(chances[best] / chances.sum())}

        def judge_all(texts: list[str | None]) -> list[dict]:
            if len(known) > MEMORY_WORDS:
                known.clear()
            tokens = [Counter((text or "").lower().split()) for text in texts]
            look_up(list(set().union(*tokens).difference(known)))
            return [judge(of) for of in tokens]

        return judge_all

    udf = text_udf(docs.sparkSession, prepare, [("lang", pa.string()), ("score", pa.float64())],
                   "lang string, score double")
    return docs.withColumn(result, udf(text))
