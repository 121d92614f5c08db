"""Small document rows for the text operators. All texts are made up for the tests."""

import random

SYLLABLES = {"en": "the ing and er on at".split(), "de": "sch ung ein cht be ü".split(),
             "fr": "eau que ment oi les é".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, text_hash string"


def word(rng: random.Random, lang: str) -> str:
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    return " ".join(word(rng, lang) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


ODD_TEXTS = [
    None, "", " ", "\n\t \n", "a", "a  b   c ", " leading", "trailing \n", "it's we'll 'tis", "''ll x'", "12 345 6.7",
    "\u00a0nbsp\u2003wide\u3000", "\x1c\x1d odd \x1f space", "naïve café ß İ ſ K", "漢字かな交じり文", "🙂🙂 👩‍👩‍👧 ok",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "x" * 5000, "ab " * 4000, "\x00 null char", "e\u0301 combining",
]


def documents(spark, texts=None, langs=None):
    """A table with nulls, repeated rows, and columns whose names the operators use inside."""
    texts = ODD_TEXTS if texts is None else texts
    rows = [
        (i, t, langs[i] if langs else "en", f"s{i % 3}", None, "r", 7, "h") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
