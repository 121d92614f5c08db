import random

import pytest

from tessera.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.read_tokenizer())


def random_texts(n):
    rng = random.Random(6)
    shared = [prose(rng, words=400) for _ in range(3)]
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'ll", "a", "É", "9", "½", "!", "漢", "🙂", "\u00a0", "\x85", "\x1c", "<|endoftext|>", "the"]
    for _ in range(n):
        noise = "".join(rng.choice(parts) for _ in range(rng.randint(0, 80)))
        yield noise + rng.choice(shared)[rng.randint(0, 50):] + noise


def test_codec_equals_the_library(tokenizer):
    codec = bpe.ChunkCodec(bpe.read_tokenizer())
    for text in [t or "" for t in ODD_TEXTS] + list(random_texts(400)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        got, decoded = codec.encode(text)
        assert got.decode() == "".join(f"{i}," for i in ids), repr(text)[:200]
        assert decoded.decode(errors="replace") == tokenizer.decode(ids, skip_special_tokens=False)


def test_joins_are_repaired_wherever_texts_are_cut(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 5)
    test_codec_equals_the_library(tokenizer)


def test_shared_passages_are_cut_alike():
    rng = random.Random(7)
    shared = prose(rng, words=2000).encode()
    def chunks(data):
        ends = [0, *bpe.cut_points(data).tolist(), len(data)]
        return {data[a:b] for a, b in zip(ends, ends[1:], strict=False)}

    one, two = chunks(b"some start " + shared), chunks(prose(rng).encode() + shared)
    assert len(one & two) >= len(one) - 2 > 3


def test_round_trip_of_a_table(spark):
    rows = bpe.encode_and_decode(documents(spark), "text", result="row").collect()
    assert {r["doc_id"]: r["row"]["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert bpe.encode_and_decode(documents(spark, []), "text").count() == 0


def test_word_encoder_equals_the_library(tokenizer, monkeypatch):
    words = bpe.WordEncoder(bpe.read_tokenizer())
    texts = ODD_TEXTS + list(random_texts(400))
    for size in (1, 5000, bpe.CHARACTERS_AT_ONCE):
        monkeypatch.setattr(bpe, "CHARACTERS_AT_ONCE", size)
        coded = list(words.encode(texts))
        assert len(coded) == len(texts)
        for text, got in zip(texts, coded, strict=True):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert got == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)[:200]


def test_texts_together_encode_each_different_word_once(monkeypatch):
    words = bpe.WordEncoder(bpe.read_tokenizer())
    encoded = []
    id_array = bpe.Encoder.id_array
    monkeypatch.setattr(bpe.Encoder, "id_array", lambda self, text: encoded.append(text) or id_array(self, text))
    list(words.encode([f"w{i} " + "some words again and again " * 50 + "end" for i in range(100)]))
    assert sorted(" ".join(encoded).split()) == sorted([*(f"w{i}" for i in range(100)), "some", "words", "again", "and", "end"])
