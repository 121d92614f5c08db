import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm.token_counts import PieceCounter, count_tokens, ranked_vocabulary
from tests.llm.rows import ODD_TEXTS, documents, prose


def library_counter(vocabulary):
    unknown = min(s for _, s in vocabulary)
    tokenizer = Tokenizer(models.Unigram([("<none>", unknown), *vocabulary], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always", split=True)]
    )
    return lambda text: len(tokenizer.encode(text).ids)


def test_ties_follow_the_library():
    rng = random.Random(4)
    for _ in range(300):
        pieces = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 4))) for _ in range(12)}
        vocabulary = [(p, float(-rng.randint(1, 3))) for p in sorted(pieces)]
        mine, theirs = PieceCounter(vocabulary), library_counter(vocabulary)
        for _ in range(20):
            word = "".join(rng.choice("aabbc") for _ in range(rng.randint(1, 12)))
            assert mine.count("▁" + word) == theirs(word), (vocabulary, word)


def test_whole_texts_equal_the_library(spark):
    vocabulary = ranked_vocabulary()
    theirs = library_counter(vocabulary)
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a\x1ca", "one\x85two"] + [prose(rng, lang) for lang in ("en", "de", "fr") for _ in range(20)]
    rows = count_tokens(documents(spark, texts), "text", vocabulary, "key").collect()
    assert {r["doc_id"]: r["key"] for r in rows} == {i: theirs(t or "") for i, t in enumerate(texts)}


def test_empty_table_and_vocabulary(spark):
    assert count_tokens(documents(spark, []), "text", []).count() == 0
    assert count_tokens(documents(spark, ["ab c"]), "text", []).first()["n_tokens"] == 2
