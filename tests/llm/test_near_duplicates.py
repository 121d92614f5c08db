import random
from collections import Counter

import pytest

from tessera.llm import near_duplicates
from tessera.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose, word


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng, "de") + "x"
    return " ".join(words)


def brute_force(texts):
    """(class, links, copies) of each text by comparing all pairs of word shingles."""
    def grams(t):
        w = (t or "").encode().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    linked = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and both >= 0.8 * (len(a) + len(sets[j]) - both):
                if texts[i] != texts[j]:
                    linked[i].add(texts[j])
                    linked[j].add(texts[i])
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [
        (find(i), len(linked[i]), sum(u == t for u in texts) - 1 if sets[i] else 0)
        for i, t in enumerate(texts)
    ]


@pytest.mark.parametrize("block", [512, 4])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(11)
    texts = [*ODD_TEXTS, "a b c d e", "a b c d e", "a  b c d e"]
    for _ in range(8):
        base = prose(rng, words=rng.choice([30, 120, 300]))
        texts += [base] * rng.randint(1, 4) + [edited(rng, base, rng.randint(1, 6)) for _ in range(6)]
    texts += [prose(rng) for _ in range(40)]
    rows = near_duplicates.find_near_duplicates(documents(spark, texts), "text", "doc_id", keep=["doc_id"]).collect()
    got = {r["row"]["doc_id"]: (r["class_id"], r["n_links"], r["n_copies"]) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    firsts = [r["class_id"] for r in rows if r["first"]]
    assert sorted(firsts) == sorted({r["class_id"] for r in rows})


def test_prefixes_find_pairs_at_the_threshold():
    depth = near_duplicates.matched_depth(0.8)
    found_at = near_duplicates.share_found
    assert found_at(0.8, depth) >= near_duplicates.RECALL > found_at(0.8, depth + 1)
    least = near_duplicates.least_agreement(0.8)
    assert found_at(0.8, depth, least=least) >= near_duplicates.RECALL > found_at(0.8, depth, least=least + 1)
    rng = random.Random(12)
    prefixes = near_duplicates._tries(0.8)
    found = tried = 0
    for _ in range(4000):
        base = prose(rng, words=200)
        other = edited(rng, base, 4)
        a, b = near_duplicates.shingles(base), near_duplicates.shingles(other)
        both = len(set(a.tolist()) & set(b.tolist()))
        if 0.8 <= both / (len(a) + len(b) - both) < 0.83:
            one, two = prefixes([base, other])
            agree = (one["signature"] == two["signature"]).sum() >= least
            found += bool(agree and set(one["short"].tolist()) & set(two["short"].tolist()))
            tried += 1
    assert tried > 2000 and found >= near_duplicates.RECALL * tried


def test_a_shared_passage_makes_no_group(spark):
    rng = random.Random(13)
    passage = prose(rng, words=100)
    texts = [f"{passage} {prose(rng, words=50)}" for _ in range(2000)]
    copies = [edited(rng, texts[0], 1) for _ in range(5)]
    paths = near_duplicates._tries(0.8)([*texts, *copies])
    rows = [(i, *(p[c].tolist() for c in ("signature", "long", "short"))) for i, p in enumerate(paths)]
    schema = "node long, signature array<tinyint>, long array<long>, short array<long>"
    groups = near_duplicates.candidate_groups(spark.createDataFrame(rows, schema)).collect()
    together = [g["node"] for g in groups if g["root"] == 0]
    assert {0, *range(2000, 2005)} <= set(together)
    assert max(Counter(g["root"] for g in groups).values()) < 50


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (300, 200), (250, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(30)}, 200: 200, 250: 200, 300: 200}


def test_no_documents(spark):
    found = near_duplicates.find_near_duplicates(documents(spark, []), "text", "doc_id", keep=["doc_id"])
    assert found.count() == 0
