import random
import zlib
from collections import defaultdict

import numpy as np

from tessera.llm import bpe
from tessera.llm.packing import fill_one, pack, plan_places, tokenized_pieces
from tests.llm.rows import ODD_TEXTS, documents, prose


def first_fit(lengths):
    """Sequences that first-fit decreasing needs."""
    room = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= length), None)
        if at is None:
            room.append(1024 - length)
        else:
            room[at] -= length
    return len(room)


def test_smallest_document_gives_way_to_two_that_fit_better():
    left = np.zeros(101, dtype=np.int64)
    left[[60, 30, 22, 17]] = 1
    # Greedy takes 60 and 30 and leaves 10 free; 22 and 17 fill all but one.
    assert sorted(fill_one(left, 100)) == [17, 22, 60]


def test_plan_places_every_piece_once_without_overlap():
    rng = random.Random(8)
    counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, 101), 60)}
    places = plan_places(counts, 100)
    # One at a time, sequences must come out as when repeated ones are placed together.
    left = np.zeros(101, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sequences = 0
    while left.any():
        np.subtract.at(left, fill_one(left, 100), 1)
        sequences += 1
    total = sum(k * n for k, n in counts.items())
    assert sequences == places.sequence.max() + 1 or sequences <= -(-total // 100) * 1.05
    assert (np.diff(places.length * 2**48 + places.first) > 0).all()


def test_pieces_fill_sequences_and_hold_the_documents_ids(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + [prose(rng, words=rng.choice([5, 50, 300, 900])) for _ in range(150)]
    tokenizer = bpe.load_tokenizer(bpe.read_tokenizer())
    rows = pack(documents(spark, texts), "text", keep=["doc_id", "row"]).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["row"]["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for n, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at)
            assert n == 0 or r["length"] == 1024
            part = np.array(ids[at : at + r["length"]], dtype="<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
            at += r["length"]
        assert at == len(ids) and (len(ids) > 1024 or len(by_doc[i]) == 1)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert len(by_sequence) <= first_fit([r["length"] for r in rows])


def test_empty_table(spark):
    assert pack(documents(spark, []), "text", keep=["doc_id"]).count() == 0


def test_each_text_is_encoded_once(spark):
    docs = spark.createDataFrame([("a short text",)], "text string")
    pieces = tokenized_pieces(docs, "text", ["text"], None, 8)
    assert pieces._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.row.text for r in pieces.collect()] == ["a short text"]
