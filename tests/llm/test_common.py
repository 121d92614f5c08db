import pyarrow as pa

from tessera.llm import common


def test_a_worker_unpacks_few_texts_at_once(spark):
    n = 3 * common.TEXTS_AT_ONCE + 5

    def prepare():
        return lambda texts: [{"text": text, "together": len(texts)} for text in texts]

    udf = common.text_udf(
        spark, prepare, [("text", pa.string()), ("together", pa.int64())], "text string, together long"
    )
    docs = spark.range(0, n, 1, 1).selectExpr("IF(id = 7, NULL, string(id)) AS text")
    got = docs.select("text", udf("text").alias("found")).collect()
    assert len(got) == n and all(r.text == r.found.text for r in got)
    assert max(r.found.together for r in got) <= common.TEXTS_AT_ONCE


def test_possible_partners_are_marked(spark, monkeypatch):
    rows = spark.range(20_000).selectExpr("IF(id = 3, NULL, string(id)) AS name", "id")
    keys = rows.where("id % 50 = 0").select("name")
    for most in (common.MOST_FILTER_ROWS, 1):
        monkeypatch.setattr(common, "MOST_FILTER_ROWS", most)
        got = common.mark_possible(rows, keys, "name", 400).collect()
        assert len(got) == 20_000 and all(r.possible for r in got if r.id % 50 == 0)
        assert sum(r.possible for r in got) < 1000
    assert not any(r.possible for r in common.mark_possible(rows, keys.limit(0), "name", 0).collect())
