"""Loads that split good rows from bad ones, and tables replaced as one version."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tessera.functions.records import json_object, text_member, whole_number
from tessera.plans import files
from tessera.sources.versions import current_version, read_version, replace_tables
from tests.oracle import duck

# Made-up log lines: the first three are good, the next two blank, the others bad.
GOOD = {"ts": 1774154383418, "user": 7, "type": " Play ", "pos_ms": 0, "cdn": "é", "more": [1]}
LINES = [
    json.dumps(GOOD).encode(), json.dumps(GOOD, ensure_ascii=False).encode(), b" " + json.dumps(GOOD).encode() + b"\r",
    b"", b" \t\r", b"{}", b"[1]", b'{"ts":1', json.dumps(GOOD).encode() + b"x", json.dumps(GOOD).encode() + b"]",
    json.dumps(GOOD | {"ts": 17741543834180}).encode(), json.dumps(GOOD | {"user": "7"}).encode(),
    json.dumps(GOOD | {"user": 7.0}).encode(), json.dumps(GOOD | {"cdn": None}).encode(),
    json.dumps(GOOD | {"type": "\xff"}, ensure_ascii=False).encode("latin-1"), json.dumps(GOOD).upper().encode(),
]


@pytest.mark.parametrize("last", [b"", b"\n"])
def test_lines_are_good_blank_or_bad(spark, last):
    content = b"\n".join(LINES) + last
    df = spark.createDataFrame([("a", bytearray(content)), ("b", bytearray(b"")), ("c", bytearray(b"\n"))], "path string, content binary")
    lines = files.file_lines(df)
    assert sorted((r.path, r.line_number, bytes(r.bytes)) for r in lines.collect()) == [
        *[("a", i + 1, line) for i, line in enumerate(LINES)], ("c", 1, b"")]
    good, bad = files.parsed_events(lines)
    when = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=GOOD["ts"])
    want = (when.replace(tzinfo=None), 7, " Play ", 0, "é")
    assert [tuple(r)[1:] for r in good.orderBy("line_number").collect()] == [(i, *want) for i in (1, 2, 3)]
    assert sorted((r.line_number, bytes(r.bytes)) for r in bad.collect()) == [(i + 1, LINES[i]) for i in range(5, len(LINES))]


def test_a_line_is_parsed_once(spark):
    df = spark.createDataFrame([("a", bytearray(b"\n".join(LINES))), ("b", None)], "path string, content binary")
    for table in files.parsed_events(files.file_lines(df)):
        assert table.count() and "parseJson" not in table._jdf.queryExecution().optimizedPlan().toString()


# Made-up records: the text, then its member k as a number of at most three digits and as text.
RECORDS = [
    ('{"k":999}', 999, None), (' \t\r\n{"k":0} ', 0, None), ('{"k":-0}', 0, None), ('{"k":1000}', None, None),
    ('{"k":-1}', None, None), ('{"k":1.0}', None, None), ('{"k":1e2}', None, None), ('{"k":"7"}', None, "7"),
    ('{"k":99999999999999999999}', None, None), ('{"k":null}', None, None), ('{"k":""}', None, ""), ("{}", None, None),
    ('{"k":1}{}', None, None), ('{"k":1},2', None, None), ('{"k":1}]', None, None), ('[{"k":1}]', None, None),
    ('"{"', None, None), ("", None, None), (None, None, None),
]


def test_members_of_another_type_are_missing(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(RECORDS)], "id int, text string")
    got = df.select("id", json_object("text").alias("r")).select("id", whole_number("r", "k", 3), text_member("r", "k"))
    assert [tuple(r)[1:] for r in got.orderBy("id").collect()] == [r[1:] for r in RECORDS]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_event_log_load_accounts_for_every_line(spark, request, which, tmp_path):
    data_dir, out = request.getfixturevalue(which), str(tmp_path)
    events = files.event_log_load(spark, data_dir, out).collect()
    logs = duck(data_dir).execute("SELECT path, content FROM raw_files WHERE path LIKE '%.jsonl'").fetchall()
    good, bad = set(), set()
    for path, content in logs:
        for i, line in enumerate(content.removesuffix(b"\n").split(b"\n") if content else [], 1):
            try:
                r = json.loads(line)
                good.add((path, i, r["ts"], r["user"], r["type"], r["pos_ms"], r["cdn"]))
            except ValueError:
                if line.strip():
                    bad.add((path, i, line))
    assert good and len(events) == len(good)
    assert {(r.path, r.line_number, round(r.event_time.replace(tzinfo=timezone.utc).timestamp() * 1000), *tuple(r)[3:])
            for r in events} == good
    assert {(r.path, r.line_number, bytes(r.bytes)) for r in read_version(spark, out, "quarantine").collect()} == bad


def test_a_stopped_run_leaves_the_last_version(spark, tmp_path):
    folder = str(tmp_path)

    def tables(n):
        return {"one": spark.range(n), "two": spark.range(n)}

    def sizes():
        return [read_version(spark, folder, name).count() for name in ("one", "two")]

    with pytest.raises(FileNotFoundError):
        read_version(spark, folder, "one")
    for n in (1, 2, 3):
        replace_tables(spark, folder, tables(n))
        assert sizes() == [n, n]
        broken = {"one": spark.range(9), "two": spark.range(9).selectExpr("assert_true(id < 0) AS id")}
        with pytest.raises(Exception, match="is not true"):
            replace_tables(spark, folder, broken)
        assert sizes() == [n, n]
        assert current_version(spark, folder) == n
