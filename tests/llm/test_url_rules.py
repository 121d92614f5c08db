import random
import re

from tessera.llm.url_rules import BLOCK_PATTERNS, SITE_RULES, canonical, compile_patterns, host_and_path, judge_urls


def as_regex(pattern):
    parts = re.findall(r"\*+|[^*]", pattern)
    return "".join({"*": "[^/]*", "?": "."}.get(p, ".*" if p[0] == "*" else re.escape(p)) for p in parts)


def test_automaton_equals_regular_expressions():
    rng = random.Random(10)
    for _ in range(60):
        patterns = ["".join(rng.choice("ab/*?") for _ in range(rng.randint(0, 30))) for _ in range(12)]
        texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 30))) for _ in range(40)]
        got = compile_patterns(patterns).matches([t.encode() for t in texts])
        want = [[bool(re.fullmatch(as_regex(p), t, re.S)) for p in patterns] for t in texts]
        assert got.tolist() == want


def plain_judgement(url):
    host, path = host_and_path(url)
    fitting = [
        (len(rule), rule, verdict) for rule, verdict in SITE_RULES
        for site, _, start in [rule.partition("/")]
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start)
    ]
    if fitting:
        return host, path, *max(fitting)[1:]
    text = canonical(host, path).decode() if host or path else ""
    blocked = any(re.fullmatch(as_regex(p), text, re.S) for p in BLOCK_PATTERNS)
    return host, path, None, "block" if blocked else "allow"


URLS = [
    None, "", "no scheme/org/", "http://", "http://org", "http://org/", "HTTPS://Www.EXAMPLE.org/es/1?x#y", "a://example.org/en/12",
    "a://example.org/en/2", "a://notexample.org/es/", "a://x.com/fr/é", "a://x.com/de/", "a://com/de", "a://É.org/x", "a://x.net/org/",
    "a:///a.org/b", "a://x.net/a.org/b", "a://spam.net/x", "a://x.net/login", "a://x.net?a=/login", "a://b://c.org/", "a://x.com/%20\n/",
    "a://x.net/" + "y" * 100_000 + ".zip",
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r["rule"]) for r in judge_urls(pages, "url", result="rule").collect()}
    assert got == {i: plain_judgement(u) for i, u in enumerate(URLS)}
    assert got[6][:3] == ("www.example.org", "/es/1", "example.org/es/") and got[4][2] is None
    assert judge_urls(pages.limit(0), "url").count() == 0
