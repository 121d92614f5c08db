"""Find credentials in text and tell live ones from examples by who holds them.

Three fixed patterns always report: assignments to a secret-like name, access key
ids and long hexadecimal strings. Other long mixed strings are only candidates: the
same shape is a credential in one place and a sample key from a tutorial in another.
What separates them is ownership over the whole corpus. A value that several owners
hold has been copied around and is an example; a value that a single owner holds
looks live and is reported too.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored, text_udf

#: Kinds in the order in which spans at one start are listed; the last two are candidates.
KINDS = ("assign", "access", "hex", "provider", "opaque")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Published token formats: code hosting, chat, signed web tokens.
PROVIDER = re.compile(
    r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
    re.ASCII,
)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])")
#: A change between kinds of characters, other than from a capital to the small letters after it.
CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")
#: Random letters and digits change at 44% of their places; paths and joined words at fewer than 20%.
LEAST_CHANGES = 0.27
MASK = "[SECRET]"


def looks_random(value: str) -> bool:
    """Whether letters and digits are mixed as in a random key, not as in a path or an identifier."""
    return MIXED.match(value) is not None and len(CHANGE.findall(value)) >= LEAST_CHANGES * (len(value) - 1)


def find_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, kind number, end, secret value) of every match, in code points.

    A candidate that overlaps a fixed match or an earlier candidate is left out.
    """
    fixed = []
    if ":" in text or "=" in text:
        fixed += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    fixed += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    fixed += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    fixed.sort()
    more = [(m.start(), 3, m.end(), m[0]) for m in PROVIDER.finditer(text)]
    more += [(m.start(), 4, m.end(), m[0]) for m in OPAQUE.finditer(text) if looks_random(m[0])]
    if not more:
        return fixed
    found, taken, at = [], 0, 0
    for span in sorted(more):
        while at < len(fixed) and fixed[at][0] < span[2]:
            taken = max(taken, fixed[at][2])
            at += 1
        if span[0] >= taken:
            found.append(span)
            taken = span[2]
    return sorted(fixed + found)


def _scan() -> object:
    def each(texts: list[str | None]) -> list[dict]:
        out = []
        for text in texts:
            spans = find_spans(text or "")
            base = [s for s in spans if s[1] <= 2]
            listed = ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end, _ in base)
            out.append({
                "n_assign": sum(s[1] == 0 for s in base),
                "n_access": sum(s[1] == 1 for s in base),
                "n_hex": sum(s[1] == 2 for s in base),
                "base_sha256": hashlib.sha256(listed.encode()).hexdigest(),
                "found": [
                    {"start": start, "kind": k, "end": end,
                     "value": hashlib.blake2b(value.encode(), digest_size=16).digest()}
                    for start, k, end, value in spans
                ],
            })
        return out

    return each


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
_FIELDS = [
    ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
    ("base_sha256", pa.string()), ("found", pa.list_(_SPAN)),
]
_DDL = (
    "n_assign long, n_access long, n_hex long, base_sha256 string, "
    "found array<struct<start: long, kind: int, end: long, value: binary>>"
)


def ownership(values: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each value, from rows of value, owner, repository.

    Counting in three steps keeps a value that a third of the corpus holds spread
    over many tasks until only one row per owner is left of it.
    """
    return (
        values.distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(
            F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
        )
    )


def scan_credentials(
    docs: DataFrame, text: str, owner: str, repository: str, keep: list[str], example_owners: int = 3,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Report the credential spans of every text.

    Returns ``row`` (a struct of the columns named in ``keep``), the fixed patterns'
    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256``, the array ``spans`` of
    (start, kind, end, owners, repositories), and ``n_examples``, how many of the spans
    hold a value that at least ``example_owners`` owners share. Fixed patterns are
    reported either way, candidates only below that number. A null text is empty, a
    null owner counts as one owner. Other columns are ignored. ``corpus`` may name a
    larger table with the same columns, whose owners count too: without it, a
    value whose other holders have been filtered out of ``docs`` would look live.
    """
    scan = text_udf(docs.sparkSession, _scan, _FIELDS, _DDL)
    found = stored(
        docs.select(
            F.struct(*[F.col(c) for c in keep]).alias("row"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            F.monotonically_increasing_id().alias("row_id"),
            scan(text).alias("scan"),
        ),
        "credentials",
    )
    with_spans = F.size("scan.found") > 0
    spans = found.where(with_spans).select(
        "row_id", "owner", "repository", F.explode("scan.found").alias("span")
    )
    held = spans.select(F.col("span.value").alias("value"), "owner", "repository")
    if corpus is not None:
        held = held.union(corpus.select(
            F.explode(scan(text)["found"]["value"]).alias("value"), F.col(owner), F.col(repository)
        ))
    # Stored, so that the join below can split a value that very many rows hold.
    owners = stored(ownership(held), "credential-owners")
    judged = (
        spans.select("row_id", "span.*").join(owners, "value")
        .withColumn("example", F.col("owners") >= example_owners)
        .where(F.col("kind").isin(0, 1, 2) | ~F.col("example"))
        .groupBy("row_id").agg(
            F.array_sort(F.collect_list(
                F.struct("start", "kind", "end", "owners", "repositories")
            )).alias("spans"),
            F.sum(F.col("example").cast("long")).alias("n_examples"),
        )
    )
    results = ["row", "scan.n_assign", "scan.n_access", "scan.n_hex", "scan.base_sha256"]
    none = F.array().cast(judged.schema["spans"].dataType)
    return (
        found.where(with_spans).join(judged, "row_id", "left")
        .select(*results, F.coalesce("spans", none).alias("spans"),
                F.coalesce("n_examples", F.lit(0)).alias("n_examples"))
        .unionByName(found.where(~with_spans).select(
            *results, none.alias("spans"), F.lit(0).cast("long").alias("n_examples")))
    )


def listed_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
        ",",
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, overlapping ones together, replaced by a mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def part(at: Column, length: Column) -> Column:
        return F.substring(text, (at + 1).cast("int"), length.cast("int"))

    def step(a: Column, s: Column) -> Column:
        kept = F.concat(a["out"], part(a["at"], s["start"] - a["at"]), F.lit(MASK))
        return F.struct(
            F.when(s["start"] >= a["at"], kept).otherwise(a["out"]).alias("out"),
            F.greatest(a["at"], s["end"]).alias("at"),
        )

    def rest(a: Column) -> Column:
        return F.concat(a["out"], part(a["at"], F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
