"""Judge URLs by glob rules with a bit-parallel automaton.

All patterns lie side by side in one row of bits, 64 to a machine word. A bit says that
the pattern up to there matches what has been read. Each character shifts the row by one and masks
it with the bits whose character fits, so every pattern advances at once, for all URLs of
a batch together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from urllib.parse import quote

from tessera.llm.common import text_udf

#: Host and path prefixes with their verdicts; the longest that fits decides.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: For URLs that no site rule fits: any fitting pattern blocks, else the URL is allowed.
#: ``?`` is any character, ``*`` any run without a slash, ``**`` any run.
BLOCK_PATTERNS = (
    "*spam*/**", "*casino*/**", "*.ads.*/**", "*.doubleclick.*/**",
    "**/login**", "**/signin**", "**/cart/**", "**/wp-admin/**", "**.exe", "**.zip",
)
#: Bytes of URLs laid out as one matrix.
MATRIX_BYTES = 16 << 20
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_AUTHORITY = re.compile(r"://([^/?#]*)([^?#]*)")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The part after '://' up to '/', '?' or '#', in lower case, and the path after it."""
    found = _AUTHORITY.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def canonical(host: str, path: str) -> bytes:
    """The text that patterns see: a dot, host and path, other than ASCII percent-encoded."""
    return quote(f".{host}{path}", safe="!#$%&'()*+,/:;=?@[]~\"<>\\^`{|} ").encode()


@dataclass
class Automaton:
    """Bit masks of all patterns: what fits each byte, what may stay on each byte."""

    fits: np.ndarray
    stays: np.ndarray
    start: np.ndarray
    ends: list[tuple[int, np.uint64]]

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern, whether the pattern matches the whole text."""
        out = np.zeros((len(texts), len(self.ends)), dtype=bool)
        order = np.argsort([len(t) for t in texts], kind="stable")
        at = 0
        while at < len(order):
            # Texts of similar length together, so that little of the matrix is padding.
            end = at + 1
            while end < len(order) and (end + 1 - at) * len(texts[order[end]]) <= MATRIX_BYTES:
                end += 1
            some = order[at:end]
            out[some] = self._run([texts[i] for i in some])
            at = end
        return out

    def _run(self, texts: list[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        chars = np.zeros((len(texts), max(lengths.max(initial=0), 1)), dtype=np.uint8)
        for row, text in zip(chars, texts, strict=True):
            row[: len(text)] = np.frombuffer(text, dtype=np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        for i in range(lengths.max(initial=0)):
            first = int(np.searchsorted(lengths, i, side="right"))  # texts are sorted by length
            now, c = state[first:], chars[first:, i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[first:] = (moved & self.fits[c]) | (now & self.stays[c])
        return np.stack([(state[:, w] & bit) != 0 for w, bit in self.ends], axis=1)


def compile_patterns(patterns: Sequence[str]) -> Automaton:
    """Lay the patterns out as bits: a start bit each, then one bit per character."""
    bits = [(None, "")]
    starts, ends = [], []
    for pattern in patterns:
        starts.append(len(bits))
        bits.append((None, ""))
        for token in re.findall(r"\*+|[^*]", pattern):
            if token[0] == "*":
                bits[-1] = (bits[-1][0], "**" if "**" in (token[:2], bits[-1][1]) else "*")
            else:
                bits.append((token, ""))
        ends.append(len(bits) - 1)
    words = len(bits) // 64 + 1
    fits, stays = (np.zeros((256, words), dtype=np.uint64) for _ in range(2))
    start = np.zeros(words, dtype=np.uint64)
    for i, (char, run) in enumerate(bits):
        word, bit = i // 64, np.uint64(1 << (i % 64))
        if char == "?":
            fits[:, word] |= bit
        elif char is not None:
            fits[ord(char), word] |= bit
        if run:
            stays[:, word] |= bit
            if run == "*":
                stays[ord("/"), word] &= ~bit
    for i in starts:
        start[i // 64] |= np.uint64(1 << (i % 64))
    return Automaton(fits, stays, start, [(i // 64, np.uint64(1 << (i % 64))) for i in ends])


def judge_urls(
    pages: DataFrame, url: str, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    block_patterns: Sequence[str] = BLOCK_PATTERNS, result: str = "judged",
) -> DataFrame:
    """Add a struct ``result`` of host, path, rule and verdict to every row.

    A site rule fits its host and all subdomains if the path starts with the rule's. A
    null URL or one without '://' has an empty host and path, fits no rule and is allowed.
    All input columns stay; one named ``result`` is replaced. Patterns are ASCII text.
    """
    site_rules = sorted(site_rules, key=lambda r: -len(r[0]))

    def prepare() -> object:
        # A site rule is the pattern: anything in the host, a dot, the rule, anything.
        automaton = compile_patterns([f"*.{rule}**" for rule, _ in site_rules] + list(block_patterns))

        def judge(urls: list[str | None]) -> list[dict]:
            parts = [host_and_path(u) for u in urls]
            matched = automaton.matches([canonical(*p) if any(p) else b"" for p in parts])
            out = []
            for (host, path), fits in zip(parts, matched.tolist(), strict=True):
                at = fits.index(True) if True in fits else None
                if at is not None and at < len(site_rules):
                    rule, verdict = site_rules[at]
                else:
                    rule, verdict = None, "allow" if at is None else "block"
                out.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
            return out

        return judge

    fields = [(n, pa.string()) for n in ("host", "path", "rule", "verdict")]
    udf = text_udf(pages.sparkSession, prepare, fields,
                   "host string, path string, rule string, verdict string")
    return pages.withColumn(result, udf(url))
