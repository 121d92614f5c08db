"""Byte-level BPE encoding and decoding with reuse of passages that documents share.

A rolling hash of the last bytes decides where a text is cut, so shared passages are
cut alike and each chunk is encoded once per task. A cut may fall inside a word, where the
chunks' own encodings are wrong. Each join is therefore repaired: a byte-level
tokenizer always starts a new token at a single space that a visible character follows, so
encodings must agree at such safe starts. The text from the last one before the join to the
first one after it is encoded anew.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.common import per_worker, text_udf, tokenizer_file

#: Different words encoded in one call, and characters of the texts that are split into words together.
WORDS_AT_ONCE = 16_384
CHARACTERS_AT_ONCE = 8 << 20
#: So few words are encoded one by one if they can't be encoded together.
FEW_WORDS = 16
#: Bytes of chunks that a task remembers.
CACHED_BYTES = 100 << 20
HASHED_BYTES = 32
#: One cut per so many bytes on average.
CHUNK_BYTES = 1024
#: The split pattern of byte-level tokenizers, as published with their vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for text without two white spaces in a row. Without a look ahead, matching is much faster.
SIMPLE_SPLIT = SPLIT.replace(r"\s+(?!\S)|", "")
LAST_LATIN = "\u024f"
_NOT_LATIN = re.compile(f"[^\0-{LAST_LATIN}]")
_SAFE_START = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the executors (a few MB)."""
    with open(path or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_pieces(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary without special tokens, as bytes and ids."""
    letters, special = _byte_letters(), tokenizer.get_added_tokens_decoder()
    return {
        bytes(letters[c] for c in piece): i
        for piece, i in tokenizer.get_vocab(with_added_tokens=False).items() if i not in special
    }


class Encoder:
    """Text to ids, equal to the tokenizers library's.

    Text of Latin letters goes through tiktoken, a faster encoder over the same vocabulary; text
    with other letters or that may hold a special token, through the tokenizers library.
    """

    def __init__(self, definition: str) -> None:
        self.exact = load_tokenizer(definition)
        self.pieces = byte_pieces(self.exact)
        self.fast = tiktoken.Encoding(
            "latin", pat_str=SPLIT, mergeable_ranks=self.pieces, special_tokens={}
        )
        self.simple = tiktoken.Encoding(
            "simple-latin", pat_str=SIMPLE_SPLIT, mergeable_ranks=self.pieces, special_tokens={}
        )

    def ids(self, text: str) -> list[int]:
        if not text:
            return []
        if max(text) <= LAST_LATIN and "<|" not in text:
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids

    def id_array(self, text: str) -> np.ndarray:
        """The ids of text without special tokens, as 32-bit numbers."""
        if text.isascii() or max(text) <= LAST_LATIN:
            fast = self.fast if _WIDE_SPACE.search(text) else self.simple
            return fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@per_worker
def encoder_of(definition: str) -> Encoder:
    """One encoder per Python worker, shared by the tasks it runs."""
    return Encoder(definition)


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, each different word of many texts once.

    A space that a visible character follows always starts a new token, so a word encodes
    alike wherever it stands.
    """

    def __init__(self, definition: str) -> None:
        self.encoder = encoder_of(definition)
        pieces = self.encoder.pieces
        self.starts_word = np.zeros(max(pieces.values()) + 1, dtype=bool)
        self.starts_word[[i for piece, i in pieces.items() if piece.startswith(b" ")]] = True

    def code(self, text: str) -> bytes:
        return array("I", self.encoder.ids(text)).tobytes()

    def code_words(self, words: pa.Array) -> pa.Array:
        """Ids of each word with a space before it, as binary values. The words hold no spaces themselves.

        A token that begins with a space begins a word, unless a word may hold a special
        token. Where such words or other than Latin letters occur, ever fewer words are encoded together.
        """
        text = " " + pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()
        if "<|" not in text and (len(words) == 1 or text.isascii() or not _NOT_LATIN.search(text)):
            ids = self.encoder.id_array(text)
            starts = np.flatnonzero(self.starts_word[ids])
            if len(starts) == len(words):
                edges = np.append(4 * starts, 4 * len(ids)).astype(np.int32)
                return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
        if len(words) > FEW_WORDS:
            half = len(words) // 2
            return pa.concat_arrays([self.code_words(words[:half]), self.code_words(words[half:])])
        return pa.array([self.code(" " + word) for word in words.to_pylist()], pa.binary())

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of every text; a null is empty."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE or end == len(texts):
                yield from self._encode_some([t or "" for t in texts[start:end]])
                start, size = end, 0

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        firsts = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        different, places = words.dictionary, words.indices.to_numpy()
        # A space before other white space is part of a longer run. Such a text is encoded as a whole.
        odd = pc.or_(pc.equal(different, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(different, 0, 1)))
        found = np.flatnonzero(odd.to_numpy(zero_copy_only=False)[places])
        whole = set((np.searchsorted(firsts, found, side="right") - 1).tolist())
        different = pc.if_else(odd, "-", different)
        coded = pa.concat_arrays([
            self.code_words(different[i : i + WORDS_AT_ONCE]) for i in range(0, len(different), WORDS_AT_ONCE)
        ]).take(words.indices)
        _, offsets, data = coded.buffers()
        at, data = np.frombuffer(offsets, dtype=np.int32), memoryview(data)
        # No space stands before a text's first word.
        begins, ends = at[firsts[:-1] + 1].tolist(), at[firsts[1:]].tolist()
        for i, (text, begin, end) in enumerate(zip(texts, begins, ends, strict=True)):
            yield self.code(text) if i in whole else self.code(text.partition(" ")[0]) + data[begin:end]


@per_worker
def word_encoder_of(definition: str) -> WordEncoder:
    """One word encoder per Python worker."""
    return WordEncoder(definition)


def last_safe_start(text: str) -> int:
    """Position of the last space that a visible character follows; -1 if there is none."""
    at = text.rfind(" ", 0, -1)
    while at >= 0 and text[at + 1].isspace():
        at = text.rfind(" ", 0, at)
    return at


def cut_points(data: bytes) -> np.ndarray:
    """Offsets at which to cut UTF-8 text: where a hash of the last 32 bytes is 0.

    The hash of a window is built by doubling: from that of windows half as long.
    A cut inside a character moves to the character's start.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) <= HASHED_BYTES:
        return np.empty(0, dtype=np.int64)
    h = (raw.astype(np.uint32) + 1) * np.uint32(2654435761)
    h ^= h >> np.uint32(15)
    size = 1
    while size < HASHED_BYTES:
        h = h[size:] + h[:-size] * np.uint32(pow(0x9E3779B1, size, 1 << 32))
        size *= 2
    h ^= h >> np.uint32(16)
    cuts = np.flatnonzero(h % np.uint32(CHUNK_BYTES) == 0) + HASHED_BYTES
    cuts = cuts[cuts < len(raw)]
    while len(inside := np.flatnonzero((raw[cuts] & 0xC0) == 0x80)):
        cuts[inside] -= 1
    return np.unique(cuts)


@dataclass
class Chunk:
    """The text before a chunk's first safe start and from its last one on, and what the part
    between them encodes and decodes to. Without a safe start all text is in ``head``."""

    head: str
    ids: bytes = b""
    decoded: bytes = b""
    tail: str | None = None


class ChunkCodec:
    """Encodes texts to comma-ended decimal ids and decodes them, chunk by chunk."""

    def __init__(self, definition: str) -> None:
        self.encoder = encoder_of(definition)
        special = self.encoder.exact.get_added_tokens_decoder()
        self.bytes_of = {i: piece for piece, i in self.encoder.pieces.items()} | {
            i: t.content.encode() for i, t in special.items()
        }
        self.chunks: dict[bytes, Chunk] = {}
        self.held = 0

    def code(self, text: str) -> tuple[bytes, bytes]:
        ids = self.encoder.ids(text)
        listed = ",".join(map(str, ids)).encode() + b"," if ids else b""
        return listed, b"".join(map(self.bytes_of.__getitem__, ids))

    def chunk(self, data: bytes) -> Chunk:
        found = self.chunks.get(data)
        if found is None:
            text = data.decode()
            first, last = _SAFE_START.search(text), last_safe_start(text)
            found = Chunk(text)
            if first:
                at = first.start()
                found = Chunk(text[:at], *self.code(text[at:last]), text[last:])
            if self.held > CACHED_BYTES:
                self.chunks.clear()
                self.held = 0
            self.chunks[data] = found
            self.held += len(data) + len(found.ids) + len(found.decoded) + 500
        return found

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The text's ids and the bytes they decode to."""
        data = text.encode()
        parts, unsure, at = [], "", 0
        for end in [*cut_points(data).tolist(), len(data)]:
            chunk = self.chunk(data[at:end])
            at = end
            unsure += chunk.head
            if chunk.tail is not None:
                parts += [self.code(unsure), (chunk.ids, chunk.decoded)]
                unsure = chunk.tail
        parts.append(self.code(unsure))
        ids, decoded = zip(*parts, strict=True)
        return b"".join(ids), b"".join(decoded)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encode_and_decode(
    docs: DataFrame, text: str, tokenizer: str | None = None, result: str = "bpe"
) -> DataFrame:
    """Add a struct ``result`` of ids (comma-joined decimals) and decoded (text) to every row.

    Equals the tokenizers library's encode and decode of the whole text, special tokens'
    strings included. A null text is empty. All input columns stay; one named ``result``
    is replaced.
    """
    return _with_codec(docs, text, tokenizer, result, lambda ids, decoded: {
        "ids": ids[:-1].decode(), "decoded": decoded.decode(errors="replace"),
    }, [("ids", pa.string()), ("decoded", pa.string())], "ids string, decoded string")


def encoding_digests(
    docs: DataFrame, text: str, tokenizer: str | None = None, result: str = "bpe"
) -> DataFrame:
    """Like ``encode_and_decode``, with n_tokens and the SHA-256 of both texts instead of them."""
    return _with_codec(docs, text, tokenizer, result, lambda ids, decoded: {
        "n_tokens": ids.count(b","),
        "ids_sha256": hashlib.sha256(ids[:-1]).hexdigest(),
        "decoded_sha256": hashlib.sha256(decoded.decode(errors="replace").encode()).hexdigest(),
    }, [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())],
        "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _with_codec(
    docs: DataFrame, text: str, tokenizer: str | None, result: str,
    report: Callable[[bytes, bytes], dict], fields: list[tuple[str, pa.DataType]], ddl: str,
) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def prepare() -> object:
        codec = ChunkCodec(definition.value)
        return lambda texts: [report(*codec.encode(t or "")) for t in texts]

    return docs.withColumn(result, text_udf(docs.sparkSession, prepare, fields, ddl)(text))
