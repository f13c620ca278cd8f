"""Byte-level BPE encoding and decoding with a published vocabulary file.

For each short word a contiguous array holds its parts, another the merge rank of each adjacent
pair. The smallest rank is found by scanning, its boundary is deleted and the two neighbouring
ranks are refreshed, for many words at a time. Encoded words stay in a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.pieces import WORDS, WordCache, encode_texts, text_groups, words_of
from tidewater.llm.shared import share_file
from tidewater.tables import read_table

#: Scanning suits short words; above this many bytes a heap finds the next pair.
SHORT_WORD = 64
NEVER = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: printable Latin-1
    characters stand for themselves, the others for the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, as_byte = spec["model"]["vocab"], byte_characters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.bytes_of = {i: bytes(as_byte[c] for c in t) for t, i in vocab.items() if t not in self.added}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = np.zeros(256, np.int32)
        for c, b in as_byte.items():
            self.byte_ids[b] = vocab[c]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        #: A merge's rank by its pair of ids; the pairs as sorted numbers, with their ranks, for whole arrays.
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        pairs = np.array([(a << 32 | b, rank) for (a, b), rank in self.ranks.items()], np.int64)
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self._words = WordCache(self._ids_of)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.pair_ranks[at], NEVER).astype(np.int32)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit integers."""
        found: list[bytes] = [b""] * len(words)
        by_length = sorted((len(w), i) for i, w in enumerate(words))
        short = [i for n, i in by_length if n <= SHORT_WORD]
        for i in [i for n, i in by_length if n > SHORT_WORD]:
            found[i] = array("i", self._encode_long(self.byte_ids[np.frombuffer(words[i], np.uint8)].tolist())).tobytes()
        for start in range(0, len(short), 4096):
            some = short[start:start + 4096]
            for i, ids in zip(some, self._encode_short([words[i] for i in some])):
                found[i] = ids
        return found

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """Words of similar length, one in each row; -1 stands behind a word's last part."""
        width = max(map(len, words)) + 1
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        column = np.arange(width)
        parts = np.where(column < np.array([[len(w)] for w in words]), self.byte_ids[text], -1).astype(np.int32)
        done = np.full_like(parts, -1)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            least = ranks[here, at]
            if (still := least != NEVER).sum() < len(rows):
                done[rows[~still], :parts.shape[1]] = parts[~still]
                rows, parts, ranks, at, least = rows[still], parts[still], ranks[still], at[still], least[still]
                here = here[:len(rows)]
                if not len(rows):
                    break
            parts[here, at] = self.merged[least]
            width -= 1
            keep = column[:width] + (column[:width] > at[:, None])  # all but the boundary after ``at``
            parts = np.take_along_axis(parts, keep, axis=1)
            if width < 2:
                done[rows, :1] = parts
                break
            ranks = np.take_along_axis(ranks, np.minimum(keep[:, :-1] + (column[:width - 1] == at[:, None]),
                                                         width - 1), axis=1)
            right = np.minimum(at + 1, width - 1)
            ranks[here, np.minimum(at, width - 2)] = np.where(
                at < width - 1, self._rank(parts[here, at], parts[here, right]), ranks[here, np.minimum(at, width - 2)])
            left = np.maximum(at - 1, 0)
            ranks[here, left] = np.where(at > 0, self._rank(parts[here, left], parts[here, at]), ranks[here, left])
        return [row[row >= 0].tobytes() for row in done]

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges for long words: a heap of ranked pairs over linked parts."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(len(parts) - 1)
                if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _words_of(self, part: str) -> list[str]:
        """Matches of the split pattern around the strings of added tokens, which stay whole."""
        if not any(map(part.__contains__, self.added)):
            return words_of(part)
        return [w for p in self.split_added.split(part) for w in ([p] if p in self.added else WORDS.findall(p))]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        ids.update((w, array("i", [i]).tobytes()) for w, i in self.added.items() if w in ids)
        return [*map(ids.__getitem__, words)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """All ids of each text; NULL is not allowed."""
        return encode_texts(texts, self._words, self._words_of)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """As ``encode``, group by group; NULL counts as empty."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(self.encode, text_groups(texts))])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")

    def decode_all(self, arrays: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; NULL gives NULL."""
        ids, ends = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        return pa.array([self.decode(ids[a:b].tolist()) if valid else None for a, b, valid in
                         zip(ends, ends[1:], arrays.is_valid().to_numpy(zero_copy_only=False))], pa.string())


@lru_cache(maxsize=2)
def load_tokenizer(name: str) -> Tokenizer:
    """The vocabulary that was sent to this worker under ``name``, read once per process."""
    return Tokenizer(SparkFiles.get(name))


def encode_text(text: str | Column, vocabulary: str) -> Column:
    """Array of token ids for each text, by the shared vocabulary file. NULL counts as empty and
    gives an empty array. Added tokens' strings inside a text become those tokens."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        for texts in batches:
            yield tokenizer.encode_all(texts)

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: str | Column, vocabulary: str) -> Column:
    """The text of each array of token ids, added tokens included; NULL gives NULL. Bytes that are
    not UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        for arrays in batches:
            yield tokenizer.decode_all(arrays)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(text: str | Column, vocabulary: str) -> Column:
    """Struct of a text's ids and the text they decode to. One worker does both, which takes half the
    memory of two columns."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        for texts in batches:
            ids = tokenizer.encode_all(texts)
            yield pa.StructArray.from_arrays([ids, tokenizer.decode_all(ids)], ["ids", "decoded"])

    return both(F.col(text) if isinstance(text, str) else text)


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and sum up both as digests.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the TOKENIZER_DIR variable.
    """
    name = share_file(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", encode_and_decode("text", name).alias("tokens"))
    return docs.select(
        "doc_id", F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
