"""Byte-level BPE as a reduction over a tree: halves of a word are encoded alone and joined.

Two encodings are joined by encoding a window around their border anew. Neighbouring tokens that
stay as they are when encoded together can never merge across their border, whatever surrounds
them; the window grows until that holds on both its sides, so the tokens outside are final.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.pieces import WordCache, encode_texts, text_groups
from tidewater.llm.shared import share_file
from tidewater.tables import read_table

#: Parts of words and pairs of tokens whose ids are kept; longer parts hardly repeat.
KEPT_PARTS, KEPT_PART_BYTES, KEPT_PAIRS = 100_000, 8, 250_000
#: So many neighbours are concatenated at each level of the tree when ids are decoded.
FAN_IN = 64
#: Texts are encoded in groups of about so many bytes.
GROUP_BYTES = 3_000_000


class TreeTokenizer:
    """Encodes and decodes by the ranks of a vocabulary: a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: t for t, i in ranks.items()}
        self._part = lru_cache(KEPT_PARTS)(self._halves)
        self._window = lru_cache(KEPT_PARTS)(self._merge)
        self._pair = lru_cache(KEPT_PAIRS)(self._changed)
        self._words = WordCache(lambda words: [array("i", self.encode_word(w.encode())).tobytes() for w in words])

    @classmethod
    def from_file(cls, path: str) -> TreeTokenizer:
        """Read lines of a token in base 64 and its rank."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(rank) for t, rank in map(bytes.split, f)})

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Ids of one match of the split pattern; a word that is a token itself gives that one."""
        rank = self.ranks.get(word)
        return self._encode(word) if rank is None else (rank,)

    def _encode(self, part: bytes) -> tuple[int, ...]:
        return self._part(part) if len(part) <= KEPT_PART_BYTES else self._halves(part)

    def _halves(self, part: bytes) -> tuple[int, ...]:
        if len(part) < 2:
            return tuple(self.ranks[part[i:i + 1]] for i in range(len(part)))
        # The left part's length is a power of two, so that words share parts and long runs stay aligned.
        middle = 1 << (len(part) - 1).bit_length() - 1
        return self._join(self._encode(part[:middle]), self._encode(part[middle:]))

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        pair, window = self._pair, self._pair(left[-1], right[0])
        if window is None:
            return left + right
        a = b = 1
        while True:
            wider_left = a < len(left) and pair(left[-a - 1], window[0])
            wider_right = b < len(right) and pair(window[-1], right[b])
            if not wider_left and not wider_right:
                return left[:-a] + window + right[b:]
            a = min(2 * a, len(left)) if wider_left else a
            b = min(2 * b, len(right)) if wider_right else b
            part = b"".join(map(self.bytes_of.__getitem__, left[-a:] + right[:b]))
            window = self._window(part) if len(part) <= KEPT_PART_BYTES else self._merge(part)

    def _changed(self, left: int, right: int) -> tuple[int, ...] | None:
        """What two neighbours become when they are encoded together; None if they stay as they are."""
        window = self._merge(self.bytes_of[left] + self.bytes_of[right])
        return None if window == (left, right) else window

    def _merge(self, window: bytes) -> tuple[int, ...]:
        """Merge the neighbours of lowest rank, the leftmost first, until none are left to merge."""
        n, ranks = len(window), self.ranks
        ends, before = [*range(1, n + 1)], [*range(-1, n)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(window[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not start < middle < n or ends[middle] != end:
                continue  # one of the two has merged with another neighbour meanwhile
            ends[start], ends[middle], before[end] = end, 0, start
            for a, b in ((before[start], end), (start, ends[end] if end < n else 0)):
                if a >= 0 and b and (r := ranks.get(window[a:b])) is not None:
                    heapq.heappush(heap, (r, a, b))
        found, i = [], 0
        while i < n:
            found.append(ranks[window[i:ends[i]]])
            i = ends[i]
        return tuple(found)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; NULL is not allowed."""
        return encode_texts(texts, self._words)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids, concatenated level by level."""
        parts = [*map(self.bytes_of.__getitem__, ids)]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + FAN_IN]) for i in range(0, len(parts), FAN_IN)]
        return parts[0] if parts else b""

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """As ``encode``, group by group; NULL counts as empty."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(self.encode, text_groups(texts, GROUP_BYTES))])

    def decode_all(self, arrays: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; NULL gives NULL."""
        ids, ends = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        return pa.array([self.decode(ids[a:b].tolist()) if valid else None for a, b, valid in
                         zip(ends, ends[1:], arrays.is_valid().to_numpy(zero_copy_only=False))], pa.binary())


@lru_cache(maxsize=2)
def load_tokenizer(name: str) -> TreeTokenizer:
    """The ranks that were sent to this worker under ``name``, read once per process."""
    return TreeTokenizer.from_file(SparkFiles.get(name))


def encode_text(text: str | Column, ranks: str) -> Column:
    """Array of token ids for each text, by the shared rank file. NULL counts as empty and gives an
    empty array. Strings that look like special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(ranks)
        for texts in batches:
            yield tokenizer.encode_all(texts)

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: str | Column, ranks: str) -> Column:
    """The bytes of each array of token ids; NULL gives NULL, an empty array no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(ranks)
        for arrays in batches:
            yield tokenizer.decode_all(arrays)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(text: str | Column, ranks: str) -> Column:
    """Struct of a text's ids and the bytes they decode to. One worker does both, which takes half the
    memory of two columns."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(ranks)
        for texts in batches:
            ids = tokenizer.encode_all(texts)
            yield pa.StructArray.from_arrays([ids, tokenizer.decode_all(ids)], ["ids", "decoded"])

    return both(F.col(text) if isinstance(text, str) else text)


def rank_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a rank file, decode it again, and sum up both as digests.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the TOKENIZER_DIR variable.
    Documents whose text is NULL or empty have no tokens and decode to no bytes; repeated rows stay.
    """
    name = share_file(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", encode_and_decode("text", name).alias("tokens"))
    return docs.select(
        "doc_id", F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
