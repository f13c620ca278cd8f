"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Tokens of both kinds are cut into groups at the bytes where both have a token end. The two tokens
that end at such a cut are linked, and links are counted over the whole table.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tidewater.llm.bpe import byte_characters
from tidewater.llm.pieces import WORDS, WordCache, lay_out, split_parts, text_groups
from tidewater.llm.shared import share_file, staged, use_short_batches
from tidewater.tables import read_table

#: Parts of texts whose alignment is kept: two short arrays and the part, some 300 bytes.
KEPT_PARTS = 150_000
#: Texts are aligned in groups of about so many bytes.
GROUP_BYTES = 3_000_000
#: Links of so many texts are counted or scored together.
ROWS_AT_ONCE = 1000
GROUPS = "array<struct<a:array<int>,b:array<int>>>"


def common_cuts(a: list[int], b: list[int], a_length: list[int], b_length: list[int]) -> list[tuple[int, int]]:
    """After which of their tokens both lists end at the same byte, as pairs of indices.

    ``a_length`` and ``b_length`` give the bytes of each token id; tokens are not empty.
    """
    def ends(ids: list[int], length: list[int]) -> dict[int, int]:
        return dict(zip(accumulate(map(length.__getitem__, ids)), range(len(ids))))

    a_at, b_at = ends(a, a_length), ends(b, b_length)
    return [(a_at[end], b_at[end]) for end in sorted(a_at.keys() & b_at.keys())]


class Aligner:
    """Two vocabularies: one of byte-level BPE (A) and one of sentence pieces with byte fallback (B)."""

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as f:
            spec, as_byte = json.load(f), byte_characters()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        # Ids follow the order of merges here, so they serve as ranks. No string of a text is special.
        self.a = Encoding(a_path, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_length, self.b_length = [*map(len, self.a_bytes)], [*map(len, self.b_bytes)]
        self._parts = WordCache(self._align, KEPT_PARTS)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _align(self, parts: list[str]) -> list[tuple[bytes, bytes] | tuple]:
        """Ids of both kinds for each part, which starts with a space. The last id of a group is stored
        as its complement, a negative number. No ids at all if the tokens don't spell the part."""
        found = []
        for part, a, b in zip(parts, map(self.a.encode_ordinary, parts), self.b.encode([p[1:] for p in parts], num_threads=1)):
            text = part.encode()
            if (b"".join(map(self.a_bytes.__getitem__, a)) != text
                    or b"".join(map(self.b_bytes.__getitem__, b)) != text):
                found.append((b"", b""))
                continue
            for i, j in common_cuts(a, b, self.a_length, self.b_length):
                a[i], b[j] = ~a[i], ~b[j]
            found.append((array("i", a).tobytes(), array("i", b).tobytes()))
        return found

    def align(self, texts: pa.Array) -> pa.Array:
        """The groups of each text (not NULL)."""
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        parts, at, edges = split_parts(pc.binary_join_element_wise(space, texts, nothing))
        used = np.unique(at)
        names = [parts[i] for i in used]
        distinct = list({p for p in names if p})
        known = dict(zip(distinct, self._parts(distinct))) | {"": (b"", b"")}
        values = [known[p] for p in names]
        at = np.searchsorted(used, at)
        # A text with a part that its tokens don't spell has no tokens; nor has an empty one.
        wrong = np.array([bool(p) and not v[0] for p, v in zip(names, values)], bool)
        none = (pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0)
        if len(at):
            none |= np.logical_or.reduceat(wrong[at], edges[:-1])
        values.append((b"", b""))
        at[np.repeat(none, np.diff(edges))] = len(values) - 1
        sides, cuts = [], None
        for side in (0, 1):
            laid = lay_out([v[side] for v in values], at, edges)
            ids, text_ends = laid.values.to_numpy(), laid.offsets.to_numpy()
            last = ids < 0
            ends = np.append(0, np.flatnonzero(last) + 1).astype(np.int32)
            sides.append(pa.ListArray.from_arrays(ends, np.where(last, ~ids, ids)))
            cuts = np.append(0, last.cumsum())[text_ends].astype(np.int32)
        return pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(sides, ["a", "b"]))


@lru_cache(maxsize=2)
def load_aligner(a: str, b: str) -> Aligner:
    """The vocabularies that were sent to this worker, read once per process."""
    return Aligner(SparkFiles.get(a), SparkFiles.get(b))


def aligned_groups(text: str | Column, a: str, b: str) -> Column:
    """For each text with a space before it, the groups of token ids of the shared vocabularies ``a``
    (byte-level BPE) and ``b`` (sentence pieces) that cover the same bytes.

    NULL and empty texts have no groups, nor have texts that one of the vocabularies doesn't spell
    byte by byte, such as those it normalises.
    """
    @F.arrow_udf(GROUPS)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = load_aligner(a, b)
        for texts in batches:
            yield pa.concat_arrays([aligner.align(texts[:0].cast(pa.large_string())), *map(aligner.align, text_groups(texts))])

    return align(F.col(text) if isinstance(text, str) else text)


def summarise(groups: pa.ListArray) -> pa.StructArray:
    """For each text's groups: its tokens of both kinds, its groups, a digest of them, and its links, which
    join the last tokens of each group.

    The digest is that of ``a1,a2|b1;a3|b2,b3``: ids in order, groups separated by semicolons.
    """
    ends, inner = groups.offsets.to_numpy(), groups.values
    counts, texts, links = [], [], []
    for side in ("a", "b"):
        ids, cuts = inner.field(side).values, inner.field(side).offsets.to_numpy()
        counts.append(pa.array(np.diff(cuts[ends]), pa.int64()))
        texts.append(pc.binary_join(pa.ListArray.from_arrays(cuts, ids.cast(pa.string())), ","))
        links.append(pa.ListArray.from_arrays(ends, ids.take(pa.array(cuts[1:] - 1))))
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, pc.binary_join_element_wise(*texts, "|")), ";")
    digests = [hashlib.sha256(t.as_buffer()).hexdigest() if t.as_buffer() else "" for t in joined.cast(pa.binary())]
    return pa.StructArray.from_arrays([*counts, pa.array(np.diff(ends), pa.int64()), pa.array(digests, pa.string()), *links],
                                      ["n_a", "n_b", "n_groups", "groups_sha256", "link_a", "link_b"])


SUMMARY = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, link_a array<int>, link_b array<int>"


def summarised(rows: DataFrame, text: str, a: str, b: str) -> DataFrame:
    """Replace the column ``text`` by what :func:`summarise` tells of its groups, which never leave the
    worker. Other columns stay; none may be called like those of the summary."""
    use_short_batches(rows.sparkSession)
    others = [f for f in rows.schema if f.name != text]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(a, b)
        for batch in batches:
            start = 0
            for group in text_groups(batch.column(text), GROUP_BYTES):
                found, kept = summarise(aligner.align(group)), batch.slice(start, len(group))
                start += len(group)
                yield pa.RecordBatch.from_arrays([*(kept.column(f.name) for f in others), *found.flatten()],
                                                 [*(f.name for f in others), *(f.name for f in found.type)])
            pa.default_memory_pool().release_unused()  # a worker waits for its next task with what it holds

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return rows.mapInArrow(describe, kept + SUMMARY)


def link_keys(left: pa.Array, right: pa.Array) -> np.ndarray:
    return (left.flatten().to_numpy().astype(np.int64) << 32) | right.flatten().to_numpy()


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the arrays ``link_a`` and ``link_b`` of the whole table, and
    whether no other ``a`` is linked with its ``b`` more often: key (a * 2^32 + b), count, best.

    Tokens that end together are suffixes of one another. So there are never more pairs than the
    tokens of both vocabularies have bytes, however large the table is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            keys, counts = np.unique(link_keys(some.column("link_a"), some.column("link_b")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "count"])
        pa.default_memory_pool().release_unused()

    counts = staged(links.select("link_a", "link_b").mapInArrow(count, "key bigint, count bigint").groupBy("key").agg(
        F.sum("count").alias("count")), "link-counts")
    b = F.col("key").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("key", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(links: DataFrame) -> DataFrame:
    """Add ``score`` to rows with arrays ``link_a`` and ``link_b``: ``n_best``, how many of a row's links are
    the most frequent ones of their ``b``, and ``count_sum``, the counts of its links added up."""
    use_short_batches(links.sparkSession)
    table = link_counts(links).toPandas().sort_values("key")
    shared = links.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(np.int64), table["best"].to_numpy(np.int64), table["count"].to_numpy(np.int64)))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        keys, *values = shared.value

        def scores(left: pa.Array, right: pa.Array) -> pa.Array:
            at, ends = np.searchsorted(keys, link_keys(left, right)), np.append(0, pc.list_value_length(left).to_numpy().cumsum())
            return pa.StructArray.from_arrays([pa.array(np.diff(np.append(0, of[at].cumsum())[ends])) for of in values],
                                              ["n_best", "count_sum"])

        for left, right in batches:
            yield pa.concat_arrays([scores(left.slice(i, ROWS_AT_ONCE), right.slice(i, ROWS_AT_ONCE))
                                    for i in range(0, max(1, len(left)), ROWS_AT_ONCE)])

    return links.withColumn("score", score("link_a", "link_b"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers on every document, and sum up groups and links.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the
    TOKENIZER_DIR variable. Documents without tokens have zeros and an empty digest.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    a, b = (share_file(spark, f"{folder}/{name}") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_links(staged(summarised(docs, "text", a, b), "alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "score.n_best",
                         "score.count_sum", "groups_sha256")
