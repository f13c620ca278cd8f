"""Word shingles, and exact clustering of sets that share a signature.

Texts are handled as sets of word shingles. Signatures (of any kind) say which sets may be similar;
here those candidates are compared exactly and the similar ones are joined into classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import connected_components, staged

SHINGLE_WORDS = 5
#: Sets are linked when PERCENT * union <= 100 * intersection.
PERCENT = 80
#: How often classes look for partners before pairs are compared, and how many each of them asks.
ROUNDS, PARTNERS = 2, 4
#: A word and its hash take about 200 bytes, in every running worker.
CACHED_WORDS = 100_000
#: Bytes in a set's short parity sketch: each element flips one of its bits.
SKETCH_BYTES = 128


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that sums and high bits of them behave like random ones."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered within a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_sets(texts: list[str | None], words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, one text after the other, and where each ends.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of fewer words than
    a shingle has is one shingle; a text without words (or NULL) has none.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    count = np.array([len(w) for w in split], np.int64)
    flat = np.fromiter((words[w] for ws in split for w in ws), np.uint64, int(count.sum()))
    hashed = np.zeros(len(flat), np.uint64)
    width = np.minimum(count, SHINGLE_WORDS)
    length = np.repeat(width, count)
    for j in range(SHINGLE_WORDS):
        part = flat[j:] * np.uint64(pow(0x9E3779B97F4A7C15, j + 1, 1 << 64))
        hashed[:len(part)] += np.where(length[:len(part)] > j, part, np.uint64(0))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(count) - count, count)
    starts = place <= np.repeat(count - width, count)
    owner = np.repeat(np.arange(len(texts)), count)[starts]
    hashed = mix(hashed[starts] + length[starts].astype(np.uint64))
    # By hash first and then by text: numbers of 16 bits are sorted in linear time.
    order = np.argsort(hashed)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[new], np.cumsum(np.bincount(owner[new], minlength=len(texts)))


def set_keys(hashed: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; equal sets have equal keys. Empty sets get 0."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashed ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return np.where(ends > starts, mix(total[ends] - total[starts]), np.uint64(0)).view(np.int64)


def text_blocks(texts: list[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that end once they hold ``chars`` characters, to bound what a step holds."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def parities(hashed: np.ndarray) -> bytes:
    """A bit map with about one bit for each element of a set, in which each element flips one bit.
    Two sets' maps never differ in more bits than the sets in elements."""
    bits = max(8 * SKETCH_BYTES, 1 << int(len(hashed) - 1).bit_length()) if len(hashed) else 8 * SKETCH_BYTES
    counts = np.bincount((hashed & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def fold(parity: np.ndarray, size: int) -> np.ndarray:
    """The shorter bit map of the same set."""
    while len(parity) > size:
        parity = parity[:len(parity) // 2] ^ parity[len(parity) // 2:]
    return parity


def set_columns(text: str | Column, elements: bool) -> Column:
    """Struct of a text's shingle set: its key and sorted hashes (``elements``), or its key, size,
    short sketch (as longs) and full parity map."""
    fields = "key bigint, elements binary" if elements else "key bigint, n int, sketch array<bigint>, parity binary"

    @F.pandas_udf(fields)
    def columns(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for series in batches:
            rows, texts = [], list(series)
            for a, b in text_blocks(texts):
                hashed, ends = shingle_sets(texts[a:b], words)
                for key, start, end in zip(set_keys(hashed, ends).tolist(), [0, *ends[:-1]], ends):
                    if elements:
                        rows.append((key, hashed[start:end].tobytes()))
                        continue
                    parity = parities(hashed[start:end])
                    short = fold(np.frombuffer(parity, np.uint8), SKETCH_BYTES)
                    rows.append((key, end - start, short.view(np.int64), parity))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return columns(F.col(text) if isinstance(text, str) else text)


def bucket_count(spark: SparkSession) -> int:
    """How many ranges hashes are dealt out by: several for each shuffle partition, so what one task
    holds follows the partition size that the cluster is set to."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_cuts(hashed: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings each bucket's hashes together, and where the buckets begin and end in it."""
    bucket = ((hashed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def shared_by_several(rows: DataFrame, sign: Callable[[Iterator[pd.DataFrame]], Iterator[tuple]]) -> DataFrame:
    """(signature, key) for each signature that several different sets share.

    ``sign`` turns batches of ``rows`` into arrays of signatures and of their sets' keys. They travel
    packed, by bucket.
    """
    buckets = bucket_count(rows.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, key in sign(batches):
            order, cuts = bucket_cuts(found, buckets)
            low, key = found[order].astype(np.uint32), key[order]
            yield pd.DataFrame([(i, low[a:b].tobytes(), key[a:b].tobytes())
                                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                               columns=["bucket", "low", "keys"])

    def shared(batch: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(batch["low"]), np.uint32)
        key = np.frombuffer(b"".join(batch["keys"]), np.int64)
        order = np.lexsort((key, low))
        low, key = low[order], key[order]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (key[1:] != key[:-1])
        low, key = low[new], key[new]
        same = low[1:] == low[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        signature = np.int64(batch["bucket"].iloc[0]) << 32 | low[several].astype(np.int64)
        return pd.DataFrame({"signature": signature, "key": key[several]})

    packed = rows.mapInPandas(pack, "bucket bigint, low binary, keys binary")
    return packed.groupBy("bucket").applyInPandas(shared, "signature bigint, key bigint")


def shared_signatures(texts: DataFrame, signatures: Callable[[np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """(signature, key) for each signature that several different sets of ``texts`` (text) share.

    ``signatures`` takes sets as sorted hashes and ends; it returns signatures and the number of the
    set each belongs to.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = WordHashes()
        for batch in batches:
            values = list(batch["text"])
            signed, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for a, b in text_blocks(values):
                hashed, ends = shingle_sets(values[a:b], words)
                found, owner = signatures(hashed, ends)
                signed.append(found)
                keys.append(set_keys(hashed, ends)[owner])
            yield np.concatenate(signed), np.concatenate(keys)

    return shared_by_several(texts.select("text"), sign)


def similar_pairs(pairs: DataFrame, shapes: DataFrame, elements_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (src, dst) of keys whose sets are similar, compared exactly.

    Sizes and parity maps rule out nearly all others first, so whole sets travel only for the rest.
    """
    @F.pandas_udf("boolean")
    def may(n: pd.Series, a: pd.Series, m: pd.Series, b: pd.Series) -> pd.Series:
        def test(n: int, a: bytes, m: int, b: bytes) -> bool:
            if 100 * min(n, m) < PERCENT * max(n, m):
                return False
            size = min(len(a), len(b))
            x, y = (fold(np.frombuffer(p, np.uint8), size) for p in (a, b))
            return int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= (n + m) * (100 - PERCENT)

        return pd.Series([test(*row) for row in zip(n, a, m, b)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            return 100 * common >= PERCENT * ((len(a) + len(b)) // 8 - common)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    def with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for end in ("src", "dst"):
            pairs = pairs.join(sets.select(F.col("key").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
        return pairs

    close = staged(with_both(pairs, shapes, "n", "parity").where(
        may("src_n", "src_parity", "dst_n", "dst_parity")).select("src", "dst"), "close")
    keys = staged(close.select(F.col("src").alias("key")).union(close.select("dst")).distinct(), "close_keys")
    sets = staged(elements_of(keys), "sets")
    return with_both(close, sets, "elements").where(similar("src_elements", "dst_elements")).select("src", "dst")


def similar_classes(groups: DataFrame, shapes: DataFrame,
                    elements_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join similar sets into classes: (id, component) by key, for each set similar to another one.

    ``groups`` (signature, key) holds every two similar sets under a common signature at least once,
    ``shapes`` (key, n, sketch, parity) has each key once, and ``elements_of`` returns (key, elements)
    for given keys. In two rounds every class (at first, every set) is compared with up to four others
    of its groups, so that a large group of near copies becomes one class without meeting in pairs. Then every two sets that share a signature but not a class are compared, unless
    their sizes or sketches rule them out. No similar pair is missed, whatever the groups' sizes.
    """
    links, placed = None, groups.withColumn("component", F.col("key"))
    for turn in range(ROUNDS):
        heads = placed.groupBy("signature").agg(F.min(F.struct("component", "key")).alias("head"))
        others = placed.join(heads, "signature").where("component <> head.component")
        # Each order of the heads gives a class one partner to ask, and other ones in the next round.
        partners = [F.min(F.struct(F.xxhash64("head.key", F.lit(turn * PARTNERS + i)), F.col("key").alias("src"),
                                   F.col("head.key").alias("dst"))) for i in range(PARTNERS)]
        asked = others.groupBy("component").agg(F.array(*partners).alias("pairs")).select(
            F.explode("pairs").alias("pair")).select("pair.src", "pair.dst").distinct()
        found = staged(similar_pairs(asked, shapes, elements_of), "links")
        links = links.union(found) if links else found
        classes = connected_components(links)
        placed = staged(groups.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key")), "placed")
    mixed = placed.groupBy("signature").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where(
        "lo < hi").select("signature")
    open_ = staged(placed.join(mixed, "signature"), "open").join(shapes.select("key", "n", "sketch"), "key")
    a, b = open_.alias("a"), open_.alias("b")
    differ = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_BYTES // 8)),
                 F.lit(0))
    may = ((F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") < F.col("b.component"))
           & (100 * F.least("a.n", "b.n") >= PERCENT * F.greatest("a.n", "b.n"))
           & (differ * (100 + PERCENT) <= (F.col("a.n") + F.col("b.n")) * (100 - PERCENT)))
    rest = a.join(b, may).select(F.col("a.key").alias("src"), F.col("b.key").alias("dst")).distinct()
    return connected_components(links.union(similar_pairs(rest, shapes, elements_of)))
