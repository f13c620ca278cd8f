"""I-Match fingerprints with randomised lexicons.

Only terms within a band of inverse document frequency count. From their distinct set, many random
subsets of the lexicon each take their share and hash it. Equal texts agree on all hashes, edited
texts on those whose share of the lexicon the edit did not touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.near import WordHashes, mix, text_blocks

#: Subsets: for each of 16 random orders of the lexicon, all of it, half of it, a quarter and so on.
ORDERS, HALVINGS = 16, 12
SUBSETS = ORDERS * HALVINGS


@dataclass(frozen=True)
class Lexicon:
    """Sorted codes of the terms in the band, and how many buckets the codes count."""

    codes: np.ndarray
    buckets: int


def term_sets(texts: list[str | None], words: WordHashes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms (words in lower case) as sorted codes, and their texts' numbers.
    A code is the hash's bucket and its low 32 bits."""
    split = [set((t or "").lower().encode().split()) for t in texts]
    owner = np.repeat(np.arange(len(split)), [len(s) for s in split])
    h = np.fromiter((words[w] for s in split for w in s), np.uint64, len(owner))
    code = (h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)
    order = np.lexsort((code, owner))
    return code[order], owner[order]


def learn_lexicon(docs: DataFrame, text: str = "text", rarest: float = 0.001, commonest: float = 0.2) -> Lexicon:
    """The terms that between ``rarest`` and ``commonest`` of all texts hold.

    Texts hold so many distinct terms on average, so at most that number divided by ``rarest`` terms
    can be in the band, however large the corpus is; that bounds what is collected and sent to tasks.
    """
    docs = docs.select(F.col(text).alias("text"))
    n, buckets = docs.count(), 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, held, rows = WordHashes(), [], 0

        def counted() -> pd.DataFrame:
            code, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(code, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
            low, n = code.astype(np.uint32), n.astype(np.uint32)
            return pd.DataFrame([(i, low[a:b].tobytes(), n[a:b].tobytes())
                                 for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                                columns=["bucket", "low", "n"])

        for batch in batches:
            texts = list(batch["text"])
            for a, b in text_blocks(texts):
                held.append(term_sets(texts[a:b], words, buckets)[0])
                rows += len(held[-1])
                if rows > 10_000_000:
                    yield counted()
                    held, rows = [], 0
        if held:
            yield counted()

    def in_band(batch: pd.DataFrame) -> pd.DataFrame:
        low, at = np.unique(np.frombuffer(b"".join(batch["low"]), np.uint32), return_inverse=True)
        total = np.bincount(at, np.frombuffer(b"".join(batch["n"]), np.uint32))
        low = low[(total >= rarest * n) & (total <= max(1, commonest * n))]
        return pd.DataFrame({"code": np.int64(batch["bucket"].iloc[0]) << 32 | low.astype(np.int64)})

    found = docs.mapInPandas(count, "bucket bigint, low binary, n binary").groupBy("bucket").applyInPandas(
        in_band, "code bigint")
    return Lexicon(np.sort(found.toPandas()["code"].to_numpy().astype(np.uint64)), buckets)


def subset_hashes(code: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One 16-bit hash for each text and subset; 0 if the subset takes none of the text's terms."""
    out = np.zeros((texts, SUBSETS), np.uint16)
    for order in range(ORDERS):
        place = mix(code ^ mix(np.array([order + 1], np.uint64)))
        mine, whose = place, owner
        for halving in range(HALVINGS):
            if not len(mine):
                break
            start = np.flatnonzero(np.concatenate([[True], whose[1:] != whose[:-1]]))
            total = mix(np.add.reduceat(mix(mine), start)) >> np.uint64(48)
            out[whose[start], order * HALVINGS + halving] = np.maximum(total, np.uint64(1))
            keep = mine < np.uint64(1 << 63 - halving)
            mine, whose = mine[keep], whose[keep]
    return out


def fingerprints(texts: list[str | None], lexicon: Lexicon, words: WordHashes) -> list[str]:
    """Each text's fingerprint: its subsets' hashes in hexadecimal, 4 digits each.

    A text without any term in the band is fingerprinted by all its terms; a text without terms (NULL,
    empty, white space) gives zeros. The order and number of a text's words don't matter.
    """
    out: list[str] = []
    for a, b in text_blocks(texts):
        code, owner = term_sets(texts[a:b], words, lexicon.buckets)
        inside = np.isin(code, lexicon.codes)
        inside |= (np.bincount(owner[inside], minlength=b - a) == 0)[owner]
        out.extend(row.astype(">u2").tobytes().hex() for row in subset_hashes(code[inside], owner[inside], b - a))
    return out


def fingerprint_of(text: str | Column, lexicon: Lexicon, docs: DataFrame) -> Column:
    """The column of ``fingerprints`` of a text column."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordHashes()
        for series in batches:
            yield pd.Series(fingerprints(list(series), shared.value, words), dtype=object)

    return fingerprint(F.col(text) if isinstance(text, str) else text)


def agreement(a: str | None, b: str | None) -> float | None:
    """How much two fingerprints agree (0 to 1).

    In each random order the smallest subset that takes a term of either text is compared; the share
    of equal ones estimates the share of terms that the texts have in common. Two texts without terms
    are alike (1); a NULL fingerprint gives NULL.
    """
    if a is None or b is None:
        return None
    x, y = (np.frombuffer(bytes.fromhex(f), ">u2").reshape(ORDERS, HALVINGS)[:, ::-1] for f in (a, b))
    taken = (x | y) > 0
    if not taken.any():
        return 1.0
    smallest = taken.argmax(axis=1)[:, None]
    return float((np.take_along_axis(x, smallest, 1) == np.take_along_axis(y, smallest, 1)).mean())


def likeness(left: str, right: str) -> Column:
    """The ``agreement`` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([agreement(x, y) for x, y in zip(a, b)], dtype="float64")

    return compare(left, right)
