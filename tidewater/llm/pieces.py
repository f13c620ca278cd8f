"""Encoding many texts at once, by way of the distinct parts between their spaces.

Tokens of the vocabularies used here never reach across a single space, so a text's ids are those of
its parts, in order. Every distinct part of a group of texts is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Published split pattern of byte-level BPE vocabularies: merges never cross its matches.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts are encoded in groups of about so many bytes, which bounds what a group holds.
GROUP_BYTES = 8_000_000
#: A word, its ids and their place in a dictionary take about 200 bytes.
KEPT_WORDS = 500_000


class WordCache:
    """Keeps the ids of recently seen words around a function that encodes distinct ones.

    Once half of ``size`` words are new or were seen again, those not seen since the last such
    moment are dropped, so frequent words stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = KEPT_WORDS):
        self.encode, self.size = encode, size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        recent, older = self.recent, self.older
        found = {w: recent.get(w) or older.get(w) for w in words}
        new = [w for w, ids in found.items() if ids is None]
        found.update(zip(new, self.encode(new)))
        recent.update(found)
        if len(recent) > self.size // 2:
            self.recent, self.older = {}, recent
        return [*map(found.__getitem__, words)]


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """The texts in order, NULL as empty, in slices that end once they hold ``size`` bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    held = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(held, (held[start - 1] if start else 0) + size)) + 1
        yield texts[start:end]
        start = end


def split_parts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts (not NULL) before their single spaces.

    Returns parts, the number of the part at each place of all texts together, and the places where
    texts begin, with the end of the last one. Tokens can reach across the borders of parts that touch
    other white space; a text that has such parts is one part as a whole.
    """
    pieces = pc.split_pattern(texts, " ")
    edges = pieces.offsets.to_numpy().astype(np.int64)
    edges -= edges[0]
    coded = pieces.flatten().dictionary_encode()
    at, starts = coded.indices.to_numpy().astype(np.int64), edges[:-1]
    names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    open_ends = np.array([not p or p[0].isspace() or p[-1].isspace() for p in names], bool)[at]
    open_ends[starts] &= np.array([bool(names[i]) for i in at[starts]], bool)  # a text may begin with one space
    whole = np.logical_or.reduceat(open_ends, starts) if len(at) else np.zeros(0, bool)
    parts = [" " + p for p in names]
    parts += [texts[i].as_py() if w else names[at[s]] for i, (s, w) in enumerate(zip(starts, whole))]
    sizes = np.diff(edges)
    kept = ~np.repeat(whole, sizes)
    kept[starts] = True
    at[starts] = len(names) + np.arange(len(starts))
    return parts, at[kept], np.append(0, np.where(whole, 1, sizes).cumsum())


def lay_out(values: list[bytes], at: np.ndarray, edges: np.ndarray) -> pa.LargeListArray:
    """For each text, the 32-bit integers of its parts in order."""
    ends = np.cumsum([0, *(len(v) // 4 for v in values)], dtype=np.int64)
    laid = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(values), np.int32)).take(pa.array(at))
    return pa.LargeListArray.from_arrays(laid.offsets.to_numpy()[edges], laid.values)


def words_of(part: str) -> list[str]:
    """The matches of the split pattern; most parts are letters with at most one mark behind."""
    if part[:1] == " ":
        if part[1:].isalpha():
            return [part]
        if part[1:-1].isalpha() and not part[-1].isalnum() and not part[-1].isspace():
            return [part[:-1], part[-1]]
    return WORDS.findall(part)


def encode_texts(texts: pa.Array, encode_words: Callable[[list[str]], list[bytes]],
                 words_of: Callable[[str], list[str]] = words_of) -> pa.ListArray:
    """Token ids of each text (not NULL), given functions that split parts into words and encode
    distinct words; ids are 32-bit integers."""
    parts, at, edges = split_parts(texts)
    split = [*map(words_of, parts)]
    words = list({w for ws in split for w in ws})
    ids_of = dict(zip(words, encode_words(words)))
    return lay_out([b"".join(map(ids_of.__getitem__, ws)) for ws in split], at, edges).cast(pa.list_(pa.int32()))
