"""Packing of documents into training sequences, guided by lexical retrieval.

Documents are sorted by their strongest BM25 terms, so that related ones meet in the same shard, and
each shard gets an inverted index. Terms are weighed by how often all documents hold them. A sequence
starts with a seed document; the index returns the seed's nearest unused neighbours, which fill the
rest of the window, the last one cut to fit.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.bpe import byte_characters
from tidewater.llm.near import text_blocks
from tidewater.llm.pieces import WordCache, lay_out
from tidewater.llm.shared import share_file, staged
from tidewater.tables import read_table

WINDOW, END_OF_DOCUMENT = 4096, 2
#: A shard's documents are indexed and packed together; larger shards find closer neighbours.
SHARD_TOKENS = 4_000_000
#: So many of a document's strongest terms decide where it is sorted in.
ROUTE_TERMS = 4
K1, B = 1.2, 0.75
#: Texts are encoded in groups of about so many characters, which bounds what a task holds.
GROUP_CHARS = 4_000_000
CACHED_WORDS = 200_000
#: Lower-case letters that no normalisation changes.
LETTERS = "a-zß-öø-ÿ"
PLAIN_WORD = re.compile(f"[{LETTERS}]+")
#: ASCII marks between a letter and the next white space.
MARKS_BEHIND = rf"([{LETTERS}])([!-/:-@\[-`{{-~]+)(\s|$)"


class PieceTokenizer:
    """The ``tokenizers`` library for vocabularies that fold case, drop white space and never join letters
    to other marks. Distinct words are encoded once and remembered within a bound."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = WordCache(self.encode_words, CACHED_WORDS)
        # How the vocabulary spells the bytes of letters beyond ASCII.
        self.merge = self.tokenizer.model.tokenize
        self.spelling = {b: c for c, b in byte_characters().items()}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Plain words go straight to the merges, which takes a third of the time."""
        found, others = {}, []
        for w in words:
            if PLAIN_WORD.fullmatch(w):
                spelt = w if w.isascii() else w.encode().decode("latin-1").translate(self.spelling)
                found[w] = array("I", [t.id for t in self.merge(spelt)]).tobytes()
            else:
                others.append(w)
        for w, ids in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[w] = array("I", ids.ids).tobytes()
        return [*map(found.__getitem__, words)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        plain = pa.array(texts, pa.large_string())
        folded = pc.replace_substring_regex(pc.ascii_lower(plain), MARKS_BEHIND, r"\1 \2\3")
        # Names of special tokens must stay as they are.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(plain, "<|"), plain, folded))
        coded = words.flatten().dictionary_encode()
        edges = words.offsets.to_numpy().astype(np.int64)
        ids = lay_out(self.known(coded.dictionary.to_pylist()), coded.indices.to_numpy(), edges - edges[0])
        return np.split(ids.values.to_numpy().view(np.uint32), ids.offsets.to_numpy()[1:-1])


@lru_cache(maxsize=2)
def load_tokenizer(name: str) -> PieceTokenizer:
    return PieceTokenizer(SparkFiles.get(name))


@dataclass
class TermStatistics:
    """What BM25 needs to know of all documents: their number, mean length and, by term, how many hold it."""

    docs: int
    mean_tokens: float
    frequency: np.ndarray

    def weights(self, term: np.ndarray, count: np.ndarray, tokens: np.ndarray | int) -> np.ndarray:
        """The BM25 weight of terms that stand ``count`` times in documents of so many tokens."""
        idf = np.log(1 + (self.docs - self.frequency[term] + 0.5) / (self.frequency[term] + 0.5))
        return idf * count * (K1 + 1) / (count + K1 * (1 - B + B * tokens / self.mean_tokens))

    def strongest(self, doc: np.ndarray) -> list[int]:
        """The document's terms of greatest weight that other documents hold too, best first."""
        term, count = np.unique(doc, return_counts=True)
        shared = self.frequency[term] > 1
        term, count = term[shared], count[shared]
        return term[np.argsort(-self.weights(term, count, len(doc)), kind="stable")[:ROUTE_TERMS]].tolist()


class Bm25Index:
    """Inverted index over one shard: for each term its documents and their weights."""

    def __init__(self, docs: list[np.ndarray], statistics: TermStatistics):
        terms = [np.unique(d, return_counts=True) for d in docs]
        size = np.array([len(d) for d in docs], np.float64)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t, _ in terms])
        term = np.concatenate([t for t, _ in terms])
        weight = statistics.weights(term, np.concatenate([c for _, c in terms]), size[doc])
        order = np.argsort(term, kind="stable")
        self.terms, first, self.frequency = np.unique(term[order], return_index=True, return_counts=True)
        self.first, self.doc, self.weight = first, doc[order], weight[order]
        self.own = [t for t, _ in terms]
        # Whole rows of weights are faster to add for terms that many documents hold.
        self.rows = {}
        for t in np.flatnonzero(self.frequency > len(docs) // 8):
            at = slice(first[t], first[t] + self.frequency[t])
            self.rows[int(t)] = np.zeros(len(docs))
            self.rows[int(t)][self.doc[at]] = self.weight[at]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first by all of its terms; ties by position."""
        at = np.searchsorted(self.terms, self.own[seed])
        at = at[self.frequency[at] > 1]
        score = np.zeros(len(self.own))
        for t, a, n in zip(at.tolist(), self.first[at].tolist(), self.frequency[at].tolist()):
            if t in self.rows:
                score += self.rows[t]
            else:
                score[self.doc[a:a + n]] += self.weight[a:a + n]
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


def pack_shard(docs: list[np.ndarray], statistics: TermStatistics) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every document once.

    All sequences are full but for the shard's last tokens, which are cut into sequences whose
    lengths are powers of two, so that nothing needs padding.
    """
    index, size = Bm25Index(docs, statistics), np.array([len(d) for d in docs])
    start, unused = np.zeros(len(docs), np.int64), np.ones(len(docs), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    left, sequence, cut, waiting = int(size.sum()), 0, None, 0
    while left:
        room = window = min(WINDOW, 1 << left.bit_length() - 1)
        seed, near = cut, iter(())
        while room:
            if seed is None:
                seed = next((int(d) for d in near if unused[d]), None)
            if seed is None:  # no neighbour is left: the next unused document goes on
                while not unused[waiting]:
                    waiting += 1
                seed = waiting
            n = min(room, int(size[seed] - start[seed]))
            pieces.append((seed, int(start[seed]), n, sequence, window - room))
            start[seed] += n
            room -= n
            unused[seed] = start[seed] < size[seed]
            if room and pieces[-1][4] == 0:
                near = iter(index.neighbours(seed, unused))
            cut = seed if unused[seed] else None
            seed = None
        left -= window
        sequence += 1
    return pieces


def term_statistics(tokens: DataFrame) -> TermStatistics:
    """Count the terms of all documents (ids). The result is as long as the vocabulary at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.concatenate([np.unique(np.frombuffer(d, np.uint32)) for d in batch["ids"]] or [found])
            more = np.bincount(terms.astype(np.int64), minlength=len(found))
            more[:len(found)] += found
            found = more
        held = np.flatnonzero(found)
        yield pd.DataFrame({"term": held, "n": found[held]})

    docs, size = tokens.agg(F.count("ids"), F.sum(F.octet_length("ids") / 4)).first()
    counts = tokens.select("ids").mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(counts["term"].max()) + 1 if len(counts) else 0, np.int64)
    frequency[counts["term"].to_numpy(np.int64)] = counts["n"]
    return TermStatistics(docs, size / docs if docs else 0.0, frequency)


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most 4096 tokens.

    Returns one row per piece: doc_id, start and length within its document's tokens, ids (32-bit
    little-endian), doc_tokens, sequence_id and offset. A document's tokens end with id 2; a NULL or
    empty text is that id alone. Repeated rows are packed as often as they occur. Other columns are
    ignored. Neighbours come from the whole table, whatever file they are in: the tokens are written
    once and dealt out by the documents' strongest terms, and a term with very many documents is
    split by the next ones.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in text_blocks(texts, GROUP_CHARS):
                ids = [np.append(d, np.uint32(END_OF_DOCUMENT)).tobytes() for d in tokenizer.encode(texts[a:b])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "ids": ids})

    tokens = staged(docs.select("doc_id", "text").mapInPandas(encode, "doc_id bigint, ids binary").withColumn(
        "row", F.monotonically_increasing_id()), "tokens")
    statistics = term_statistics(tokens)

    @F.pandas_udf("array<int>")
    def route(ids: pd.Series) -> pd.Series:
        return pd.Series([statistics.strongest(np.frombuffer(d, np.uint32)) for d in ids], dtype=object)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 32
        ids, docs, held = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal base
            pieces = pack_shard(docs, statistics)
            rows = [(ids[d], start, n, docs[d][start:start + n].tobytes(), len(docs[d]), base + sequence, offset)
                    for d, start, n, sequence, offset in pieces]
            base += pieces[-1][3] + 1
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, content in zip(batch["doc_id"], batch["ids"]):
                ids.append(doc_id)
                docs.append(np.frombuffer(content, np.uint32))
                held += len(docs[-1])
                if held >= SHARD_TOKENS:
                    yield packed()
                    ids, docs, held = [], [], 0
        if docs:
            yield packed()

    shards = max(1, math.ceil(statistics.docs * statistics.mean_tokens / SHARD_TOKENS))
    order = ["route", "doc_id", "row"]
    dealt = tokens.withColumn("route", route("ids")).repartitionByRange(shards, *order).sortWithinPartitions(*order)
    return dealt.select("doc_id", "ids").mapInPandas(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the TOKENIZER_DIR variable.
    """
    name = share_file(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), name)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
