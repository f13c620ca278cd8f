"""Near-duplicate joins and fingerprints against brute force, on made-up rows."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_class
from tidewater.llm.fingerprints import fingerprint_of, learn_lexicon, likeness
from tidewater.llm.shared import connected_components
from tidewater.llm.shingles import similar_documents
from tidewater.llm.vectors import similar_vectors


def classes(links, ids):
    """Smallest id that links lead to, by plain search."""
    out = {}
    for start in sorted(ids):
        todo = [] if start in out else [start]
        while todo:
            v = todo.pop()
            if v not in out:
                out[v] = start
                todo.extend(b for a, b in links if a == v)
                todo.extend(a for a, b in links if b == v)
    return out


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert {r["id"]: r["component"] for r in found} == classes(links, {v for link in links for v in link})
    assert connected_components(spark.createDataFrame([], "src bigint, dst bigint")).isEmpty()


def test_similar_documents_equal_brute_force(spark, odd_docs):
    rng, texts = random.Random(5), []
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 5, 6, 8, 30, 120]))]
        for edits in range(rng.randrange(5)):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "Changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(words[:-1]))
    docs = odd_docs.select("doc_id", "text", "key", "component").unionByName(spark.createDataFrame(
        [(100 + i, t, 0, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, key int, component int"))
    sets = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = classes(links, sets)
    found = similar_documents(docs).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), want[i]) for i, s in sets.items())


def test_one_row_of_each_class_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a), (5, a), (2, b), (2, b), (7, b + " more"), (7, c), (9, None), (9, None), (1, a + " more")]
    kept = keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a + " more"), (2, b), (7, c), (9, None), (9, None)], key=str)


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = np.concatenate([base, base[:30] + rng.standard_normal((30, 16)) * 0.15, base[:20], base[:10] * 7])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*near.tolist(), *odd])]
    v = near / np.linalg.norm(near, axis=1, keepdims=True)
    close = v @ v.T >= 0.95
    links = [(a, b) for a, b in zip(*np.nonzero(close)) if a < b]
    want = classes(links, range(len(rows)))
    found = similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    degrees = [*(close.sum(axis=1) - 1), *[0] * len(odd)]
    assert sorted(map(tuple, found)) == [(i, degrees[i], want[i]) for i in range(len(rows))]


def test_fingerprints_follow_the_share_of_common_terms(spark, odd_docs):
    lexicon = learn_lexicon(odd_docs, commonest=0.5)
    marked = odd_docs.select("doc_id", "text", fingerprint_of("text", lexicon, odd_docs).alias("f"))
    rows = {r["doc_id"]: r for r in marked.collect()}
    assert rows[5]["f"] == rows[6]["f"] != rows[7]["f"] and rows[0]["f"] == rows[1]["f"] == rows[2]["f"]
    pair = marked.where("doc_id = 5").select(F.col("f").alias("a")).crossJoin(marked.select("doc_id", F.col("f").alias("b")))
    near = {r["doc_id"]: r["n"] for r in pair.select("doc_id", likeness("a", "b").alias("n")).collect()}
    assert near[6] == 1 and near[7] > 0.5 and near[3] < 0.1 and near[8] < 0.1
    assert learn_lexicon(odd_docs.limit(0)).codes.size == 0
