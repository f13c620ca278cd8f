"""Byte-level BPE over a tree and the alignment of two tokenizers, against their libraries."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tidewater.llm.alignment import Aligner, aligned_groups, common_cuts, score_links, summarised, tokenizer_alignment
from tidewater.llm.pieces import WORDS, text_groups
from tidewater.llm.shared import share_file
from tidewater.llm.tree_bpe import TreeTokenizer, decode_ids, encode_text, rank_round_trip


def odd_texts():
    """Made-up texts that are hard to split or to merge."""
    random.seed(7)
    texts = ["", " ", "  a  b ", "\n\n x\n", "a b 　 c", "x" * 5001, " " * 300 + "a", "=" * 777, "\x1c a\x1f b \x85 c",
             "it's  'll we'll", "<|endoftext|> </s> <s>", "日本語 テキスト 123４５", "aaaaab" * 500, "🎉🎊 é́", "a▁b c", "ﬁ\x00 x",
             "trailing  "]
    texts += ["".join(random.choices("ab  \n\t.'séxyz1", k=random.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(random.choices("ab", k=random.randint(60, 300))) for _ in range(100)]
    return texts


@pytest.fixture(scope="module")
def ranked(tokenizer_dir):
    own = TreeTokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    return own, Encoding("library", pat_str=WORDS.pattern, mergeable_ranks=own.ranks, special_tokens={})


def test_tree_reduction_gives_the_library_ids_and_round_trips(ranked):
    own, library = ranked
    texts = odd_texts()
    found = [ids for group in text_groups(pa.array(texts), 5000) for ids in own.encode(group).to_pylist()]
    assert found == [library.encode_ordinary(t) for t in texts]
    assert [own.decode(ids) for ids in found] == [t.encode() for t in texts]


def test_tree_bpe_of_odd_tables(spark, odd_docs, ranked, tokenizer_dir, tmp_path):
    name = share_file(spark, f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    rows = odd_docs.withColumn("ids", encode_text("text", name)).select("text", "ids", decode_ids("ids", name).alias("b"))
    for r in rows.collect():
        assert r["ids"] == ranked[1].encode_ordinary(r["text"] or "") and r["b"] == (r["text"] or "").encode()
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert rank_round_trip(spark, str(tmp_path)).isEmpty()


def test_one_worker_encodes_and_decodes_by_rank(spark, odd_docs, ranked, tokenizer_dir, tmp_path, capsys):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = rank_round_trip(spark, str(tmp_path), tokenizer_dir)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for r in found.collect():
        ids, text = ranked[1].encode_ordinary(texts[r["doc_id"]]), texts[r["doc_id"]].encode()
        assert r["n_tokens"] == len(ids) and r["decoded_sha256"] == hashlib.sha256(text).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def spelled_groups(text, a, b, sides):
    """The plain definition: cut both lists wherever both have covered the same bytes."""
    whole = (" " + text).encode()
    ids = [a.encode_ordinary(" " + text), b.encode(text)] if text else [[], []]
    if any(b"".join(of[i] for i in some) != whole for some, of in zip(ids, sides)):
        return []
    groups, a_ids, b_ids = [], list(ids[0]), list(ids[1])
    while a_ids:
        left, right = [a_ids.pop(0)], [b_ids.pop(0)]
        while (n := sum(len(sides[0][i]) for i in left)) != (m := sum(len(sides[1][i]) for i in right)):
            (left if n < m else right).append((a_ids if n < m else b_ids).pop(0))
        groups.append((left, right))
    return groups


def test_groups_equal_the_plain_definition(ranked, tokenizer_dir):
    aligner = Aligner(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    b = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    texts = odd_texts()
    found = [gs for group in text_groups(pa.array(texts), 5000) for gs in aligner.align(group).to_pylist()]
    for text, groups in zip(texts, found):
        assert [(g["a"], g["b"]) for g in groups] == spelled_groups(
            text, ranked[1], b, [aligner.a_bytes, aligner.b_bytes]), repr(text)
    assert common_cuts([0, 1, 1], [2, 0], [1, 2], [2, 0, 3]) == [(1, 0), (2, 1)]


def test_links_are_counted_over_all_rows(spark, odd_docs, tokenizer_dir, tmp_path):
    a, b = (share_file(spark, f"{tokenizer_dir}/{n}") for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = summarised(odd_docs.withColumn("groups", aligned_groups("text", a, b)), "text", a, b)
    found = score_links(rows).collect()
    links = [[(g["a"][-1], g["b"][-1]) for g in r["groups"]] for r in found]
    counts = Counter(pair for some in links for pair in some)
    most = {}
    for (_, right), n in counts.items():
        most[right] = max(n, most.get(right, 0))
    for r, pairs in zip(found, links):
        assert r["score"]["count_sum"] == sum(map(counts.get, pairs))
        assert r["score"]["n_best"] == sum(counts[p] == most[p[1]] for p in pairs)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (
            sum(len(g["a"]) for g in r["groups"]), sum(len(g["b"]) for g in r["groups"]), len(pairs))
        spelled = ";".join("|".join(",".join(map(str, g[side])) for side in "ab") for g in r["groups"])
        assert r["groups_sha256"] == (hashlib.sha256(spelled.encode()).hexdigest() if spelled else "")
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenizer_alignment(spark, str(tmp_path)).isEmpty()
