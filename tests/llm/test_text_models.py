"""Language identification, quality, BPE and packing on small made-up texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from tidewater.llm.alignment import summarised
from tidewater.llm.bpe import Tokenizer, decode_ids, encode_text
from tidewater.llm.language import keep_known_language, language_of, learn_languages
from tidewater.llm.packing import WINDOW, Bm25Index, PieceTokenizer, TermStatistics, pack_documents
from tidewater.llm.quality import learn_quality, quality_of
from tidewater.llm.shared import BATCH_CONF, held_out, share_file
from tidewater.session import settings


def test_languages_learned_from_held_in_documents_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = learn_languages(docs.where(~held_out("doc_id")))
    rest = docs.where(held_out("doc_id")).select("lang", language_of("text", known).alias("found")).collect()
    assert np.mean([r["lang"] == r["found"]["lang"] for r in rest]) > 0.95


def test_language_of_odd_texts(spark, odd_docs):
    known = {"en": b"the quick brown fox jumps over the lazy dog ", "de": b"der schnelle braune fuchs springt "}
    found = {r["doc_id"]: r["f"] for r in odd_docs.select("doc_id", language_of("text", known).alias("f")).collect()}
    assert all(found[i]["lang"] == "und" and found[i]["margin"] == 0 for i in (0, 1, 2, 9, 11))
    assert found[5]["lang"] == "en" and found[5] == found[6]
    kept = keep_known_language(odd_docs, known)
    assert kept.columns == odd_docs.columns and kept.where("doc_id in (0, 1, 2, 9, 11)").isEmpty()
    assert learn_languages(odd_docs.limit(0)) == {}
    nothing = odd_docs.select(language_of("text", {}).alias("f")).select("f.lang").distinct().collect()
    assert [r["lang"] for r in nothing] == ["und"]


def test_copies_of_one_text_leave_a_language_its_dictionary(spark):
    own = spark.range(300).selectExpr("concat('gemeinsam ', sha2(string(id), 256)) as text", "'de' as lang")
    copies = spark.range(200_000).selectExpr("'immer derselbe Satz' as text", "'de' as lang")
    plain, crowded = learn_languages(own), learn_languages(own.union(copies))
    assert crowded["de"].count(b"gemeinsam") > 50
    assert abs(crowded["de"].count(b"gemeinsam") - plain["de"].count(b"gemeinsam")) <= 2


def test_languages_of_long_texts_only_are_learned(spark):
    long = spark.range(20).selectExpr("repeat(concat('gemeinsam und wort', id, ' schnelle braune '), 3000) as text", "'de' as lang")
    short = spark.range(20).selectExpr("concat('the quick brown fox ', id) as text", "'en' as lang")
    known = learn_languages(long.union(short))
    assert set(known) == {"de", "en"} and len(known["de"]) <= 65536
    assert {r["f"]["lang"] for r in long.select(language_of("text", known).alias("f")).collect()} == {"de"}


def test_copies_of_one_text_leave_quality_its_sample(spark):
    texts = spark.range(3000).selectExpr("concat('text ', sha2(string(id), 256)) as text", "int(id >= 30) as quality")
    copies = spark.range(300_000).selectExpr("'always the same' as text", "1 as quality")
    plain, crowded = (learn_quality(rows, sample_docs=1000) for rows in (texts, texts.union(copies)))
    assert (plain.labels == 0).sum() == (crowded.labels == 0).sum() == 30
    assert abs(len(plain.labels) - len(crowded.labels)) <= 2


def test_labels_of_their_own_table_teach_the_same_without_moving_all_texts(spark, monkeypatch):
    texts = spark.range(2000).selectExpr("id % 1900 as doc_id", "concat('text ', sha2(string(id), 512)) as text")
    labels = spark.range(5, 1950).selectExpr("id as doc_id", "int(id % 9 > 0) as quality")
    plans, collect = [], type(texts).collect
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        beside = learn_quality(texts.join(labels, "doc_id"), sample_docs=500)
        monkeypatch.setattr(type(texts), "collect", lambda df: plans.append(
            df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
        apart = learn_quality(texts, labels=labels, sample_docs=500)
    assert 450 < len(beside.labels) < 1000
    assert (beside.labels == apart.labels).all() and np.array_equal(beside.vectors, apart.vectors)
    # Text is joined only with the few chosen hashes, which are sent to every task.
    joins = [line for plan in plans for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 3 and sum("strategy=broadcast" in line for line in joins) == 1


def test_quality_tells_held_out_documents_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    model = learn_quality(docs.where(~held_out("doc_id")), sample_docs=1500)
    rest = docs.where(held_out("doc_id")).select("quality", quality_of("text", model, spark).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == r["quality"] for r in rest]) > 0.95


def test_quality_of_odd_texts(spark, odd_docs):
    labelled = odd_docs.selectExpr("text", "doc_id % 2 as quality")
    for model in (learn_quality(labelled), learn_quality(labelled.limit(0)), learn_quality(labelled.where("quality = 1"))):
        scores = [r["s"] for r in odd_docs.select(quality_of("text", model, spark).alias("s")).collect()]
        assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)


def test_bpe_matches_the_tokenizers_library(spark, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    own, library = Tokenizer(path), Library.from_file(path)
    texts = ["", " a  b   c\n\n d ", "ab" * 3000 + " q", "it's <|endoftext|><|endoftext|> x", "日本語 🎉 é́", "a\n b \nc", "　x\x1c y", "a <|endoftext|> b  <|endoftext|>\n"]
    for text, ids in zip(texts, own.encode(pa.array(texts)).to_pylist()):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    name = share_file(spark, path)
    back = odd_docs.select("text", encode_text("text", name).alias("ids")).select("text", decode_ids("ids", name).alias("t"))
    assert all((r["text"] or "") == r["t"] for r in back.collect())


def test_pieces_are_encoded_as_the_tokenizers_library_does(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    own, library = PieceTokenizer(path), Library.from_file(path)
    letters = [chr(c) for c in [*range(0x370), *range(0x1E00, 0x2030), 0x212A, 0x212B]]
    texts = [f"{c}a b{c}! X{c}Y, {c}" for c in letters]
    texts += ["", " ", "\n\n", "...", "it's o'Clock.'s a.'T", "<|endoftext|>, a<|endoftext|>.", "ab.\u0301 c"]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packing_holds_every_token_once(spark, odd_docs, tokenizer_dir):
    library = Library.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    name = share_file(spark, f"{tokenizer_dir}/word_bpe_49k.json")
    pieces = pack_documents(odd_docs.coalesce(1), name).toPandas()
    for row in odd_docs.select("doc_id", "text").collect():
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 2], np.uint32)
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("start")
        assert zlib.crc32(b"".join(own.ids)) == zlib.crc32(ids.tobytes()) and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert total == WINDOW or total & (total - 1) == 0
    assert pack_documents(odd_docs.limit(0), name).isEmpty()


def test_neighbours_are_ranked_by_all_terms_of_the_seed():
    rng = np.random.default_rng(4)
    docs = [rng.choice(400, 150, p=np.arange(1, 401) / 80_200).astype(np.uint32) for _ in range(60)]
    held = np.array([sum(t in d for d in docs) for t in range(400)])
    index = Bm25Index(docs, TermStatistics(60, 150.0, held))
    for seed in range(10):
        score = [sum(np.log(1 + (60 - held[t] + 0.5) / (held[t] + 0.5)) * n * 2.2 / (n + 1.2)
                     for t in set(docs[seed].tolist()) if (n := int((d == t).sum()))) for d in docs]
        assert index.neighbours(seed, np.ones(60, bool)).tolist() == np.argsort(-np.array(score), kind="stable").tolist()


def test_related_documents_meet_from_any_partition(spark, tokenizer_dir):
    name = share_file(spark, f"{tokenizer_dir}/word_bpe_49k.json")
    topics = ["river boat water", "piano violin opera", "bread butter cheese", "planet comet orbit"]
    rows = [(10 * half + i, f"{topic} " * 680) for half in range(2) for i, topic in enumerate(topics)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(2, "doc_id")
    pieces = pack_documents(docs, name).toPandas()
    together = pieces.groupby("sequence_id").doc_id.apply(set)
    assert all(any({i, 10 + i} <= found for found in together) for i in range(4))


@pytest.mark.parametrize("judge", [
    lambda df: summarised(df, "text", "a", "b"),
    lambda df: quality_of("text", None, df.sparkSession),
    lambda df: keep_known_language(df, {}),
])
def test_long_texts_reach_workers_in_short_batches(spark, judge):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), F.lit(1000)).alias("text"))  # 30 MB
    spark.conf.unset(BATCH_CONF)
    judge(texts)
    assert texts.mapInArrow(sizes, "n bigint").agg(F.max("n")).first()[0] < 10_000_000
    with settings(spark, {BATCH_CONF: "1m"}):  # the session's own limit stays
        judge(texts)
        assert spark.conf.get(BATCH_CONF) == "1m"
