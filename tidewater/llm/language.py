"""Language identification by compression.

Each language is one zstandard raw-content dictionary made of its own sample texts. A text is
compressed with every dictionary; the language whose dictionary gives the fewest bytes wins, and
a narrow margin over the runner-up marks the answer as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import held_out, use_short_batches
from tidewater.tables import read_table

UNDETERMINED = "und"
#: Texts are compressed in pieces, so that long texts lean on the dictionary and not on themselves.
PIECE_BYTES = 16384
LEVEL = 6
#: Below this share of saved bytes a text of at least so many bytes fits two languages alike.
NARROW_MARGIN, NARROW_BYTES = 0.005, 200
SPACES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str | None) -> bytes:
    """The text in lower case and UTF-8, with each run of ASCII characters that aren't letters
    turned into one space. Empty if the text is NULL or holds no letter of any alphabet."""
    words = b" ".join((text or "").lower().encode().translate(SPACES).split())
    if words.isascii() or any(c.isalpha() for c in words.decode()):
        return words
    return b""


def learn_languages(docs: DataFrame, text: str = "text", label: str = "lang", sample_docs: int = 96,
                    dictionary_bytes: int = 65536) -> dict[str, bytes]:
    """One dictionary per label, from about ``sample_docs`` distinct texts of that label.

    The sample is chosen by the texts' hashes, so it repeats on any cluster; how often a text is
    repeated does not change its chance or that of the others. Whole texts are taken
    while they fit into ``dictionary_bytes``; a label whose texts are all too long gets the start of one.
    Rows with a NULL text or label teach nothing. The
    most frequent label comes first.
    """
    rows = docs.select(F.col(text).alias("t"), F.col(label).alias("l")).where("t is not null and l is not null")
    hashed = rows.select("l", F.xxhash64("t").alias("h")).groupBy("l", "h").count()
    sizes = hashed.groupBy("l").agg(F.sum("count").alias("texts"), F.count("h").alias("distinct")).collect()
    counts = {r["l"]: r["texts"] for r in sizes}
    if not counts:
        return {}
    place = F.pmod(F.xxhash64("t"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["l"], min(1.0, sample_docs / r["distinct"]))])
    sample = rows.where(place < share[F.col("l")]).distinct().select(
        "l", F.substring("t", 1, dictionary_bytes).alias("t"), (F.length("t") > dictionary_bytes).alias("cut"),
        F.xxhash64("t").alias("h"))
    learned: dict[str, bytes] = {}
    starts: dict[str, bytes] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["l"], r["h"])):
        words = letters(row["t"])
        if words and (row["cut"] or len(words) >= dictionary_bytes):
            starts.setdefault(row["l"], words[:dictionary_bytes])
        elif words and len(learned.get(row["l"], b"")) + len(words) < dictionary_bytes:
            learned[row["l"]] = learned.get(row["l"], b"") + words + b" "
    learned = starts | learned
    return {l: learned[l] for l in sorted(learned, key=lambda l: (-counts[l], l))}


def language_of(text: str | Column, dictionaries: Mapping[str, bytes]) -> Column:
    """Struct (lang, margin, rejected) for each text.

    ``margin`` is the share of bytes saved against the second best language (0 to 1; 1 if only one
    language is known). ``rejected`` marks texts without a language, and texts with enough letters
    to tell whose margin is narrow all the same. NULL, empty and letterless texts, and any text when no language is known,
    give ``und`` and 0. Equal sizes go to the language listed first, with margin 0.
    """
    known = list(dictionaries.items())

    @F.pandas_udf("lang string, margin double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for _, content in known:
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=PIECE_BYTES, dict_size=len(content), write_content_size=False)
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=how)
            coders.append(zstandard.ZstdCompressor(dict_data=d, compression_params=how))

        def best(value: str | None) -> tuple[str, float, bool]:
            words = letters(value)
            if not words or not known:
                return UNDETERMINED, 0.0, True
            pieces = [words[i:i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), i) for i, c in enumerate(coders))
            margin = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return known[sizes[0][1]][0], margin, len(words) >= NARROW_BYTES and margin < NARROW_MARGIN

        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["lang", "margin", "rejected"])

    return classify(F.col(text) if isinstance(text, str) else text)


def keep_known_language(docs: DataFrame, dictionaries: Mapping[str, bytes], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language and was not rejected, columns unchanged."""
    use_short_batches(docs.sparkSession)
    return docs.where(~language_of(text, dictionaries)["rejected"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    known = learn_languages(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.margin").alias("score"), "found.rejected")
