"""Text and value helpers: missing-value tests, joined names, archive keys and object URIs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings that mark a text value as missing; matched case-sensitively, so "Nullable"
# counts while "NULL" and "NA" are ordinary values.
MISSING_TOKENS = ("None", "Null")


def is_missing(c: Column, dtype: T.DataType, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Missing test chosen by column type, never raising on a type mismatch.

    Text: NULL, empty, ``NaN`` in any case, or containing one of ``tokens``.
    Floating point: NULL or NaN. Everything else: NULL only.
    """
    if isinstance(dtype, T.StringType):
        cond = c.isNull() | (c == "") | (F.lower(c) == "nan")
        for tok in tokens:
            cond = cond | c.contains(tok)
        return F.coalesce(cond, F.lit(False))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def join_text(cols: Iterable[Column], sep: str = ",") -> Column:
    """Values joined with ``sep`` and no added space; NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def fold_case(c: Column) -> Column:
    return F.lower(c)


def replace_values(c: Column, mapping: Mapping) -> Column:
    """Swap listed values and keep all others (NULL included)."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def group_key(group_name: Column) -> Column:
    """Folder-safe group key: every slash becomes a hyphen."""
    return F.translate(group_name, "/", "-")


def archive_key(root: str, day: Column, group_name: Column) -> Column:
    """``root/<unpadded day>/<group with slashes as hyphens>``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), day, F.lit("/"), group_key(group_name))


def make_uri(bucket: Column | str, key: Column) -> Column:
    b = F.lit(bucket) if isinstance(bucket, str) else bucket
    return F.concat(F.lit("s3://"), b, F.lit("/"), key)


def split_uri(uri: Column) -> tuple[Column, Column]:
    """Bucket and key of an object URI; the key keeps spaces and non-ASCII text as is."""
    bucket = F.regexp_extract(uri, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", 1)
    key = F.regexp_extract(uri, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/+(.*)$", 1)
    return bucket, key


def decoded_path(c: Column) -> Column:
    """A file path as the file system names it: ``%XX`` escapes (such as ``%20`` from a
    scan's ``_metadata.file_path``) decoded, a literal ``+`` kept."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def code_points(c: Column) -> Column:
    """The Unicode code points of a text value as an array of one-character strings."""
    return F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
