"""Missing-value profiling and filtering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import MISSING_TOKENS, is_missing


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = (),
                    tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Count each column's missing values in one aggregation (one row, or one per ``by`` key).

    The test per column is chosen from its type, so no comparison ever raises under ANSI
    mode. Counting is a partial aggregation, so a hot ``by`` key does not overload a task.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in by]
    types = {f.name: f.dataType for f in df.schema.fields}
    tokens = tuple(tokens)
    aggs = [F.count_if(is_missing(F.col(c), types[c], tokens)).cast("bigint").alias(c) for c in cols]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def filter_missing(df: DataFrame, cols: Sequence[str], how: str = "all") -> DataFrame:
    """Rows where all (``how="all"``) or any (``how="any"``) of ``cols`` are NULL."""
    conds = [F.col(c).isNull() for c in cols]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    return df.where(cond)


def filter_null_or_token(df: DataFrame, null_col: str, token_col: str, token: str) -> DataFrame:
    """Rows where ``null_col`` is NULL or ``token_col`` contains ``token`` (case-sensitive)."""
    cond = F.col(null_col).isNull() | F.coalesce(F.col(token_col).contains(token), F.lit(False))
    return df.where(cond)
