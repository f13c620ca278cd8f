"""Generating joinable demo sources from hashes, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import with_sequence

# Epoch-millisecond range of the generated first-source values (upper bound excluded).
EPOCH_MS_RANGE = (1451480468252, 1651480474326)


def _pick(seed: int, salt: str, n: Column, *cols: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), n)


def generate_sources(spark: SparkSession, draws: int, key_range: tuple[int, int], genders: DataFrame,
                     countries: DataFrame, seed: int = 42, sources: int = 3) -> DataFrame:
    """Stacked demo sources: per source, ``draws`` random keys in ``[lo, hi)`` made distinct,
    one gender and one country per key; source 1 also gets an epoch-millisecond value.

    ``genders`` and ``countries`` are one-column tables of the values to draw from. They
    are numbered and joined on a hashed index, so no value list passes through the driver;
    adaptive execution broadcasts them once it has measured them small.
    Output: ``source_no, Age, Gender, Country, epochtimeSource``.
    """
    lo, hi = key_range
    g = with_sequence(genders.distinct(), [F.col(genders.columns[0])], "__gi").select(
        (F.col("__gi") - 1).alias("__gi"), F.col(genders.columns[0]).alias("Gender"))
    c = with_sequence(countries.distinct(), [F.col(countries.columns[0])], "__ci").select(
        (F.col("__ci") - 1).alias("__ci"), F.col(countries.columns[0]).alias("Country"))
    n_g = F.lit(g.count())
    n_c = F.lit(c.count())
    draws_df = spark.range(sources * draws).select(
        (F.col("id") / F.lit(draws)).cast("int").alias("__s"), F.pmod(F.col("id"), F.lit(draws)).alias("__draw"))
    keys = draws_df.select(
        (F.col("__s") + F.lit(1)).alias("source_no"),
        (F.lit(lo) + _pick(seed, "key", F.lit(hi - lo), F.col("__s"), F.col("__draw"))).alias("Age"),
    ).distinct()
    lo_ms, hi_ms = EPOCH_MS_RANGE
    keyed = keys.select(
        "source_no", "Age",
        _pick(seed, "gender", n_g, F.col("source_no"), F.col("Age")).alias("__gi"),
        _pick(seed, "country", n_c, F.col("source_no"), F.col("Age")).alias("__ci"),
        F.when(F.col("source_no") == 1,
               F.lit(lo_ms) + _pick(seed, "epoch", F.lit(hi_ms - lo_ms), F.col("Age"))).alias("epochtimeSource"),
    )
    return (
        keyed.join(g, "__gi").join(c, "__ci")
        .select("source_no", "Age", "Gender", "Country", "epochtimeSource")
    )
