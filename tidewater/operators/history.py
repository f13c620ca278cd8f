"""Validity intervals from the instants at which something changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_valid_to(rows: DataFrame, key: str, start: str, end: str = "valid_to", unit: str = "hour") -> DataFrame:
    """Add when each row is followed by the next one of its key, NULL for the last one.

    ``(key, start)`` must be unique. Rows are ordered within one ``unit`` of time, and each unit then
    takes the first instant of the key's next one, so a key with very many rows is split over tasks.
    """
    sliced = rows.drop(end).withColumn("__unit", F.date_trunc(unit, start))
    units = sliced.groupBy(key, "__unit").agg(F.min(start).alias("__first"))
    after = F.lead("__first").over(Window.partitionBy(key).orderBy("__unit"))
    within = F.lead(start).over(Window.partitionBy(key, "__unit").orderBy(start))
    return (sliced.withColumn("__next", within).join(units.select(key, "__unit", after.alias("__after")), [key, "__unit"])
            .withColumn(end, F.coalesce("__next", "__after")).drop("__unit", "__next", "__after"))
