"""Keyed upsert of ledger changes into the ledger, keyed by ``(id_no, start_date)``.

Exact repeated changes count once; the latest ``changed_at`` wins per key; keys whose
distinct changes tie at the latest time are rejected whole, as are changes with a NULL
key part. A NULL in a change keeps the ledger's value, so the upsert never deletes and
re-applying the same changes gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import latest_changes, upsert
from tidewater.session import list_names, use_utc, work_dir
from tidewater.sources.buckets import BucketedTable
from tidewater.tables import read_table

LEDGER_KEYS = ["id_no", "start_date"]
LEDGER_COLUMNS = ["id_no", "start_date", "amount", "days"]
LEDGER_TYPES = ["id_no bigint", "start_date string", "amount bigint", "days bigint"]
CHANGE_COLUMNS = [*LEDGER_COLUMNS, "changed_at"]


def split_changes(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    changes = read_table(spark, sf_dir, "ledger_changes").select(*CHANGE_COLUMNS)
    return latest_changes(changes, LEDGER_KEYS, "changed_at")


def upsert_ledger(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Merge the accepted changes into the ledger and store the result as a new version.

    The merged table is written to a new folder, never over its input, and read back.
    """
    accepted, _ = split_changes(spark, sf_dir)
    merged = upsert(read_table(spark, sf_dir, "ledger").select(*LEDGER_COLUMNS),
                    accepted.select(*LEDGER_COLUMNS), LEDGER_KEYS)
    out = output or work_dir(spark, "ledger-version")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def upsert_rejected_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger changes the upsert does not apply, with the reason."""
    _, rejected = split_changes(spark, sf_dir)
    return rejected.select(*CHANGE_COLUMNS, "reason")


def ledger_daily_upserts(spark: SparkSession, sf_dir: str, root: str | None = None, buckets: int = 8) -> DataFrame:
    """Bring the stored ledger up to date from each day's changes, one upsert a day in date order.

    The ledger lies in key buckets, and a day rewrites only the buckets that hold its accepted keys.
    Rejected changes go to ``<root>/run-*/rejected`` with their reason. Pass a stable ``root`` to resume:
    days up to the last one applied are not applied again.
    """
    use_utc(spark)
    root = root or work_dir(spark, "ledger-days")
    stored = BucketedTable(spark, f"{root}/table", LEDGER_KEYS, ", ".join([*LEDGER_TYPES, "last_change date"]), buckets)
    if stored.note() is None:
        stored.update(read_table(spark, sf_dir, "ledger").select(*LEDGER_COLUMNS, F.lit(None).cast("date").alias("last_change")),
                      lambda _, ledger: ledger, note="")
    changes = read_table(spark, sf_dir, "ledger_changes").select(*CHANGE_COLUMNS, F.to_date("changed_at").alias("day"))
    # Changes are judged within their day, for all new days at once.
    run = f"{root}/run-{uuid.uuid4().hex}"
    for split, name in zip(latest_changes(changes.where(F.col("day") > F.lit(stored.note() or "0001-01-01")),
                                          ["day", *LEDGER_KEYS], "changed_at"), ("accepted", "rejected")):
        split.write.partitionBy("day").parquet(f"{run}/{name}")
    for folder in list_names(spark, f"{run}/accepted"):
        if folder.startswith("day="):
            date = folder.partition("=")[2]
            batch = spark.read.schema(", ".join(LEDGER_TYPES)).parquet(f"{run}/accepted/{folder}")
            stored.update(batch.withColumn("last_change", F.lit(date).cast("date")),
                          lambda ledger, batch: upsert(ledger, batch, LEDGER_KEYS), note=date)
    return stored.read()


# --- SQL statement of each result (DuckDB) ------------------------------------------------------------------

_CHANGE_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT id_no, start_date, amount, days, changed_at FROM ledger_changes),
k AS (SELECT * FROM d WHERE id_no IS NOT NULL AND start_date IS NOT NULL),
m AS (SELECT id_no, start_date, max(changed_at) AS mx FROM k GROUP BY ALL),
l AS (SELECT k.* FROM k JOIN m ON k.id_no = m.id_no AND k.start_date = m.start_date AND k.changed_at = m.mx),
c AS (SELECT id_no, start_date, count(*) AS n, any_value(amount) AS amount, any_value(days) AS days
      FROM l GROUP BY ALL)"""

UPSERT_LEDGER_SQL = _CHANGE_SPLIT_SQL + """
, acc AS (SELECT * FROM c WHERE n = 1)
SELECT coalesce(t.id_no, a.id_no) AS id_no, coalesce(t.start_date, a.start_date) AS start_date,
       CASE WHEN a.id_no IS NULL THEN t.amount WHEN t.id_no IS NULL THEN a.amount
            ELSE coalesce(a.amount, t.amount) END AS amount,
       CASE WHEN a.id_no IS NULL THEN t.days WHEN t.id_no IS NULL THEN a.days
            ELSE coalesce(a.days, t.days) END AS days
FROM ledger t FULL JOIN acc a ON t.id_no = a.id_no AND t.start_date = a.start_date"""

UPSERT_REJECTED_CHANGES_SQL = _CHANGE_SPLIT_SQL + """
SELECT d.*, 'null_key' AS reason FROM d WHERE d.id_no IS NULL OR d.start_date IS NULL
UNION ALL
SELECT k.*, 'tied_duplicate' AS reason FROM k
WHERE (k.id_no, k.start_date) IN (SELECT (id_no, start_date) FROM c WHERE n > 1)"""

LEDGER_DAILY_UPSERTS_SQL = """
WITH d AS (SELECT DISTINCT id_no, start_date, amount, days, changed_at, CAST(changed_at AS DATE) AS day FROM ledger_changes
           WHERE id_no IS NOT NULL AND start_date IS NOT NULL),
l AS (SELECT *, rank() OVER (PARTITION BY day, id_no, start_date ORDER BY changed_at DESC) AS r FROM d),
a AS (SELECT id_no, start_date, day, any_value(amount) AS amount, any_value(days) AS days
      FROM l WHERE r = 1 GROUP BY ALL HAVING count(*) = 1),
f AS (SELECT id_no, start_date, arg_max(amount, day) FILTER (amount IS NOT NULL) AS amount,
             arg_max(days, day) FILTER (days IS NOT NULL) AS days, max(day) AS last_change FROM a GROUP BY ALL)
SELECT coalesce(t.id_no, f.id_no) AS id_no, coalesce(t.start_date, f.start_date) AS start_date,
       coalesce(f.amount, t.amount) AS amount, coalesce(f.days, t.days) AS days, last_change
FROM ledger t FULL JOIN f ON t.id_no = f.id_no AND t.start_date = f.start_date"""
