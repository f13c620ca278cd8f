"""A stored table in key buckets, of which an update rewrites only those that it changes.

Each update writes its buckets to a new folder and then commits a small version file that names the
folder of every bucket. Readers follow the latest complete version file, so they see an update whole or
not at all, and an update that stops half-way leaves nothing to repair. Folders are never overwritten
or removed: earlier versions stay readable until the owner of the storage clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import list_names, read_text_file, write_text_file


class BucketedTable:
    """Rows of ``schema`` under ``root``, spread by a hash of ``keys``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str, buckets: int = 64):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _versions(self) -> list[str]:
        return sorted((n for n in list_names(self.spark, f"{self.root}/_versions") if n.endswith(".json")), reverse=True)

    def _version(self) -> dict:
        for name in self._versions():
            try:
                return json.loads(read_text_file(self.spark, f"{self.root}/_versions/{name}") or "")
            except ValueError:  # cut short by a stop while it was written: the one before it holds
                continue
        return {"folders": {}, "note": None}

    def note(self) -> object:
        """What the latest update left for its successor, such as how far it came; None at first."""
        return self._version()["note"]

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket with rows."""
        return {int(b): f"{self.root}/{folder}/bucket={b}" for b, folder in self._version()["folders"].items()}

    def read(self, buckets: Iterable[int] | None = None, spark: SparkSession | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders, spark = self.folders(), spark or self.spark
        paths = [folders[b] for b in (folders if buckets is None else buckets) if b in folders]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], note: object = None) -> list[int]:
        """Replace the buckets that hold keys of ``changes`` by ``merge(their stored rows, changes)``.

        ``note`` is committed with the rows. Returns the buckets that were rewritten.
        """
        touched = sorted(r[0] for r in changes.select(self.bucket()).distinct().collect())
        version = self._version()
        if touched:
            rows = merge(self.read(touched, changes.sparkSession), changes)
            folder = f"data-{uuid.uuid4().hex}"
            columns = self.read([]).columns
            rows.select(*columns, self.bucket().alias("bucket")).hint("rebalance", "bucket").write.partitionBy(
                "bucket").parquet(f"{self.root}/{folder}")
            written = {n.partition("=")[2] for n in list_names(self.spark, f"{self.root}/{folder}") if "=" in n}
            kept = {b: f for b, f in version["folders"].items() if int(b) not in touched}
            version["folders"] = kept | {b: folder for b in written}
        elif note == version["note"]:
            return touched
        names = self._versions()
        number = int(names[0].partition(".")[0]) + 1 if names else 0
        write_text_file(self.spark, f"{self.root}/_versions/{number:010d}.json",
                        json.dumps({"folders": version["folders"], "note": note}))
        return touched
