"""The full history of each learner, kept up to date from the change stream.

Every change opens a version that lasts until the learner's next one. Records may arrive late, twice or
in any order: each batch merges its records into the stored timelines of the learners it names, so a late
record splits the interval it falls into, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.history import with_valid_to
from tidewater.sources.buckets import BucketedTable
from tidewater.streaming import changes as ch

ORDER = ["ingested_at", "partition_id", "offset_id", "topic"]
STORED = ("learner_id bigint, valid_from timestamp, valid_to timestamp, ingested_at timestamp, partition_id int, "
          "offset_id bigint, topic string, deleted boolean, data string")


def merge_timelines(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each learner and instant, the last record winning, with the instant that follows it."""
    rest = [*ORDER, "deleted", "data"]
    both = stored.select("learner_id", "valid_from", *rest).unionByName(changes.select("learner_id", "valid_from", *rest))
    last = both.groupBy("learner_id", "valid_from").agg(F.max(F.struct(*rest)).alias("r")).select(
        "learner_id", "valid_from", "r.*")
    return with_valid_to(last, "learner_id", "valid_from")


class LearnerHistory:
    """A bucketed table of timelines. Payloads stay as they were sent and are read in the latest schema,
    which follows from all schema events so far, in whatever order they came."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.table = BucketedTable(spark, root, ["learner_id"], STORED, buckets)

    def write_batch(self, batch: DataFrame, batch_id: int = 0) -> None:
        """Merge a batch of change records; unreadable ones and those without a learner are passed over."""
        records = ch.with_envelope(batch).where(F.col("reason").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = {tuple(e) for e in self.table.note() or []}
            found = {(str(e["ts"]), str(e["ingested_at"]), e["partition_id"], e["offset_id"], e["table_def"], e["old_def"])
                     for e in ch.control_events(records).collect()}
            changes = records.select(
                F.try_variant_get("__v", F.lit("$.data.learner_id"), "bigint").alias("learner_id"),
                F.coalesce(ch.change_time(), F.col("ingested_at")).alias("valid_from"), *ORDER,
                F.coalesce(ch.operation() == "delete", F.lit(False)).alias("deleted"),
                F.to_json(F.try_variant_get("__v", F.lit("$.data"), "variant")).alias("data"),
            ).where("learner_id is not null")
            self.table.update(changes, merge_timelines, note=sorted(map(list, known | found), key=str))
        finally:
            records.unpersist()

    def definition(self) -> ch.TableDef:
        """The latest table definition; without schema events, the columns that payloads hold."""
        tdef = ch.TableDef()
        ch.apply_definitions(tdef, ((table, old) for *_, table, old in self.table.note() or []))
        if not tdef.columns:
            shape = self.table.read().agg(F.schema_of_variant_agg(F.try_parse_json("data"))).first()[0]
            tdef.add_inferred(ch.parse_object_schema(shape))
        return tdef

    def read(self) -> DataFrame:
        """All versions: learner_id, the other columns of the latest schema, valid_from (inclusive) and
        valid_to (exclusive, NULL while it lasts)."""
        tdef = self.definition()
        tdef.columns = [(name, kind) for name, kind in tdef.columns if name != "learner_id"]
        rows = self.table.read().where("not deleted").withColumn(
            "__v", F.try_parse_json(F.concat(F.lit('{"data":'), F.coalesce("data", F.lit("null")), F.lit("}"))))
        return rows.select("learner_id", *ch.payload_columns(tdef), "valid_from", "valid_to")

    def as_of(self, instant: str) -> DataFrame:
        """The table as it was at ``instant``, one row for each learner there was."""
        at = F.lit(instant).cast("timestamp")
        return self.read().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
