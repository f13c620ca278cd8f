"""Inventory jobs: availability schedules, tag lookups and the newest machine image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import parse_instant, parse_utc
from tidewater.operators import inventory as ops
from tidewater.operators.ranking import latest_record
from tidewater.tables import read_table

SCHEDULE_AS_OF = "2026-03-16T20:45:00Z"
SCHEDULE_ZONE = "Australia/Sydney"


def _now(as_of: str):
    return F.lit(parse_utc(as_of).replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def availability_actions(spark: SparkSession, sf_dir: str, as_of: str = SCHEDULE_AS_OF,
                         tz: str = SCHEDULE_ZONE) -> DataFrame:
    """Which tagged instances and databases to start or stop at ``as_of`` local time."""
    return ops.availability_actions(read_table(spark, sf_dir, "inventory"), ops.policy_table(spark), _now(as_of), tz)


def action_summary(spark: SparkSession, sf_dir: str, as_of: str = SCHEDULE_AS_OF) -> DataFrame:
    """Start and stop decisions summarised per resource kind and action."""
    return ops.action_summary(availability_actions(spark, sf_dir, as_of))


def ignored_availability_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tags that name an availability schedule but are not obeyed, such as misspelt keys or
    values, and whether another tag schedules the resource after all."""
    return ops.ignored_schedule_tags(read_table(spark, sf_dir, "inventory"), ops.policy_table(spark), ["8x5", "8x0"])


def tagged_resources(spark: SparkSession, sf_dir: str, key: str = "Availability",
                     values: tuple[str, ...] = ("8x5", "8x0")) -> DataFrame:
    """Resources carrying a tag with ``key`` and one of ``values``."""
    return ops.filter_tags(read_table(spark, sf_dir, "inventory"), key, values)


def _images(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = read_table(spark, sf_dir, "inventory").where(F.col("kind") == "image")
    return inv.select("resource_id", "owner", "name", parse_instant(F.col("creation_date")).alias("creation_ts"))


def latest_image(spark: SparkSession, sf_dir: str, owner: str = "100000000000",
                 name_prefix: str = "base-linux-") -> DataFrame:
    """The newest image of ``owner`` whose name starts with ``name_prefix``."""
    img = _images(spark, sf_dir).where((F.col("owner") == owner) & F.col("name").startswith(name_prefix))
    return latest_record(img, "creation_ts", "resource_id", cols=["resource_id", "name", "creation_ts"])


def latest_image_per_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest image of each owner."""
    img = _images(spark, sf_dir).where(F.col("owner").isNotNull())
    return latest_record(img, "creation_ts", "resource_id", by=["owner"], cols=["resource_id", "name", "creation_ts"])


# --- SQL statement of each result (DuckDB) ------------------------------------------------------------------

_IMAGES_SQL = r"""
WITH img AS (
  SELECT resource_id, owner, name,
         CASE WHEN regexp_matches(creation_date,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN try_cast(creation_date AS TIMESTAMPTZ) END AS creation_ts
  FROM inventory WHERE kind = 'image'
)"""

LATEST_IMAGE_SQL = _IMAGES_SQL + """
SELECT resource_id, name, creation_ts FROM img
WHERE owner = '100000000000' AND starts_with(name, 'base-linux-') AND creation_ts IS NOT NULL
ORDER BY creation_ts DESC, resource_id LIMIT 1"""

LATEST_IMAGE_PER_OWNER_SQL = _IMAGES_SQL + """
SELECT owner, resource_id, name, creation_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY creation_ts DESC, resource_id) AS rn
  FROM img WHERE owner IS NOT NULL AND creation_ts IS NOT NULL)
WHERE rn = 1"""

TAGGED_RESOURCES_SQL = """
SELECT DISTINCT resource_id, kind, t.value AS tag_value
FROM (SELECT resource_id, kind, unnest(tags) AS t FROM inventory)
WHERE t.key = 'Availability' AND t.value IN ('8x5', '8x0')"""

# Local time at 2026-03-16T20:45Z in Sydney (daylight saving) is Tuesday 07:45.
AVAILABILITY_ACTIONS_SQL = """
WITH now AS (
  SELECT strftime(timezone('Australia/Sydney', TIMESTAMPTZ '2026-03-16 20:45:00+00'), '%H%M') AS hhmm,
         isodow(timezone('Australia/Sydney', TIMESTAMPTZ '2026-03-16 20:45:00+00')) AS dow
), policy(kind, tag_key, tag_value, start_hhmm, stop_hhmm, up_state) AS (VALUES
  ('instance', NULL, '{"availability": "8x5"}', '0740', '1900', 'running'),
  ('instance', NULL, '{"availability": "8x0"}', '0740', '2350', 'running'),
  ('db_cluster', 'Availability', '8x5', '0740', '1900', 'available'),
  ('db_cluster', 'Availability', '8x0', '0740', '2350', 'available'),
  ('db_instance', 'Availability', '8x5', '0700', '1900', 'available'),
  ('db_instance', 'Availability', '8x0', '0700', '2350', 'available')
), tags AS (SELECT resource_id, kind, state, unnest(tags) AS t FROM inventory),
m AS (
  SELECT tags.resource_id, tags.kind,
         CASE WHEN now.dow <= 5 AND state = 'stopped' AND start_hhmm <= now.hhmm AND now.hhmm < stop_hhmm
                THEN 'START'
              WHEN now.dow <= 5 AND state = up_state AND now.hhmm >= stop_hhmm AND now.hhmm > start_hhmm
                THEN 'STOP' END AS action
  FROM tags JOIN policy p ON p.kind = tags.kind AND p.tag_value = tags.t.value
                          AND (p.tag_key IS NULL OR p.tag_key = tags.t.key)
  CROSS JOIN now
)
SELECT DISTINCT resource_id, kind, action FROM m WHERE action IS NOT NULL"""

IGNORED_AVAILABILITY_TAGS_SQL = """
WITH t AS (SELECT resource_id, kind, unnest(tags) AS t FROM inventory WHERE kind IN ('instance', 'db_cluster', 'db_instance')),
o AS (
  SELECT resource_id, kind, t.key AS tag_key, t.value AS tag_value,
         CASE WHEN kind = 'instance' THEN t.value IN ('{"availability": "8x5"}', '{"availability": "8x0"}')
              ELSE coalesce(t.key = 'Availability', false) AND t.value IN ('8x5', '8x0') END AS obeyed
  FROM t WHERE t.value IS NOT NULL
)
SELECT DISTINCT resource_id, kind, tag_key, tag_value,
       resource_id IN (SELECT resource_id FROM o WHERE obeyed) AS scheduled
FROM o WHERE NOT obeyed AND regexp_matches(tag_value, '8x[05]', 'i')"""

ACTION_SUMMARY_SQL = "WITH a AS (" + AVAILABILITY_ACTIONS_SQL + """
)
SELECT kind, action, count(DISTINCT resource_id)::BIGINT AS resources,
       list_sort(list(DISTINCT resource_id)) AS resource_ids
FROM a GROUP BY kind, action"""
