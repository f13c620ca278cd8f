"""Landed datasets as catalog tables, with columns matched by the first line of each file."""

import csv
import datetime as dt
from collections import defaultdict

from tidewater.plans.landing_zone import refine_landing_zone

LINES = "path string, modified_at timestamp, line_no bigint, line string"


def land(spark, folder, files, day=1):
    """Write made-up files as landed lines."""
    at = dt.datetime(2026, 3, day)
    spark.createDataFrame([(p, at, i + 1, line) for p, text in files.items() for i, line in enumerate(text.split("\n"))],
                          LINES).write.mode("append").parquet(f"{folder}/landed_lines.parquet")


def test_columns_follow_each_files_first_line(spark, tmp_path):
    land(spark, tmp_path, {
        "landing/a-b/1.csv": 'id,Name\n1,"x, ""y"""\n\n2,\n3,c,d', "landing/a-b/deep/er/2.csv": "NAME,Id,extra\n z,4,5\n,,",
        "landing/a-b/3.txt": "id\n9", "landing/a-b/4.CSV": "id\n9", "landing/other.csv": "id\n9", "landing/empty/1.csv": "only,"})
    run = lambda: sorted(map(tuple, refine_landing_zone(spark, str(tmp_path), f"{tmp_path}/work", "zone_test").collect()))
    assert run() == [("a-b", "extra", 2, 4, 1, 1), ("a-b", "id", 2, 4, 3, 1), ("a-b", "name", 2, 4, 2, 1),
                     ("empty", "_c2", 1, 0, 0, 0), ("empty", "only", 1, 0, 0, 0)]
    table = next(t.name for t in spark.catalog.listTables("zone_test") if t.name.startswith("a_b"))
    assert {(r["id"], r["name"], r["extra"]) for r in spark.table(f"zone_test.{table}").collect()} == {
        ("1", 'x, "y"', None), ("2", None, None), ("4", " z", "5"), (None, None, None)}

    # A file is rewritten with a new column: the registered table gains it and keeps its others.
    land(spark, tmp_path, {"landing/a-b/deep/er/2.csv": "id,new\n7,8"}, day=2)
    assert run() == [("a-b", "id", 2, 3, 3, 1), ("a-b", "name", 2, 3, 1, 1), ("a-b", "new", 2, 3, 1, 1),
                     ("empty", "_c2", 1, 0, 0, 0), ("empty", "only", 1, 0, 0, 0)]
    assert {(r["id"], r["new"], r["extra"]) for r in spark.table(f"zone_test.{table}").collect()} == {
        ("1", None, None), ("2", None, None), ("7", "8", None)}


def test_report_equals_a_plain_csv_parser(spark, data_dir):
    files = defaultdict(list)
    lines = spark.read.parquet(f"{data_dir}/odd/landed_lines.parquet").where("path like '%.csv'").collect()
    latest = {}
    for r in lines:
        latest[r["path"]] = max(r["modified_at"], latest.get(r["path"], r["modified_at"]))
    for r in sorted((r for r in lines if r["modified_at"] == latest[r["path"]]), key=lambda r: r["line_no"]):
        files[r["path"]].append(r["line"])
    parse = lambda line: next(csv.reader([line]))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    by_dataset = defaultdict(list)
    for path, text in files.items():
        by_dataset[path.split("/")[1]].append(text)
    for dataset, texts in by_dataset.items():
        names = {n.lower() for t in texts for n in parse(t[0])}
        rows = [dict(zip([n.lower() for n in parse(t[0])], parse(line))) if len(parse(line)) == len(parse(t[0])) else None
                for t in texts for line in t[1:] if line]
        kept = [r for r in rows if r is not None]
        for n in names:
            expected[dataset, n] = (len(texts), len(kept), sum(bool(r.get(n)) for r in kept), len(rows) - len(kept))
    found = {(r[0], r[1]): tuple(r[2:]) for r in refine_landing_zone(spark, f"{data_dir}/odd").collect()}
    assert found == dict(expected)
