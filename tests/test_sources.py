"""Sources and sinks: exact round trips, partition handling and idempotent stores."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from lakecheck.operators.merge import KeyedTable, versions_per_key
from lakecheck.sources import files

# Made-up values for the test: padding, quotes, separators, newlines, empty versus null,
# leading zeros, non-ASCII letters and the null-token spellings.
ODD = [("a", " x ", "0123"), ("b", "", None), ("c", 'say "hi",\nbye', "\t"), ("d", "NA", "é"),
       ("e", "\\", "None"), (None, "a,b", "")]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ODD, "k string, v string, z string")
    path = str(tmp_path / "csv")
    files.csv_sink(df, path, files=2)
    back = files.csv_scan(spark, path, ["k", "v", "z"])
    def key(r):
        return tuple("" if x is None else x for x in r)

    assert sorted(back.collect(), key=key) == sorted(df.collect(), key=key)
    assert any(name.endswith(".csv") for name in os.listdir(path))


def test_csv_landing_files_read_null_tokens_as_null(spark, tmp_path):
    df = spark.createDataFrame(ODD, "k string, v string, z string")
    path = str(tmp_path / "landing")
    files.csv_sink(df, path, files=1, null_marker=None)
    got = {r["k"]: (r["v"], r["z"]) for r in files.csv_scan(spark, path, ["k", "v", "z"], null_tokens=True,
                                                             null_marker=None).collect()}
    assert got["a"] == (" x ", "0123") and got["d"] == (None, "é") and got["e"] == ("\\", None)
    assert got["b"] == (None, None) and got["c"] == ('say "hi",\nbye', "\t")


def test_text_corpus_scan_keeps_bytes_and_filters_by_pattern(spark, tmp_path):
    root = tmp_path / "kb"
    (root / "sub dir").mkdir(parents=True)
    (root / "a.md").write_bytes("line\r\n\r\nnext".encode())
    (root / "sub dir" / "é+1.md").write_bytes("ü".encode())
    (root / "empty.md").write_bytes(b"")
    (root / "notes.txt").write_bytes(b"skip")
    got = {r["source"]: r["text"] for r in files.text_corpus_scan(spark, str(root), "*.md").collect()}
    assert got == {"a.md": "line\r\n\r\nnext", "sub dir/é+1.md": "ü", "empty.md": ""}


def test_partitioned_write_replaces_only_written_partitions_and_scan_skips_missing(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "id string, entity string"
    files.write_partitioned(spark.createDataFrame([("1", "fr"), ("2", "uk")], schema), path)
    files.write_partitioned(spark.createDataFrame([("3", "uk")], schema), path)
    got = sorted(tuple(r) for r in files.read_partitioned(spark, path, schema).collect())
    assert got == [("1", "fr"), ("3", "uk")]
    some = files.scan_available(spark, path, schema, ["uk", "ch"])
    assert [tuple(r) for r in some.collect()] == [("3", "uk")]
    none = files.scan_available(spark, path, schema, ["ch"])
    assert none.count() == 0 and none.columns == ["id", "entity"]


def test_current_state_merge_is_order_free_and_replay_safe(spark, tmp_path):
    cols = "policy_id string, status string, _ingested_at string"
    b1 = spark.createDataFrame([("p1", "ACTIVE", "2026-01-01T00:00:00"), ("p2", "ACTIVE", "bad"),
                                (None, "ACTIVE", "2026-01-01T00:00:00"), ("NULL", "X", "2026-01-01T00:00:00")], cols)
    b2 = spark.createDataFrame([("p1", "EXPIRED", "2026-02-01T00:00:00"), ("p2", "SUSPENDED", "2025-01-01T00:00:00"),
                                ("p1", "CANCELLED", "2026-02-01T00:00:00")], cols)
    results = []
    for order in ([b1, b2, b2], [b2, b1]):
        table = KeyedTable(spark, str(tmp_path / f"s{len(results)}"), "policy_id")
        for b in order:
            state = table.merge(b)
        results.append(sorted(tuple(r) for r in state.collect()))
    assert results[0] == results[1] == [("p1", "EXPIRED", "2026-02-01T00:00:00"),
                                        ("p2", "SUSPENDED", "2025-01-01T00:00:00")]


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    root = tmp_path / "state"
    table = KeyedTable(spark, str(root), "id", buckets=8)
    rows = spark.range(100).selectExpr("cast(id as string) as id", "'A' as status", "'2026-01-01T00:00:00' as _ingested_at")
    table.merge(rows)
    files = {f"{path.parent.name}/{path.name}" for path in root.glob("_bucket=*/*.parquet")}
    late = rows.where("id = '7'").withColumn("_ingested_at", F.lit("2025-01-01T00:00:00")).withColumn("status", F.lit("Z"))
    assert table.merge(late).where("status = 'A'").count() == 100
    assert len(files - {f"{path.parent.name}/{path.name}" for path in root.glob("_bucket=*/*.parquet")}) == 1


def test_versions_do_not_depend_on_the_order_of_loads(spark, tmp_path):
    cols = "id string, status string, _ingested_at string"
    loads = [("p", "A", "2026-01-01T00:00:00"), ("p", "B", "2026-01-02T00:00:00"), ("p", "A", "2026-01-03T00:00:00"),
             ("p", "A", "2026-01-04T00:00:00"), ("p", "0", "unknown"), ("q", None, "2026-01-01T00:00:00"), (None, "A", "2026-01-01T00:00:00")]
    day = [None, *(dt.datetime(2026, 1, n) for n in (1, 2, 3))]
    for number, order in enumerate(([0, 1, 2, 3, 4, 5, 6], [3, 2, 0, 4, 6, 5, 1, 1])):
        table = KeyedTable(spark, str(tmp_path / str(number)), "id", versions_per_key, buckets=2)
        for place in order:
            found = table.merge(spark.createDataFrame([loads[place]], cols))
        versions = found.where("opens").select("id", "status", "valid_from", "valid_to", "is_current").orderBy("id", F.asc_nulls_first("valid_from"))
        assert [tuple(row) for row in versions.collect()] == [
            ("p", "0", day[0], day[1], False), ("p", "A", day[1], day[2], False), ("p", "B", day[2], day[3], False),
            ("p", "A", day[3], None, True), ("q", None, day[1], None, True)]
