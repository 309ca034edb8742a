"""Written tables: readings store, range rebuild, export files, registry snapshots."""

from __future__ import annotations

import hashlib
import os

from fleetlens.plans import intake, registry, reports
from fleetlens.sources.export import read_export, write_export
from tests.compare import assert_same_rows, duck


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                with open(path, "rb") as fh:
                    out[os.path.relpath(path, root)] = hashlib.sha1(fh.read()).hexdigest()
    return out


def _row_order(folder, fmt):
    """row_index values of a folder's files read one by one in name order."""
    import pandas as pd
    order = []
    for name in sorted(os.listdir(folder)):
        if name.startswith((".", "_")):
            continue
        path = os.path.join(folder, name)
        frame = pd.read_csv(path) if fmt == "csv" else pd.read_parquet(path)
        order += frame["row_index"].tolist()
    return order


def test_ingest_rerun_replaces(spark, small_dir, tmp_path):
    table = os.path.join(str(tmp_path), "readings")
    first = intake.ingest_messages(spark, small_dir, table, os.path.join(str(tmp_path), "q")).count()
    second = intake.ingest_messages(spark, small_dir, table, os.path.join(str(tmp_path), "q")).count()
    assert first == second
    assert_same_rows(intake.ingest_messages(spark, small_dir, table, os.path.join(str(tmp_path), "q")),
                     duck(small_dir), intake.INGEST_MESSAGES_SQL)


def test_rebuild_touches_only_its_dates(spark, small_dir, tmp_path):
    table = os.path.join(str(tmp_path), "readings")
    intake.ingest_messages(spark, small_dir, table, os.path.join(str(tmp_path), "q"))
    before = _files(table)
    out = intake.rebuild_readings_range(spark, small_dir, "2025-04-10", "2025-04-12", table)
    after = _files(table)
    inside = {k for k in after if any(f"event_date=2025-04-{d}" in k for d in ("10", "11", "12"))}
    outside_before = {k: v for k, v in before.items()
                      if not any(f"event_date=2025-04-{d}" in k for d in ("10", "11", "12"))}
    outside_after = {k: v for k, v in after.items() if k not in inside}
    log = {k for k in after if k.startswith("_writes")}  # grows by one entry a write
    assert {k: v for k, v in outside_before.items() if k not in log} == {k: v for k, v in outside_after.items() if k not in log}
    assert all(after[k] == v for k, v in before.items())
    assert {str(r.event_date) for r in out.select("event_date").distinct().collect()} <= \
        {"2025-04-10", "2025-04-11", "2025-04-12"}
    con = duck(small_dir)
    want = con.execute(f"SELECT count(*) FROM ({intake.INGEST_MESSAGES_SQL}) "
                       "WHERE CAST(ts AS DATE) BETWEEN DATE '2025-04-10' AND DATE '2025-04-12'").fetchone()[0]
    assert out.count() == want


def test_merge_holds_both_sources(spark, small_dir, tmp_path):
    merged = intake.merge_message_sources(spark, small_dir, os.path.join(str(tmp_path), "r"))
    counts = {r.source: r["count"] for r in merged.groupBy("source").count().collect()}
    con = duck(small_dir)
    assert counts["messages"] == con.execute(f"SELECT count(*) FROM ({intake.INGEST_MESSAGES_SQL})").fetchone()[0]
    lines = intake.ingest_message_lines(spark, small_dir, os.path.join(str(tmp_path), "r"))
    assert counts["lines"] == lines.count()


def test_export_round_trip_keeps_names_and_order(spark, tmp_path):
    from tests.builders import T0, message, write_tables
    # Made-up sensors whose names need escaping in folder names.
    names = [("A", "kasoku 1 / ü", "A1"), ("B", "onsitu_2 ", "B2"), ("C", "other:3%", "C3")]
    msgs = []
    for i in range(30):
        msgs.append(message(i, T0 + 1000 * (30 - i), "A1", 3000, X=i, Y=1, Z=None if i == 5 else 2))
        msgs.append(message(100 + i, T0 + 1000 * i, "B2", 3000, temperature=i, humidity=50))
        msgs.append(message(200 + i, T0 + 1000 * i, "C3", 3000, X=i, temperature=1))
    root = write_tables(spark, str(tmp_path / "data"), sensor_registry=names, sensor_messages=msgs)
    expected = reports.export_table(spark, root)
    for fmt in ("csv", "parquet"):
        root = str(tmp_path / f"export_{fmt}")
        write_export(expected, root, fmt, partitions=4)
        path = write_export(expected, root, fmt, partitions=4)
        back = read_export(spark, root, fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))
        folders = [d for d in os.listdir(path) if d.startswith("sensor_name=")]
        assert len(folders) == 3
        for folder in folders:
            assert _row_order(os.path.join(path, folder), fmt) == list(range(30))
    assert {r.z for r in expected.where("sensor_name = 'kasoku 1 / ü'").collect()} == {None}


def test_busy_sensor_is_exported_in_order_over_several_files(spark, tmp_path, monkeypatch):
    from fleetlens.sources import export
    from tests.builders import T0, message, write_tables
    monkeypatch.setattr(export, "ROWS_PER_FILE", 40)
    names = [("A", "kasoku_busy", "A1"), *[(f"B{i}", f"onsitu_{i}", f"B{i}") for i in range(40)]]
    # Made-up readings, those of the busy sensor out of order.
    msgs = [message(i, T0 + 1000 * (i * 7 % 300), "A1", 3000, X=i, Y=1, Z=2) for i in range(300)]
    msgs += [message(1000 + i, T0 + i, f"B{i % 40}", 3000, temperature=i, humidity=50) for i in range(120)]
    root = write_tables(spark, str(tmp_path / "data"), sensor_registry=names, sensor_messages=msgs)
    listing = spark.conf.get(export.LISTING_OPTION)
    back = reports.export_files(spark, root, export_path=str(tmp_path / "export"))
    assert spark.conf.get(export.LISTING_OPTION) == listing
    assert sorted(map(str, back.collect())) == sorted(map(str, reports.export_table(spark, root).collect()))
    [version] = [d for d in os.listdir(tmp_path / "export") if d.startswith("v=")]
    busy = tmp_path / "export" / version / "sensor_name=kasoku_busy"
    assert len([f for f in os.listdir(busy) if f.endswith(".csv")]) == 8
    assert _row_order(str(busy), "csv") == list(range(300))


def test_jobs_read_the_stored_readings_table(spark, medium_dir, tmp_path):
    table = os.path.join(str(tmp_path), "readings")
    intake.ingest_messages(spark, medium_dir, table, os.path.join(str(tmp_path), "q"))
    spark.conf.set("fleetlens.readings.table", table)
    try:
        con = duck(medium_dir, {"range_start": "DATE '2025-04-10'", "range_end": "DATE '2025-04-20'"})
        job = reports.export_table(spark, medium_dir, "2025-04-10", "2025-04-20")
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert_same_rows(job, con, reports.EXPORT_TABLE_SQL)
    finally:
        spark.conf.unset("fleetlens.readings.table")
