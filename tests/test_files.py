"""Load audit: path parsing, routing, completeness, drift, reload plan and file readers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import files as fo
from lodgeflow.plans import files as pfl
from lodgeflow.session import new_run_dir
from lodgeflow.sources.reload import LoadedTables
from lodgeflow.sources.listing import count_lines, list_files, listing_with_lines

LISTING_SCHEMA = "Key string, Size bigint, LastModified timestamp, linecount bigint"
SOURCE_SCHEMA = ("source_name string, table string, last_path string, mode string, mode_tobe string,"
                 " incremental boolean, incremental_tobe boolean, files_to_process int, loaded_rows bigint")
T0 = dt.datetime(2024, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame([(k, s, T0, n) for k, s, n in rows], LISTING_SCHEMA)


def test_parse_examples(spark):
    df = listing(spark, [("landing/ext_ERP_prod_landing/SEU_ORDERS_IL_20240105_001.csv", 10, 3),
                         ("landing/ext_ERP_prod_landing/ORDERS_1_2024_002.csv", 10, 3),
                         ("landing/tmp/x.csv", 1, 1)])
    rows = {r["Key"].split("/")[-1]: r for r in fo.parsed_paths(df).collect()}
    a = rows["SEU_ORDERS_IL_20240105_001.csv"]
    assert (a["table_name"], a["initial_load"], a["extraction_day"], a["batch"], a["file_extension"]) == (
        "orders", True, "20240105", "001", ".csv")
    b = rows["ORDERS_1_2024_002.csv"]
    assert (b["table_name"], b["initial_load"], b["month"], b["year"], b["batch"]) == ("orders", False, "1", "2024", "002")
    assert len(rows) == 2


def test_route_reasons(spark):
    df = listing(spark, [
        ("landing/ext_IE_prod_landing/user_data_20240105.csv", 10, 3),
        ("landing/ext_IE_prod_landing/nounderscore.csv", 10, 3),
        ("landing/ext_ERP_dev_landing/SEU_ORDERS_20240105_001.csv", 10, 3),
        ("landing/ext_POWERBI_prod_landing/report.pbix", 10, 3),
        ("landing/ext_ZZZ_prod_landing/thing.csv", 10, 3),
        ("elsewhere/file.csv", 10, 3),
        ("landing/ext_BW_prod_landing/bw_export.txt", 10, 3),
    ])
    got = {r["Key"]: (r["source"], r["table_name"], r["skip_reason"]) for r in fo.route(df).collect()}
    assert got == {
        "landing/ext_IE_prod_landing/user_data_20240105.csv": ("IE", "user_data", None),
        "landing/ext_IE_prod_landing/nounderscore.csv": ("IE", None, "empty_table_name"),
        "landing/ext_ERP_dev_landing/SEU_ORDERS_20240105_001.csv": ("ERP", None, "non_production"),
        "landing/ext_POWERBI_prod_landing/report.pbix": ("POWERBI", None, "ignored_source"),
        "landing/ext_ZZZ_prod_landing/thing.csv": ("ZZZ", None, "unknown_source"),
        "elsewhere/file.csv": (None, None, "unhandled_path"),
        "landing/ext_BW_prod_landing/bw_export.txt": ("BW", "bw_price", None),
    }


def _audit(spark, sources, files):
    return {r["source_name"]: r for r in fo.audit(spark.createDataFrame(sources, SOURCE_SCHEMA),
                                                  listing(spark, files)).collect()}


@pytest.mark.parametrize("rows,ok", [(100, True), (98, True), (97, False), (101, False)])
def test_completeness_band(spark, rows, ok):
    files = [("landing/ext_ERP_prod_landing/SEU_ORDERS_20240105_001.csv", 10, 51),
             ("landing/ext_ERP_prod_landing/SEU_ORDERS_20240106_001.csv", 10, 51)]
    src = [("s", "db_raw.orders", files[1][0], "append", "append", True, True, 0, rows)]
    r = _audit(spark, src, files)["s"]
    assert r["fraction_of_lines_loaded"] == pytest.approx(rows / 100)
    assert r["ratio_drift"] is (not ok)


def test_replace_mode_uses_last_file(spark):
    files = [("landing/ext_ERP_prod_landing/SEU_ORDERS_20240105_001.csv", 10, 51)]
    src = [("s", "db_raw.orders", files[0][0], "replace", "replace", False, False, 1, 50),
           ("z", "db_raw.orders", "", "replace", "replace", False, False, 1, 5)]
    got = _audit(spark, src, files)
    assert got["s"]["fraction_of_lines_loaded"] == pytest.approx(1.0)
    assert got["z"]["fraction_of_lines_loaded"] is None and got["z"]["ratio_drift"] is False


def test_plan_for_incremental_replacement(spark):
    files = [(f"landing/ext_ERP_prod_landing/SEU_STORES_2024010{i}_001.csv", 10, 11) for i in range(1, 4)]
    src = [("b", "db_raw.stores", None, "replace", "replace_on_new_data", False, True, 3, 30),
           ("a", "db_raw.stores", None, "replace", "replace_on_new_data", False, True, 3, 30)]
    audited = fo.audit(spark.createDataFrame(src, SOURCE_SCHEMA), listing(spark, files))
    plan = {r["source_name"]: r for r in fo.reload_plan(audited).collect()}
    assert plan["a"]["files_to_process"] == 1 and plan["a"]["runs"] == 4
    assert plan["a"]["clear_table"] is True and plan["b"]["clear_table"] is False
    assert plan["a"]["last_path"] == "" and plan["a"]["mode"] == "replace_on_new_data"


def test_next_files_after_cursor(spark):
    files = [(f"landing/ext_ERP_prod_landing/SEU_ORDERS_2024010{i}_001.csv", 10 if i != 4 else 0, 5)
             for i in range(1, 7)]
    src = [("inc", "db_raw.orders", files[1][0], "append", "append", True, True, 2, 1),
           ("all", "db_raw.orders", files[1][0], "replace", "replace", False, False, 0, 1)]
    man = fo.manifest(listing(spark, files))
    got = sorted((r["source_name"], r["filepath"][-16:], r["seq"], r["write_mode"])
                 for r in fo.next_files(spark.createDataFrame(src, SOURCE_SCHEMA), man).collect())
    assert got == [("all", "20240101_001.csv", 1, "overwrite"), ("all", "20240102_001.csv", 2, "overwrite"),
                   ("all", "20240103_001.csv", 3, "overwrite"), ("all", "20240105_001.csv", 4, "overwrite"),
                   ("all", "20240106_001.csv", 5, "overwrite"),
                   ("inc", "20240103_001.csv", 1, "append"), ("inc", "20240105_001.csv", 2, "append")]


def test_load_audit_writes_settings_and_replay(spark, sf001):
    out = new_run_dir(spark, "test-audit")
    plan = pfl.run_load_audit(spark, spark.read.parquet(f"{sf001}/landed_files.parquet"),
                              spark.read.parquet(f"{sf001}/loader_sources.parquet"), out)
    planned = {r["source_name"] for r in plan.collect()}
    cfg = {r["source_name"]: r for r in spark.read.parquet(f"{out}/loader_sources").collect()}
    assert len(cfg) == spark.read.parquet(f"{sf001}/loader_sources.parquet").count()
    assert all(cfg[s]["last_path"] == "" for s in planned)
    replay = spark.read.parquet(f"{out}/replay")
    cleared = replay.where("clear_table").select("table", "source_name").distinct().collect()
    assert len({r["table"] for r in cleared}) == len(cleared)


def test_listing_and_line_counts(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "a.csv").write_text("h\n1\n2\n")
    (folder / "b.csv").write_text("h\n")
    (folder / "empty.csv").write_text("")
    rows = {os.path.basename(r["Key"]): r for r in listing_with_lines(spark, str(folder)).collect()}
    # Spark's file scans skip zero-byte files, so the empty file is not listed.
    assert {k: (v["Size"], v["linecount"]) for k, v in rows.items()} == {"a.csv": (6, 3), "b.csv": (2, 1)}
    assert list_files(spark, str(folder), "*.csv").count() == 2
    assert count_lines(spark, str(folder)).count() == 2


def test_reload_table_keeps_unloaded_rows(spark):
    tables = LoadedTables(spark, new_run_dir(spark, "test-reload"))
    tables.add(spark.createDataFrame([("t", None, 1, "old"), ("t", None, 0, "seed"), ("t", None, None, "seed2")],
                                     "table string, filepath string, time bigint, v string"))
    schedule = spark.createDataFrame([("t", True, "f", 1)], "table string, clear_table boolean, filepath string, seq int")
    tables.reload(schedule, lambda files: files.selectExpr("table", "filepath", "5L as time", "'new' as v"))
    assert sorted(r["v"] for r in tables.read().collect()) == ["new", "seed", "seed2"]


def test_ingest_chosen_files(spark, tmp_path):
    base = tmp_path / "store"
    keys = ["landing/ext_ERP_prod_landing/SEU_ORDERS_20240101_001.csv",
            "landing/ext_ERP_prod_landing/SEU_ORDERS_20240102_001.csv",
            "landing/ext_ERP_prod_landing/SEU_ORDERS_20240103_001.csv"]
    for i, k in enumerate(keys):
        p = base / k
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(f"id,v\n{i},a\n{i},b\n")
    files = listing(spark, [(k, 10, 3) for k in keys])
    src = spark.createDataFrame([("inc", "db_raw.orders", keys[0], "append", "append", True, True, 0, 2),
                                 ("rep", "db_raw.orders_copy", None, "replace", "replace", False, False, 1, 2)],
                                SOURCE_SCHEMA)
    src = src.withColumn("table", F.when(F.col("source_name") == "rep", "db_raw.orders").otherwise(F.col("table")))
    chosen = fo.next_files(src, fo.manifest(files))
    target = new_run_dir(spark, "test-ingest")
    only_inc = chosen.where("source_name = 'inc'")
    loaded = pfl.ingest_files(spark, only_inc, src, str(base), target)
    assert loaded == {"inc": 4}
    assert spark.read.parquet(f"{target}/db_raw.orders").count() == 4


def test_table_counts_join(spark):
    src = spark.createDataFrame([("a", "db_raw.t", None, "append", "append", True, True, 0, None)], SOURCE_SCHEMA)
    counts = spark.createDataFrame([("db_raw.t", 12)], "table_name string, rows bigint")
    assert fo.with_table_counts(src, counts).collect()[0]["loaded_rows"] == 12
