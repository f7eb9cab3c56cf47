"""Clearing and replaying loaded tables, and the lines that loads left out."""

from __future__ import annotations

from collections import Counter

import pytest

from lodgeflow.operators import files as fo
from lodgeflow.plans import files as jobs
from lodgeflow.session import new_run_dir
from lodgeflow.sources.reload import LoadedTables

ROWS = "table string, filepath string, time long, line long"


class Stopped(RuntimeError):
    pass


def test_a_stopped_reload_goes_on_where_it_was(spark):
    tables = LoadedTables(spark, new_run_dir(spark, "test-reload"))
    tables.add(spark.createDataFrame([("a", "f1", 5, 1), ("a", None, 0, 7), ("a", None, None, 8), ("b", "g1", 5, 1), ("c", "h1", 5, 1)], ROWS))
    schedule = spark.createDataFrame([("a", True, f"f{i}", i) for i in range(1, 6)] + [("a", False, "f2", 1), ("b", True, None, None)],
                                     "table string, clear_table boolean, filepath string, seq int")
    calls = []

    def load(files):
        calls.append(sorted(r["filepath"] for r in files.collect()))
        if len(calls) == 3:
            # The part is written, but its step never gets into the log.
            files.selectExpr("table", "filepath", "9L as time", "1L as line").write.parquet(f"{tables.root}/parts/part=99")
            raise Stopped
        return files.selectExpr("table", "filepath", "9L as time", "explode(array(1L, 2L)) as line")

    with pytest.raises(Stopped):
        tables.reload(schedule, load, files_per_step=2)
    again = LoadedTables(spark, tables.root)
    assert again.reload(schedule, load, files_per_step=2) == 1
    held = Counter(map(tuple, again.read().select("table", "filepath", "time", "line").collect()))
    assert held == Counter([("a", f"f{i}", 9, line) for i in range(1, 6) for line in (1, 2)] + [("a", None, 0, 7), ("a", None, None, 8), ("c", "h1", 5, 1)])
    assert calls == [["f1", "f2"], ["f3", "f4"], ["f5"], ["f5"]]
    assert again.reload(schedule, load) == 0


def test_replayed_tables_hold_each_file_once(spark, sf001):
    after = list(map(tuple, jobs.table_reload(spark, sf001).collect()))
    plan = {r["table"] for r in jobs.reload_plan(spark, sf001).collect()}
    before = [tuple(r) for r in spark.read.parquet(f"{sf001}/loaded_chunks.parquet").select("table", "filepath", "first_line", "last_line", "time").collect()]
    assert Counter(r for r in after if r[0] not in plan) == Counter(r for r in before if r[0] not in plan)
    by_hand = Counter(r for r in before if r[0] in plan and not (r[4] or 0) > 0)
    replayed = [r for r in after if r[0] in plan and (r[4] or 0) > 0]
    assert Counter(r for r in after if r[0] in plan and not (r[4] or 0) > 0) == by_hand
    assert replayed and max(Counter((r[0], r[1]) for r in replayed).values()) == 1 and {r[2] for r in replayed} == {1}


@pytest.mark.parametrize("part_lines", [fo.SWEEP_LINES, 700])
@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_load_gaps_match_a_count_of_every_line(spark, request, monkeypatch, name, part_lines):
    monkeypatch.setattr(fo, "SWEEP_LINES", part_lines)
    folder = request.getfixturevalue(name)
    lines: dict[str, Counter] = {}
    for r in spark.read.parquet(f"{folder}/loaded_chunks.parquet").where("filepath is not null").collect():
        lines.setdefault(r["filepath"], Counter()).update(range(r["first_line"], r["last_line"] + 1))
    wanted = []
    for r in jobs.file_manifest(spark, folder).where("size_in_mb > 0").collect():
        table = fo.DEFAULT_ALIASES.get(r["table_name"], r["table_name"])
        held = lines.get(r["filepath"], Counter())
        size = None if r["linecount"] is None else max(0, r["linecount"] - (table not in fo.HEADERLESS_TABLES))
        extra = None if size is None else sum(not 1 <= line <= size for line in held)
        wanted.append((r["filepath"], table, size, len(held), sum(n > 1 for n in held.values()),
                       None if size is None else size - len(held) + extra, extra))
    assert sorted(map(tuple, jobs.file_load_gaps(spark, folder).collect())) == sorted(wanted)
