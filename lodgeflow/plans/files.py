"""Load-audit jobs over a folder of tables (``landed_files``, ``loader_sources``).

``run_load_audit`` is the full job: it finds drifting loader sources, writes
their updated settings, and writes the replay schedule - which tables to
clear (once each) and which files each source loads, in order.  ``load_audit``
and ``table_reload`` also carry it out on the loaded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.times import epoch_seconds
from lodgeflow.operators import files as fo
from lodgeflow.session import new_run_dir
from lodgeflow.sources.listing import list_files
from lodgeflow.sources.reload import LoadedTables
from lodgeflow.sources.tables import read_table

# Load time of replayed rows unless the caller gives one.
RELOADED_AT = "2025-01-01T00:00:00Z"


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loader_sources")


def parse_file_paths(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Parts of every landed file name the path pattern matches."""
    return fo.parsed_paths(_listing(spark, data_dir), landing)


def route_files(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """A target table or a skip reason for every landed file."""
    return fo.route(_listing(spark, data_dir), landing).select("Key", "source", "table_name", "skip_reason")


def file_manifest(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Routed production files."""
    return fo.manifest(_listing(spark, data_dir), landing)


def file_line_summary(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Non-empty file count and line total per target table."""
    return fo.line_summary(fo.manifest(_listing(spark, data_dir), landing), landing.aliases)


def source_systems_agg(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Source systems feeding each target table."""
    return fo.source_systems(fo.manifest(_listing(spark, data_dir), landing), landing.aliases)


def alias_summary_join(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Landed file and line totals per loader source."""
    man = fo.manifest(_listing(spark, data_dir), landing)
    out = fo.with_file_totals(_sources(spark, data_dir), fo.line_summary(man, landing.aliases))
    return out.select("source_name", "table", "loaded_rows", "file_count", "linecount")


def last_file_join(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Line count and initial-load flag of the file each cursor points at."""
    man = fo.manifest(_listing(spark, data_dir), landing)
    out = fo.with_last_file(_sources(spark, data_dir), man)
    return out.select("source_name", "last_path", "last_file_linecount", "last_file_initial_load")


def source_systems_join(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Source systems feeding each loader source's table."""
    man = fo.manifest(_listing(spark, data_dir), landing)
    out = fo.with_source_systems(_sources(spark, data_dir), fo.source_systems(man, landing.aliases))
    return out.select("source_name", "table", "source_systems")


def source_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each loader source's target table now holds."""
    chunks = read_table(spark, data_dir, "loaded_chunks", ["table", "first_line", "last_line"])
    counted = fo.with_table_counts(_sources(spark, data_dir), fo.table_rows(chunks))
    return counted.select("source_name", "table", F.col("loaded_rows").alias("rows"))


def audited_sources(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    return fo.audit(_sources(spark, data_dir), _listing(spark, data_dir), landing)


def load_completeness(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Loaded rows over landed data lines, per loader source."""
    return audited_sources(spark, data_dir, landing).select(
        "source_name", "fraction_of_total_lines_loaded", "fraction_of_last_lines_loaded", "fraction_of_lines_loaded")


def load_drift(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Drift reasons per loader source."""
    return audited_sources(spark, data_dir, landing).select(
        "source_name", "incremental_drift", "mode_drift", "ratio_drift", "file_limit_drift",
        "mode_incremental_drift", "drift")


def reload_plan(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """The reload plan of every drifting loader source."""
    return fo.reload_plan(audited_sources(spark, data_dir, landing))


def load_audit(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Audit all loads, clear and replay the tables of drifting ones, and return the reload plan."""
    out = new_run_dir(spark, "load-audit")
    plan = run_load_audit(spark, _listing(spark, data_dir), _sources(spark, data_dir), out, landing)
    _replay(spark, data_dir, out, landing)
    return plan


def file_load_gaps(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Loaded, repeated, missing and surplus lines of every landed file."""
    chunks = read_table(spark, data_dir, "loaded_chunks", ["filepath", "first_line", "last_line"])
    return fo.load_gaps(fo.manifest(_listing(spark, data_dir), landing), chunks, landing.aliases)


def file_ingest(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """The files each loader source loads next."""
    man = fo.manifest(_listing(spark, data_dir), landing)
    return fo.next_files(_sources(spark, data_dir), man, landing.aliases)


PLANNED_SETTINGS = ["mode", "incremental", "last_path", "files_to_process"]


def apply_plan(sources: DataFrame, plan: DataFrame) -> DataFrame:
    """Loader configuration with each planned source's new settings and blank cursor."""
    p = plan.select(F.col("source_name").alias("_p_name"),
                    *[F.col(c).alias(f"_p_{c}") for c in PLANNED_SETTINGS])
    joined = sources.join(p, sources["source_name"] == p["_p_name"], "left")
    planned = F.col("_p_name").isNotNull()
    return joined.select(*[
        F.when(planned, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in PLANNED_SETTINGS else F.col(c)
        for c in sources.columns])


def replay_schedule(sources: DataFrame, listing: DataFrame, plan: DataFrame,
                    landing: fo.Landing = fo.Landing()) -> DataFrame:
    """For planned sources: table, whether it is cleared first, and the files that each loader run replays.

    An incremental source goes on after its cursor in every run, up to its file
    limit; the others take the same files again, so one run stands for all.
    """
    steps = F.coalesce(F.col("incremental") & (F.col("files_to_process") > 0), F.lit(False))
    updated = apply_plan(sources, plan).join(plan.select("source_name", "runs"), "source_name")
    all_runs = updated.withColumn("files_to_process", F.when(steps, F.col("files_to_process") * F.col("runs")).otherwise(F.col("files_to_process")))
    files = fo.next_files(all_runs, fo.manifest(listing, landing), landing.aliases)
    flags = plan.select("source_name", "table", "clear_table", "runs", F.when(steps, F.col("files_to_process")).alias("_limit"))
    return flags.join(files, "source_name", "left").select(
        "table", "source_name", "clear_table", "runs", "filepath", "seq", "write_mode",
        F.when(F.col("seq").isNotNull(), F.coalesce(F.ceil(F.col("seq") / F.col("_limit")), F.lit(1))).cast("int").alias("run"))


def lasting_files(schedule: DataFrame) -> DataFrame:
    """A replay schedule without the files whose rows a later run of the same source replaces."""
    last = schedule.groupBy(F.col("source_name").alias("_source")).agg(F.max("run").alias("_last"))
    joined = schedule.join(last, F.col("source_name") == F.col("_source")).drop("_source")
    kept = F.coalesce((F.col("write_mode") == "append") | (F.col("run") == F.col("_last")), F.lit(True))
    return joined.where(kept).drop("_last")


def run_load_audit(spark: SparkSession, listing: DataFrame, sources: DataFrame, out_root: str,
                   landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Audit loads, write the updated loader settings and the replay schedule; return the plan.

    ``<out_root>/plan``, ``<out_root>/loader_sources`` (all sources, planned
    ones updated) and ``<out_root>/replay`` are written.
    """
    fo.reload_plan(fo.audit(sources, listing, landing)).write.mode("overwrite").parquet(f"{out_root}/plan")
    plan = spark.read.parquet(f"{out_root}/plan")
    apply_plan(sources, plan).write.mode("overwrite").parquet(f"{out_root}/loader_sources")
    replay_schedule(sources, listing, plan, landing).write.mode("overwrite").parquet(f"{out_root}/replay")
    return plan


def whole_files(man: DataFrame, aliases: dict, loaded_at: int):
    """A loader for :meth:`LoadedTables.reload` that takes all data lines of a file as one block."""
    table = fo.aliased(F.col("table_name"), aliases)
    header = F.when(table.isin(fo.HEADERLESS_TABLES), F.lit(0)).otherwise(F.lit(1))
    lines = man.select("filepath", F.greatest(F.col("linecount") - header, F.lit(0)).cast("bigint").alias("last_line"))

    def load(files: DataFrame) -> DataFrame:
        return files.join(lines, "filepath").where("last_line > 0").select(
            F.lit(None).cast("bigint").alias("chunk_id"), "table", "filepath", F.lit(1).cast("bigint").alias("first_line"), "last_line",
            F.lit(loaded_at).cast("bigint").alias("time"))

    return load


def _replay(spark: SparkSession, data_dir: str, out_root: str, landing: fo.Landing, as_of=RELOADED_AT) -> DataFrame:
    """Apply a written replay schedule to the loaded tables, under ``<out_root>/tables``; returns what they hold then."""
    tables = LoadedTables(spark, f"{out_root}/tables")
    tables.add(read_table(spark, data_dir, "loaded_chunks"))
    man = fo.manifest(_listing(spark, data_dir), landing)
    tables.reload(lasting_files(spark.read.parquet(f"{out_root}/replay")), whole_files(man, landing.aliases, epoch_seconds(as_of)))
    return tables.read()


def table_reload(spark: SparkSession, data_dir: str, landing: fo.Landing = fo.Landing()) -> DataFrame:
    """Clear the tables of drifting loaders once, replay their files, and list the line ranges that all tables then hold."""
    out = new_run_dir(spark, "table-reload")
    run_load_audit(spark, _listing(spark, data_dir), _sources(spark, data_dir), out, landing)
    return _replay(spark, data_dir, out, landing).select("table", "filepath", "first_line", "last_line", "time")


def ingest_files(spark: SparkSession, chosen: DataFrame, sources: DataFrame, base: str, target_root: str,
                 fmt: str = "csv", options: dict | None = None) -> dict[str, int]:
    """Load the files each loader source picked (see :func:`file_ingest`) into its table.

    Files are read together per source with one distributed read; ``append``
    sources append, the others replace their table - but only when they
    picked at least one file, so a replace with no new data keeps the old
    rows.  The chosen paths reach the driver (Spark's file reader takes a
    path list), which the sources' file limits keep small.  ``<target_root>/<table>`` receives the rows; returns the rows
    loaded per source.
    """
    options = {"header": "true", **(options or {})}
    plan = chosen.join(sources.select("source_name", "table"), "source_name")
    per_source = plan.groupBy("source_name", "table", "write_mode").agg(
        F.sort_array(F.collect_list(F.struct("seq", "filepath"))).alias("files")).collect()
    loaded = {}
    for row in sorted(per_source, key=lambda r: r["source_name"]):
        paths = [f"{base.rstrip('/')}/{f['filepath']}" for f in row["files"]]
        df = spark.read.options(**options).format(fmt).load(paths)
        mode = "append" if row["write_mode"] == "append" else "overwrite"
        df.write.mode(mode).parquet(f"{target_root}/{row['table']}")
        loaded[row["source_name"]] = spark.read.parquet(f"{target_root}/{row['table']}").count() \
            if mode == "overwrite" else df.count()
    return loaded


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size and modification time of every file under the folder."""
    return list_files(spark, data_dir)
