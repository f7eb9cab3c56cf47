"""Load-audit operators: route landed files to tables and reconcile loads.

Input is a file listing (``Key``, ``Size``, ``LastModified``, ``linecount``)
and the loader configuration (one row per loader source).  The listing grows
with the data; the configuration is a small table and is broadcast after a
size check.  Every step is a projection, an aggregate over the listing or a
join against an aggregate - nothing is collected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.ordering import global_rank
from lodgeflow.operators.skew import broadcast_if_small

# Target tables of sources whose files are routed by source rather than by name.
SOURCE_TABLES = {"BW": "bw_price", "RE": "redemption_engine_claims", "RAMEN": "ramen"}
# The source whose target table is the file name without its last '_' token.
NAMED_BY_FILE_SOURCE = "IE"
# Sources whose files are never loaded.
IGNORED_SOURCES = ["POWERBI"]
# Table renames applied to landed-file totals before they meet the loader config.
DEFAULT_ALIASES = {"db_raw.bw_price": "db_raw.bw_price_in", "db_raw.user_data": "db_raw.ie_user_data"}
# Tables whose files carry no header line.
HEADERLESS_TABLES = ["db_raw.bw_price_in"]
# Lines of a file that one task sweeps for load gaps.
SWEEP_LINES = 1_000_000
# Accepted band of loaded rows over landed data lines.
MIN_LOAD_FRACTION = 0.98
MAX_LOAD_FRACTION = 1.0
PRODUCTION = "prod"
RAW_DB = "db_raw"


@dataclass(frozen=True)
class Landing:
    """Where landed files live: ``<root>/<prefix>_<SOURCE>_<env>_<root>/<file>``."""

    root: str = "landing"
    prefix: str = "ext"
    aliases: dict = field(default_factory=lambda: dict(DEFAULT_ALIASES))

    def folder_pattern(self) -> str:
        r, p = re.escape(self.root), re.escape(self.prefix)
        return f"{r}/{p}_([A-Z]+)_([a-z]+)_{r}/"

    def name_pattern(self) -> str:
        """Named files: [SEU_]TABLE[_IL]_[month_][year_][yyyymmdd_][batch][.ext]."""
        return (self.folder_pattern()
                + "(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\\..{3,6})?")

    def dir_pattern(self) -> str:
        return self.folder_pattern() + "(.+)"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(c, pattern, idx), F.lit(""))


def parse_paths(listing: DataFrame, landing: Landing = Landing()) -> DataFrame:
    """Add the parts of named landed files; ``name_matched`` is false for other keys."""
    key = F.col("Key")
    pat = landing.name_pattern()
    t = _group(key, pat, 4)
    return listing.withColumns({
        "name_matched": F.coalesce(key.rlike(pat), F.lit(False)),
        "source": _group(key, pat, 1),
        "environment": _group(key, pat, 2),
        "table_name": F.nullif(F.lower(F.regexp_replace(t, "_IL$", "")), F.lit("")),
        "initial_load": F.coalesce(t.endswith("_IL"), F.lit(False)),
        "month": _group(key, pat, 5),
        "year": _group(key, pat, 6),
        "extraction_day": _group(key, pat, 7),
        "batch": _group(key, pat, 8),
        "file_extension": _group(key, pat, 9),
    })


def parsed_paths(listing: DataFrame, landing: Landing = Landing()) -> DataFrame:
    """One row per key the name pattern matches, with its parts."""
    return (parse_paths(listing, landing).where("name_matched")
            .select("Key", "source", "environment", "table_name", "initial_load", "month", "year",
                    "extraction_day", "batch", "file_extension"))


def route(listing: DataFrame, landing: Landing = Landing()) -> DataFrame:
    """Give every listed file a target table or a skip reason (exactly one of them).

    Keeps the listing columns and adds source, table_name, skip_reason and
    initial_load.
    """
    parsed = parse_paths(listing, landing)
    key = F.col("Key")
    dpat = landing.dir_pattern()
    d_source = _group(key, dpat, 1)
    d_env = _group(key, dpat, 2)
    d_file = F.regexp_extract(key, dpat, 3)
    dir_matched = F.coalesce(key.rlike(dpat), F.lit(False))
    tail = F.substring_index(d_file, "_", -1)
    file_table = F.expr("left(d_file_tmp, length(d_file_tmp) - length(d_tail_tmp) - 1)")
    source_tables = F.create_map(*[x for k, v in SOURCE_TABLES.items() for x in (F.lit(k), F.lit(v))])

    named = F.col("name_matched")
    by_source = (F.when(d_source == NAMED_BY_FILE_SOURCE, F.nullif(file_table, F.lit("")))
                 .otherwise(F.element_at(source_tables, d_source)))
    table = (F.when(named, F.when(F.col("environment") == PRODUCTION, F.col("table_name")))
             .when(dir_matched & (d_env == PRODUCTION), by_source))
    skip = (F.when(named, F.when(F.col("environment") != PRODUCTION, F.lit("non_production"))
                   .when(F.col("table_name").isNull(), F.lit("empty_table_name")))
            .when(~dir_matched, F.lit("unhandled_path"))
            .when(d_env != PRODUCTION, F.lit("non_production"))
            .when(d_source.isin(IGNORED_SOURCES), F.lit("ignored_source"))
            .when(d_source == NAMED_BY_FILE_SOURCE,
                  F.when(F.nullif(file_table, F.lit("")).isNull(), F.lit("empty_table_name")))
            .when(F.element_at(source_tables, d_source).isNull(), F.lit("unknown_source")))
    out = parsed.withColumns({"d_file_tmp": d_file, "d_tail_tmp": tail})
    out = out.withColumns({
        "source": F.when(named, F.col("source")).otherwise(d_source),
        "skip_reason": skip,
        "initial_load": F.when(named, F.col("initial_load")).otherwise(F.lit(False)),
        "table_name_routed": table,
    })
    out = out.withColumn("table_name", F.when(F.col("skip_reason").isNull(), F.col("table_name_routed")))
    return out.drop("d_file_tmp", "d_tail_tmp", "table_name_routed", "name_matched", "environment",
                    "month", "year", "extraction_day", "batch", "file_extension")


def manifest(listing: DataFrame, landing: Landing = Landing()) -> DataFrame:
    """Routed production files: filepath, source, qualified table, initial load, MiB, time, lines."""
    routed = route(listing, landing).where(F.col("table_name").isNotNull())
    return routed.select(
        F.col("Key").alias("filepath"), "source",
        F.concat(F.lit(f"{RAW_DB}."), F.col("table_name")).alias("table_name"),
        "initial_load",
        (F.col("Size") / F.lit(1024 * 1024)).alias("size_in_mb"),
        F.col("LastModified").alias("last_modified"),
        F.col("linecount").cast("bigint").alias("linecount"),
    )


def aliased(c: Column, aliases: dict) -> Column:
    if not aliases:
        return c
    m = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, c), c)


def line_summary(man: DataFrame, aliases: dict = DEFAULT_ALIASES) -> DataFrame:
    """Per (aliased) table: non-empty file count and their total line count."""
    return (man.where(F.col("size_in_mb") > 0)
            .groupBy(aliased(F.col("table_name"), aliases).alias("table_name"))
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.coalesce(F.sum("linecount"), F.lit(0)).cast("bigint").alias("linecount")))


def source_systems(man: DataFrame, aliases: dict = DEFAULT_ALIASES) -> DataFrame:
    """Per (aliased) table: its distinct sources, sorted and comma-joined."""
    return (man.groupBy(aliased(F.col("table_name"), aliases).alias("table_name"))
            .agg(F.array_join(F.array_sort(F.collect_set("source")), ",").alias("source_systems")))


def _config(sources: DataFrame) -> DataFrame:
    return broadcast_if_small(sources)


def with_file_totals(sources: DataFrame, summary: DataFrame) -> DataFrame:
    s = summary.select(F.col("table_name").alias("_fs_table"), "file_count", "linecount")
    return sources.join(s, sources["table"] == s["_fs_table"], "left").drop("_fs_table")


def with_last_file(sources: DataFrame, man: DataFrame) -> DataFrame:
    m = man.select(F.col("filepath").alias("_lf_path"), F.col("linecount").alias("last_file_linecount"),
                   F.col("initial_load").alias("last_file_initial_load"))
    # Only the few files that a cursor points at leave the manifest.
    m = m.join(broadcast_if_small(sources.select(F.col("last_path").alias("_lf_path")).distinct()), "_lf_path", "left_semi")
    return sources.join(m, sources["last_path"] == m["_lf_path"], "left").drop("_lf_path")


def with_source_systems(sources: DataFrame, systems: DataFrame) -> DataFrame:
    s = systems.select(F.col("table_name").alias("_ss_table"), "source_systems")
    return sources.join(s, sources["table"] == s["_ss_table"], "left").drop("_ss_table")


def with_table_counts(sources: DataFrame, counts: DataFrame) -> DataFrame:
    """Set ``loaded_rows`` from a (table_name, rows) table of target row counts."""
    c = counts.select(F.col("table_name").alias("_tc_table"), F.col("rows").cast("bigint").alias("_tc_rows"))
    out = sources.join(c, sources["table"] == c["_tc_table"], "left")
    return out.withColumn("loaded_rows", F.col("_tc_rows")).drop("_tc_table", "_tc_rows")


def table_rows(chunks: DataFrame) -> DataFrame:
    """Rows per table (``table_name``, ``rows``) from the line ranges loaded into it; an empty range counts as none."""
    lines = F.greatest(F.col("last_line") - F.col("first_line") + 1, F.lit(0))
    return chunks.groupBy(F.col("table").alias("table_name")).agg(F.sum(lines).cast("bigint").alias("rows"))


def load_gaps(man: DataFrame, chunks: DataFrame, aliases: dict = DEFAULT_ALIASES) -> DataFrame:
    """Per non-empty manifest file: how many of its data lines are loaded, missing, loaded repeatedly or not in the file.

    ``chunks`` are loaded line ranges (``filepath``, ``first_line``,
    ``last_line``, both inclusive).  A sweep over range borders counts how many
    ranges cover each stretch of lines.  A long file is swept in parts of
    ``SWEEP_LINES`` lines side by side; each part starts with the number of
    ranges that are open at its beginning.
    """
    table = aliased(F.col("table_name"), aliases)
    header = F.when(table.isin(HEADERLESS_TABLES), F.lit(0)).otherwise(F.lit(1))
    files = man.where("size_in_mb > 0").select(
        "filepath", table.alias("table_name"),
        F.when(F.col("linecount").isNotNull(), F.greatest(F.col("linecount") - header, F.lit(0))).cast("bigint").alias("data_lines"))
    borders = F.array(F.struct(F.col("first_line").alias("at"), F.lit(1).alias("open")),
                      F.struct((F.col("last_line") + 1).alias("at"), F.lit(-1).alias("open")))
    events = (chunks.where("filepath is not null and first_line <= last_line").select("filepath", F.inline(borders))
              .groupBy("filepath", "at").agg(F.sum("open").alias("open")).withColumn("part", F.floor(F.col("at") / SWEEP_LINES)))
    by_part = Window.partitionBy("filepath").orderBy("part")
    parts = (events.groupBy("filepath", "part").agg(F.sum("open").alias("change"), F.min("at").alias("begin"))
             .select("filepath", "part", F.coalesce(F.sum("change").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                     F.lead("begin").over(by_part).alias("after")))
    in_part = Window.partitionBy("filepath", "part").orderBy("at")
    stretches = events.join(parts, ["filepath", "part"]).select(
        "filepath", "at", (F.col("before") + F.sum("open").over(in_part)).alias("copies"),
        F.coalesce(F.lead("at").over(in_part), F.col("after")).alias("until")).where("copies > 0")
    size = F.col("until") - F.col("at")
    inside = F.greatest(F.least(F.col("until"), F.col("data_lines") + 1) - F.greatest(F.col("at"), F.lit(1)), F.lit(0))
    counted = (stretches.join(broadcast_if_small(files.select("filepath", "data_lines")), "filepath").groupBy("filepath")
               .agg(F.sum(size).alias("loaded"), F.sum(F.when(F.col("copies") > 1, size)).alias("again"),
                    F.sum(F.when(F.col("data_lines").isNotNull(), inside)).alias("inside")))
    known = F.when(F.col("data_lines").isNotNull(), F.coalesce("inside", F.lit(0)))
    loaded = F.coalesce("loaded", F.lit(0))
    return files.join(counted, "filepath", "left").select(
        "filepath", "table_name", "data_lines", loaded.alias("loaded_lines"), F.coalesce("again", F.lit(0)).alias("repeated_lines"),
        (F.col("data_lines") - known).alias("missing_lines"), (loaded - known).alias("extra_lines"))


def completeness(audited: DataFrame) -> DataFrame:
    """Add the loaded fractions (NULL operand or zero denominator gives NULL)."""
    headerless = F.col("table").isin(HEADERLESS_TABLES)
    total_den = F.col("linecount") - F.when(headerless, F.lit(0)).otherwise(F.col("file_count"))
    last_den = F.col("last_file_linecount") - F.when(headerless, F.lit(0)).otherwise(F.lit(1))
    append = F.col("mode") == "append"
    return audited.withColumns({
        "_total_den": total_den,
        "_last_den": last_den,
        "fraction_of_total_lines_loaded": F.try_divide(F.col("loaded_rows").cast("double"), total_den.cast("double")),
        "fraction_of_last_lines_loaded": F.try_divide(F.col("loaded_rows").cast("double"), last_den.cast("double")),
    }).withColumns({
        "fraction_of_lines_loaded": F.when(append, F.col("fraction_of_total_lines_loaded"))
                                     .otherwise(F.col("fraction_of_last_lines_loaded")),
        "_den": F.when(append, F.col("_total_den")).otherwise(F.col("_last_den")),
    })


def drift(scored: DataFrame) -> DataFrame:
    """Add the five drift reasons and their OR."""
    f = F.col("fraction_of_lines_loaded")
    rod = F.col("mode_tobe") == "replace_on_new_data"
    ratio = F.when(f.isNotNull(), (f < MIN_LOAD_FRACTION) | (f > MAX_LOAD_FRACTION)) \
        .otherwise(F.coalesce((F.col("loaded_rows") > 0) & (F.col("_den") == 0), F.lit(False)))
    out = scored.withColumns({
        "incremental_drift": F.coalesce(~F.col("incremental").eqNullSafe(F.col("incremental_tobe")), F.lit(False)),
        "mode_drift": F.coalesce(~F.col("mode").eqNullSafe(F.col("mode_tobe")), F.lit(False)),
        "ratio_drift": F.coalesce(ratio, F.lit(False)),
        "file_limit_drift": F.coalesce(F.col("incremental_tobe") & rod
                                       & ~F.coalesce(F.col("files_to_process") == 1, F.lit(False)), F.lit(False)),
        "mode_incremental_drift": F.coalesce(~F.col("incremental_tobe") & rod, F.lit(False)),
    })
    return out.withColumn("drift", F.col("incremental_drift") | F.col("mode_drift") | F.col("ratio_drift")
                          | F.col("file_limit_drift") | F.col("mode_incremental_drift"))


def audit(sources: DataFrame, listing: DataFrame, landing: Landing = Landing()) -> DataFrame:
    """Loader sources with file totals, last-file lines, source systems, fractions and drift."""
    man = manifest(listing, landing)
    out = with_file_totals(_config(sources), line_summary(man, landing.aliases))
    out = with_last_file(out, man)
    out = with_source_systems(out, source_systems(man, landing.aliases))
    return drift(completeness(out))


def reload_plan(audited: DataFrame) -> DataFrame:
    """Target settings, blank cursor, file limit, loader runs and table clearing for drifting sources."""
    planned = audited.where("drift")
    one_file = (F.col("incremental_tobe") & (F.col("mode_tobe") == "replace_on_new_data")) \
        | F.col("table").contains("bound")
    files = F.when(F.coalesce(one_file, F.lit(False)), F.lit(1)).otherwise(F.col("files_to_process"))
    first = planned.groupBy(F.col("table").alias("_rp_table")).agg(F.min("source_name").alias("_rp_first"))
    out = planned.join(first, planned["table"] == first["_rp_table"], "left")
    return out.select(
        "source_name", "table",
        F.col("mode_tobe").alias("mode"),
        F.col("incremental_tobe").alias("incremental"),
        F.lit("").alias("last_path"),
        files.cast("int").alias("files_to_process"),
        F.when(files == 1, F.coalesce(F.col("file_count"), F.lit(0)) + 1).otherwise(F.lit(2)).cast("int").alias("runs"),
        (F.col("source_name") == F.col("_rp_first")).alias("clear_table"),
    )


def next_files(sources: DataFrame, man: DataFrame, aliases: dict = DEFAULT_ALIASES) -> DataFrame:
    """Files each loader source loads next, in path order, up to its file limit.

    Candidates are non-empty manifest files of the source's (aliased) table;
    an incremental source with a cursor only takes paths after it.  ``seq``
    numbers each source's files 1, 2, ... using a distributed rank (no
    per-source window holds all of a source's files in one task).
    """
    files = (man.where(F.col("size_in_mb") > 0)
             .select("filepath", aliased(F.col("table_name"), aliases).alias("_nf_table")))
    cfg = _config(sources.select("source_name", "table", "last_path", "mode", "incremental", "files_to_process"))
    has_cursor = F.col("incremental") & F.col("last_path").isNotNull() & (F.col("last_path") != "")
    cand = (files.join(cfg, files["_nf_table"] == cfg["table"], "inner")
            .where(~F.coalesce(has_cursor, F.lit(False)) | (F.col("filepath") > F.col("last_path"))))
    ranked = global_rank(cand, [F.asc("source_name"), F.asc("filepath")], "_nf_rank")
    starts = ranked.groupBy(F.col("source_name").alias("_nf_src")).agg(F.min("_nf_rank").alias("_nf_start"))
    seq = F.col("_nf_rank") - F.col("_nf_start") + 1
    out = ranked.join(broadcast_if_small(starts), ranked["source_name"] == starts["_nf_src"]).withColumn("seq", seq)
    limit = F.col("files_to_process")
    out = out.where(F.coalesce(limit <= 0, F.lit(True)) | (F.col("seq") <= limit))
    return out.select("source_name", "filepath", F.col("seq").cast("int"),
                      F.when(F.col("mode") == "append", F.lit("append")).otherwise(F.lit("overwrite"))
                      .alias("write_mode"))
