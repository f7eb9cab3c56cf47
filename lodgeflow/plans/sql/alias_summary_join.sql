-- File and line totals per loader source.
WITH parsed AS (
    SELECT Key, Size, LastModified, linecount,
           regexp_matches(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?') AS named,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 1), '') AS source,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 2), '') AS environment,
           nullif(lower(regexp_replace(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 4), '_IL$', '')), '') AS table_name,
           coalesce(ends_with(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 4), '_IL'), false) AS initial_load,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 5), '') AS month,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 6), '') AS year,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 7), '') AS extraction_day,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 8), '') AS batch,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(SEU_)?([A-Z_]+)?_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?', 9), '') AS file_extension,
           regexp_matches(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(.+)') AS in_folder,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(.+)', 1), '') AS d_source,
           nullif(regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(.+)', 2), '') AS d_env,
           regexp_extract(Key, 'landing/ext_([A-Z]+)_([a-z]+)_landing/(.+)', 3) AS d_file
    FROM landed_files
), routed AS (
    SELECT Key, Size, LastModified, linecount,
           CASE WHEN named THEN source WHEN in_folder THEN d_source END AS source,
           CASE WHEN named THEN initial_load ELSE false END AS initial_load,
           CASE WHEN named THEN CASE WHEN environment = 'prod' THEN table_name END
                WHEN in_folder AND d_env = 'prod' THEN CASE d_source
                    WHEN 'BW' THEN 'bw_price' WHEN 'RE' THEN 'redemption_engine_claims' WHEN 'RAMEN' THEN 'ramen'
                    WHEN 'IE' THEN nullif(array_to_string(list_slice(string_split(d_file, '_'), 1, -2), '_'), '')
                    END END AS table_name,
           CASE WHEN named THEN CASE WHEN environment <> 'prod' THEN 'non_production'
                                     WHEN table_name IS NULL THEN 'empty_table_name' END
                WHEN NOT in_folder THEN 'unhandled_path'
                WHEN d_env <> 'prod' THEN 'non_production'
                WHEN d_source = 'POWERBI' THEN 'ignored_source'
                WHEN d_source = 'IE' THEN CASE WHEN nullif(array_to_string(list_slice(string_split(d_file, '_'), 1, -2), '_'), '') IS NULL
                                               THEN 'empty_table_name' END
                WHEN d_source IN ('BW', 'RE', 'RAMEN') THEN NULL
                ELSE 'unknown_source' END AS skip_reason
    FROM parsed
), manifest AS (
    SELECT Key AS filepath, source, 'db_raw.' || table_name AS table_name, initial_load,
           Size / 1048576.0 AS size_in_mb, LastModified AS last_modified, linecount
    FROM routed WHERE skip_reason IS NULL AND table_name IS NOT NULL
), aliased AS (
    SELECT *, CASE table_name WHEN 'db_raw.bw_price' THEN 'db_raw.bw_price_in'
                              WHEN 'db_raw.user_data' THEN 'db_raw.ie_user_data' ELSE table_name END AS atable
    FROM manifest
), summary AS (
    SELECT atable AS table_name, count(*) AS file_count, CAST(coalesce(sum(linecount), 0) AS BIGINT) AS linecount
    FROM aliased WHERE size_in_mb > 0 GROUP BY atable
), systems AS (
    SELECT atable AS table_name, string_agg(DISTINCT source, ',' ORDER BY source) AS source_systems
    FROM aliased GROUP BY atable
), audited AS (
    SELECT s.*, sm.file_count, sm.linecount, m.linecount AS last_file_linecount,
           m.initial_load AS last_file_initial_load, sy.source_systems
    FROM loader_sources s
    LEFT JOIN summary sm ON sm.table_name = s."table"
    LEFT JOIN manifest m ON m.filepath = s.last_path
    LEFT JOIN systems sy ON sy.table_name = s."table"
), scored AS (
    SELECT *,
           linecount - CASE WHEN "table" = 'db_raw.bw_price_in' THEN 0 ELSE file_count END AS total_den,
           last_file_linecount - CASE WHEN "table" = 'db_raw.bw_price_in' THEN 0 ELSE 1 END AS last_den
    FROM audited
), fractions AS (
    SELECT *,
           CASE WHEN total_den <> 0 THEN CAST(loaded_rows AS DOUBLE) / total_den END AS fraction_of_total_lines_loaded,
           CASE WHEN last_den <> 0 THEN CAST(loaded_rows AS DOUBLE) / last_den END AS fraction_of_last_lines_loaded,
           CASE WHEN mode = 'append' THEN total_den ELSE last_den END AS den
    FROM scored
), drifts AS (
    SELECT *,
           coalesce(incremental IS DISTINCT FROM incremental_tobe, false) AS incremental_drift,
           coalesce(mode IS DISTINCT FROM mode_tobe, false) AS mode_drift,
           coalesce(CASE WHEN f IS NOT NULL THEN f < 0.98 OR f > 1.0 ELSE loaded_rows > 0 AND den = 0 END, false) AS ratio_drift,
           coalesce(incremental_tobe AND mode_tobe = 'replace_on_new_data' AND NOT coalesce(files_to_process = 1, false), false)
               AS file_limit_drift,
           coalesce(NOT incremental_tobe AND mode_tobe = 'replace_on_new_data', false) AS mode_incremental_drift
    FROM (SELECT *, CASE WHEN mode = 'append' THEN fraction_of_total_lines_loaded
                         ELSE fraction_of_last_lines_loaded END AS f FROM fractions)
), plan AS (
    SELECT source_name, "table", mode_tobe AS mode, incremental_tobe AS incremental, '' AS last_path,
           CAST(CASE WHEN coalesce((incremental_tobe AND mode_tobe = 'replace_on_new_data') OR contains("table", 'bound'), false)
                     THEN 1 ELSE files_to_process END AS INTEGER) AS files_to_process,
           file_count,
           source_name = min(source_name) OVER (PARTITION BY "table") AS clear_table
    FROM drifts
    WHERE incremental_drift OR mode_drift OR ratio_drift OR file_limit_drift OR mode_incremental_drift
)
SELECT source_name, "table", loaded_rows, CAST(file_count AS BIGINT) AS file_count, linecount FROM audited
