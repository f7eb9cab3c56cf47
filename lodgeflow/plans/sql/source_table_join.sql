-- Rows that each loader source's target table now holds.
SELECT source_name, "table", (SELECT CAST(sum(greatest(last_line - first_line + 1, 0)) AS BIGINT) FROM loaded_chunks c WHERE c."table" = s."table") AS rows
FROM loader_sources s
