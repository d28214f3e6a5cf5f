"""Reference SQL (DuckDB dialect) stating what jobs over the landed responses return."""

from __future__ import annotations

RESPONSE_STATUS_SQL = """
WITH classified AS (
  SELECT response_id,
         CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'corrupt'
              WHEN NOT coalesce(json_type(body, '$.success') = 'BOOLEAN'
                                AND CAST(json_extract(body, '$.success') AS VARCHAR) = 'true', false)
                   THEN 'failed'
              WHEN NOT coalesce(json_type(body, '$.result.records') = 'ARRAY', false) THEN 'no_records'
              WHEN json_array_length(body, '$.result.records') = 0 THEN 'empty'
              ELSE 'ok' END AS status,
         body
  FROM api_responses)
SELECT response_id, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.result.records') ELSE 0 END
            AS INTEGER) AS record_count
FROM classified
"""

# Number texts are compared as they stand in the body. An end mark at each total closes the last gap.
FEED_PAGING_GAPS_SQL = """
WITH bodies AS (
  SELECT body FROM api_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.success') = 'BOOLEAN' AND CAST(json_extract(body, '$.success') AS VARCHAR) = 'true'
    AND json_type(body, '$.result.records') = 'ARRAY'),
texts AS (
  SELECT CASE WHEN json_type(body, '$.result.resource_id') = 'VARCHAR'
              THEN json_extract_string(body, '$.result.resource_id') END AS resource_id,
         CAST(json_extract(body, '$.result.offset') AS VARCHAR) AS start_text,
         CAST(json_extract(body, '$.result.total') AS VARCHAR) AS total_text,
         json_array_length(body, '$.result.records') AS records
  FROM bodies),
pages AS (
  SELECT resource_id, CAST(start_text AS BIGINT) AS start, CAST(start_text AS BIGINT) + records AS stop,
         CAST(total_text AS BIGINT) AS total
  FROM texts
  WHERE regexp_full_match(start_text, '[0-9]{1,18}') AND regexp_full_match(total_text, '[0-9]{1,18}')),
totals AS (SELECT resource_id, max(total) AS total FROM pages GROUP BY resource_id),
points AS (
  SELECT p.resource_id, least(start, t.total) AS start, least(stop, t.total) AS stop
  FROM pages AS p JOIN totals AS t ON p.resource_id IS NOT DISTINCT FROM t.resource_id
  UNION ALL SELECT resource_id, total, total FROM totals),
reach AS (
  SELECT resource_id, start, coalesce(max(stop) OVER (PARTITION BY resource_id ORDER BY start, stop
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered
  FROM points)
SELECT resource_id, covered AS first_missing, start - 1 AS last_missing, start - covered AS missing
FROM reach WHERE start > covered
"""
