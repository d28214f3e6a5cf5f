"""Reference SQL (DuckDB dialect) stating what the page-level document jobs return."""

from __future__ import annotations

ASSEMBLE_DOCUMENT_TEXT_SQL = (
    "SELECT doc_id, string_agg(coalesce(text, ''), chr(10) ORDER BY page_no) AS text, "
    "CAST(count(*) AS INTEGER) AS pages "
    "FROM (SELECT DISTINCT doc_id, page_no, text FROM doc_pages WHERE page_no IS NOT NULL) "
    "GROUP BY doc_id")

PAGE_SEQUENCE_CHECK_SQL = (
    "WITH per_page AS (SELECT doc_id, page_no, count(*) AS n, bool_or(text IS NULL) AS is_null, "
    "bool_or(text IS NOT NULL AND regexp_replace(text, '[\\s\\x{0B}\\x{85}\\pZ]+', '', 'g') = '') AS is_blank "
    "FROM doc_pages GROUP BY doc_id, page_no) "
    "SELECT doc_id, sum(n) AS page_rows, count(*) AS pages, max(page_no) AS max_page, "
    "greatest(max(page_no) - count(*) FILTER (WHERE page_no >= 1), 0) AS missing_pages, "
    "sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE is_null) AS null_pages, "
    "count(*) FILTER (WHERE is_blank) AS blank_pages FROM per_page GROUP BY doc_id")

DOCUMENT_INVENTORY_SQL = (
    "SELECT path, length, modification_time, "
    "CASE WHEN octet_length(content) = 0 THEN 'empty' "
    "WHEN try(decode(content)) IS NULL THEN 'not_utf8' ELSE 'ok' END AS status, "
    "CASE WHEN octet_length(content) > 0 AND try(decode(content)) IS NOT NULL "
    "THEN CAST(length(try(decode(content))) - length(replace(try(decode(content)), chr(12), '')) + 1 "
    "AS INTEGER) END AS pages FROM doc_files")
