"""Reference SQL (DuckDB dialect) stating what the bid and report jobs return.

Each statement reads the landed tables as views named like the tables. They serve as an
independent statement of the results in tests; the jobs themselves are Spark plans.
"""

from __future__ import annotations

_WANTED = "('Category A', 'Category B', 'Category E')"
_SPACE = r"[ \t\n\r\x0B\f]*"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_GROUPED = r"[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
_MEASURES = ["quota", "bids_success", "bids_received", "premium"]
_COLUMNS = ["record_id", "month", "bidding_no", "vehicle_class", *_MEASURES]


def _parsed(col: str, thousands: bool = False) -> str:
    if thousands:
        text = f"replace(regexp_extract({col}, '^{_SPACE}({_NUMBER}|{_GROUPED}){_SPACE}\\z', 1), ',', '')"
    else:
        text = f"regexp_extract({col}, '^{_SPACE}({_NUMBER}){_SPACE}\\z', 1)"
    return f"TRY_CAST(NULLIF({text}, '') AS DECIMAL(28,8))"


def _clean(keep_missing_premium: bool = False, thousands: bool = False) -> str:
    measures = ", ".join(f"{_parsed(m, thousands)} AS {m}" for m in _MEASURES)
    rows = (f"SELECT record_id, month, bidding_no, CAST(replace(month, '-', '') AS INTEGER) AS date_id, "
            f"CASE vehicle_class WHEN 'Category A' THEN 1 WHEN 'Category B' THEN 2 ELSE 3 END "
            f"AS category_id, {measures} FROM bid_records WHERE vehicle_class IN {_WANTED}")
    if keep_missing_premium:
        return rows
    return f"SELECT * FROM ({rows}) WHERE premium IS NOT NULL"


def _fact(notebook: bool = False, thousands: bool = False) -> str:
    def total(c):
        exact = f"coalesce(sum({c}), 0)"
        return f"CAST({exact} AS DOUBLE)" if notebook else f"CAST(trunc({exact}) AS BIGINT)"

    return (f"SELECT CAST(row_number() OVER (ORDER BY date_id, category_id) AS BIGINT) AS fact_id, "
            f"date_id, category_id, {total('quota')} AS monthly_quota, "
            f"{total('bids_success')} AS bids_success_monthly, "
            f"{total('bids_received')} AS bids_received_monthly, "
            f"CAST(avg(premium) AS DOUBLE) AS average_premium_monthly "
            f"FROM ({_clean(notebook, thousands)}) GROUP BY date_id, category_id")


def _date_dim(notebook: bool = False) -> str:
    return ("SELECT DISTINCT CAST(replace(month, '-', '') AS INTEGER) AS date_id, "
            "CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(substr(month, 6, 2) AS INTEGER) AS month, "
            "CAST((CAST(substr(month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter "
            f"FROM ({_clean(notebook)})")


_CATEGORY_DIM = ("SELECT * FROM (VALUES (1, 'Category A'), (2, 'Category B'), (3, 'Category E')) "
                 "AS c(category_id, category_code)")
_STAR = (f"WITH fact AS ({_fact()}), date_dim AS ({_date_dim()}), category_dim AS ({_CATEGORY_DIM}), "
         "joined AS (SELECT * FROM fact JOIN category_dim USING (category_id) "
         "JOIN date_dim USING (date_id)) ")

WANTED_CLASS_ROWS_SQL = f"SELECT * FROM bid_records WHERE vehicle_class IN {_WANTED}"

BID_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM bid_records WHERE vehicle_class IN {_WANTED}" for c in _COLUMNS)

BID_DUPLICATE_COUNT_SQL = (
    "SELECT count(*) AS rows, count(DISTINCT (month, bidding_no, vehicle_class)) AS distinct_keys, "
    "count(*) - count(DISTINCT (month, bidding_no, vehicle_class)) AS duplicate_rows "
    f"FROM bid_records WHERE vehicle_class IN {_WANTED}")

REPEATED_BID_KEYS_SQL = (
    "SELECT month, bidding_no, vehicle_class, count(*) AS row_count, "
    "count(DISTINCT record_id) AS record_ids, "
    "count(DISTINCT (quota, bids_success, bids_received, premium)) AS variants "
    "FROM bid_records GROUP BY month, bidding_no, vehicle_class HAVING count(*) > 1")

MEASURE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE {m} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {m} IS NOT NULL AND {_parsed(m)} IS NULL) AS failed_count, "
    f"count(*) FILTER (WHERE {_parsed(m)} IS NOT NULL) AS parsed_count "
    f"FROM bid_records WHERE vehicle_class IN {_WANTED}" for m in _MEASURES)

VEHICLE_CLASS_VALUES_SQL = (
    "SELECT vehicle_class, count(*) AS row_count, "
    f"coalesce(vehicle_class IN {_WANTED}, false) AS wanted FROM bid_records GROUP BY vehicle_class")

BID_RECORD_ID_REPEATS_SQL = (
    "SELECT record_id, count(*) AS row_count, "
    "count(DISTINCT (month, bidding_no, vehicle_class, quota, bids_success, bids_received, premium)) = 1 "
    "AS identical FROM bid_records GROUP BY record_id HAVING count(*) > 1")

COERCE_BID_MEASURES_SQL = ("SELECT record_id, "
                           + ", ".join(f"CAST({_parsed(m)} AS DOUBLE) AS {m}" for m in _MEASURES)
                           + " FROM bid_records")

CLEAN_BID_ROUNDS_SQL = ("SELECT record_id, date_id, category_id, bidding_no, "
                        + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in _MEASURES)
                        + f" FROM ({_clean()})")

BID_REJECT_ROWS_SQL = (
    "SELECT record_id, month, bidding_no, vehicle_class, premium, "
    f"CASE WHEN coalesce(vehicle_class IN {_WANTED}, false) = false THEN 'class' ELSE 'premium' END "
    f"AS reason FROM bid_records WHERE coalesce(vehicle_class IN {_WANTED}, false) = false "
    f"OR {_parsed('premium')} IS NULL")

BUILD_BID_STAR_SQL = _fact()
BUILD_BID_STAR_NOTEBOOK_SQL = _fact(notebook=True)
FACT_WITH_THOUSANDS_SQL = _fact(thousands=True)
DATE_DIM_MONTHS_SQL = _date_dim()
DATE_DIM_MONTHS_NOTEBOOK_SQL = _date_dim(notebook=True)
FACT_HEAD_SQL = f"SELECT * FROM ({_fact()}) WHERE fact_id <= 5"

FACT_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM ({_fact(notebook=True)})"
    for c in ["fact_id", "date_id", "category_id", "monthly_quota", "bids_success_monthly",
              "bids_received_monthly", "average_premium_monthly"])

BID_ROW_COUNTS_SQL = (
    "SELECT count(*) AS rows_read, "
    f"count(*) FILTER (WHERE vehicle_class IN {_WANTED}) AS rows_wanted, "
    f"count(*) FILTER (WHERE vehicle_class IN {_WANTED} AND {_parsed('premium')} IS NOT NULL) AS rows_kept, "
    f"(SELECT count(*) FROM ({_fact()})) AS fact_rows FROM bid_records")

PREMIUM_BY_CATEGORY_SQL = (
    _STAR + "SELECT category_code, round(avg(average_premium_monthly), 2) AS average_monthly_premium, "
    "CAST(row_number() OVER (ORDER BY avg(average_premium_monthly), category_code) AS INTEGER) "
    "AS sort_position FROM joined GROUP BY category_code")

PREMIUM_BY_QUARTER_SQL = (
    _STAR + "SELECT category_code, quarter, round(avg(average_premium_monthly), 2) AS average_premium "
    "FROM joined GROUP BY category_code, quarter")

PREMIUM_BY_YEAR_SQL = (
    _STAR + "SELECT category_code, year, count(*) AS months, "
    "round(avg(average_premium_monthly), 2) AS average_premium FROM joined GROUP BY category_code, year")

TOP_CATEGORY_BY_YEAR_SQL = (
    _STAR + ", means AS (SELECT year, category_code, avg(average_premium_monthly) AS m FROM joined "
    "GROUP BY year, category_code) SELECT year, category_code, round(m, 2) AS average_premium "
    "FROM means WHERE m = (SELECT max(m) FROM means x WHERE x.year = means.year)")

CHEAPEST_MONTH_SQL = (
    _STAR + ", means AS (SELECT category_code, month, avg(average_premium_monthly) AS m FROM joined "
    "GROUP BY category_code, month) SELECT category_code, month, round(m, 2) AS average_premium "
    "FROM means WHERE m = (SELECT min(m) FROM means x WHERE x.category_code = means.category_code)")

MONTHLY_PREMIUM_SERIES_SQL = (
    _STAR + "SELECT category_code, date_id, year, month, quarter, fact_id, monthly_quota, "
    "bids_success_monthly, bids_received_monthly, average_premium_monthly FROM joined")

MISSING_FACT_MONTHS_SQL = (
    _STAR + ", span AS (SELECT min(date_id) AS lo, max(date_id) AS hi FROM date_dim), "
    "months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_id FROM span, "
    "generate_series(make_date(lo // 100, lo % 100, 1), make_date(hi // 100, hi % 100, 1), "
    "INTERVAL 1 MONTH) AS g(d)) "
    "SELECT c.category_code, m.date_id FROM months m CROSS JOIN category_dim c "
    "WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.date_id = m.date_id "
    "AND f.category_id = c.category_id)")

PREMIUM_SPREAD_BY_MONTH_SQL = (
    "WITH clean AS (" + _clean() + ") "
    "SELECT CASE category_id WHEN 1 THEN 'Category A' WHEN 2 THEN 'Category B' ELSE 'Category E' END "
    "AS category_code, date_id, count(*) AS rounds, CAST(min(premium) AS DOUBLE) AS low_premium, "
    "CAST(max(premium) AS DOUBLE) AS high_premium, CAST(max(premium) - min(premium) AS DOUBLE) AS spread "
    "FROM clean GROUP BY category_id, date_id")

# Copies of a report are equal, so one row of each result's greatest record_id stands for it.
CURRENT_BID_ROUNDS_SQL = """
WITH results AS (
  SELECT month, bidding_no, vehicle_class, max(record_id) AS record_id, count(DISTINCT record_id) AS reports
  FROM bid_records GROUP BY month, bidding_no, vehicle_class)
SELECT DISTINCT r.month, r.bidding_no, r.vehicle_class, r.record_id, b.quota, b.bids_success, b.bids_received,
       b.premium, r.reports
FROM results AS r JOIN bid_records AS b ON b.record_id = r.record_id
"""
