"""SQL text fragments shared by the reference SQL of the jobs.

Each job module keeps, next to its Spark code, a plain SQL statement of what
it computes (ANSI SQL as DuckDB runs it over views named like the raw
tables). The tests run both and compare. These fragments spell the shared
normalisations once.
"""

# Canonical taxpayer number: trimmed; 1 to 8 ASCII digits, left-padded with zeros to 8; else NULL.
def tin_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,8}}') THEN lpad({t}, 8, '0') END)"


# Canonical product code: the trimmed text read as a decimal number, trailing zeros dropped, one decimal kept.
def code_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    txt = f"regexp_replace(CAST(CAST({t} AS DECIMAL(38,10)) AS VARCHAR), '0+$', '')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN regexp_replace({txt}, '\\.$', '.0') END)")


# Sector spelling: trimmed, first letter upper case, the rest lower case.
def cap_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(upper(substr({t}, 1, 1)) || lower(substr({t}, 2)))"


# Receipt lines once per (receipt_id, line_no); copies are identical rows.
LINES_CTE = "lines AS (SELECT DISTINCT * FROM receipt_lines)"

# Latest report per (tin, period_month): highest revision, latest submission, smallest id.
LATEST_REPORTS_CTE = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.* REPLACE ({tin_sql('r.tin')} AS tin),
           row_number() OVER (PARTITION BY {tin_sql('r.tin')}, period_month
                              ORDER BY revision DESC, submitted_at DESC, report_id ASC) AS rn
    FROM tax_reports r WHERE {tin_sql('r.tin')} IS NOT NULL) WHERE rn = 1)"""

# Current registry version per tin: latest valid_from, then latest recorded_at.
CURRENT_REGISTRY_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT g.* REPLACE ({tin_sql('g.tin')} AS tin, {cap_sql('g.sector')} AS sector),
           row_number() OVER (PARTITION BY {tin_sql('g.tin')}
                              ORDER BY valid_from DESC, recorded_at DESC) AS rn
    FROM taxpayer_registry g WHERE {tin_sql('g.tin')} IS NOT NULL) WHERE rn = 1)"""
