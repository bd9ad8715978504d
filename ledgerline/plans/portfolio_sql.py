"""Plain SQL statements of what the portfolio contract jobs return, for checking them.

Written for DuckDB over ``portfolio_lines`` registered as a view; today is
2025-06-30.
"""

_LINES = """
WITH raw AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
    FROM portfolio_lines WHERE line_no > 1
),
ingested AS (
    SELECT file_name, line_no,
           CASE WHEN len(f) = 4 THEN nullif(f[1], '') END AS src_company,
           CASE WHEN len(f) = 4 THEN nullif(f[2], '') END AS src_number,
           CASE WHEN len(f) = 4 THEN nullif(f[3], '') END AS src_portfolio,
           CASE WHEN len(f) = 4 THEN nullif(f[4], '') END AS src_modified,
           len(f) = 4 AS ok
    FROM raw
),
projected AS (
    SELECT file_name, line_no, src_company AS company_code, src_number AS just_number,
           src_portfolio AS portfolio_indicator, src_modified AS modification_date
    FROM ingested WHERE ok
),
typed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(company_code, '-?[0-9]+(\\.0*)?') THEN TRY_CAST(company_code AS DECIMAL(10,0)) END AS company_code,
           CASE WHEN regexp_full_match(just_number, '-?[0-9]+(\\.0*)?') THEN TRY_CAST(just_number AS DECIMAL(10,0)) END AS just_number,
           portfolio_indicator,
           CASE WHEN regexp_full_match(modification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(modification_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(modification_date, '[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}')
                     THEN CAST(try_strptime(modification_date, '%Y.%m.%d') AS DATE) END AS modification_date,
           company_code AS raw_company, just_number AS raw_number, modification_date AS raw_date
    FROM projected
),
cast_rows AS (
    SELECT file_name, line_no, company_code, just_number, portfolio_indicator, modification_date,
           list_filter([
               CASE WHEN raw_company IS NOT NULL AND company_code IS NULL THEN 'company_code' END,
               CASE WHEN raw_number IS NOT NULL AND just_number IS NULL THEN 'just_number' END,
               CASE WHEN raw_date IS NOT NULL AND modification_date IS NULL THEN 'modification_date' END
           ], lambda x: x IS NOT NULL) AS cast_errors
    FROM typed
),
not_null AS (
    SELECT file_name, line_no, 'company_code' AS field FROM projected WHERE company_code IS NULL
    UNION ALL SELECT file_name, line_no, 'just_number' FROM projected WHERE just_number IS NULL
    UNION ALL SELECT file_name, line_no, 'portfolio_indicator' FROM projected WHERE portfolio_indicator IS NULL
),
pk AS (
    SELECT file_name, line_no, company_code, portfolio_indicator,
           count(*) OVER (PARTITION BY file_name, company_code, portfolio_indicator) AS occurrences
    FROM cast_rows WHERE company_code IS NOT NULL AND portfolio_indicator IS NOT NULL
),
ranges AS (
    SELECT file_name, line_no, 'company_code' AS field, 'min' AS bound FROM cast_rows WHERE company_code < 0
    UNION ALL SELECT file_name, line_no, 'company_code', 'max' FROM cast_rows WHERE company_code > 99999
    UNION ALL SELECT file_name, line_no, 'just_number', 'min' FROM cast_rows WHERE just_number < 0
    UNION ALL SELECT file_name, line_no, 'just_number', 'max' FROM cast_rows WHERE just_number > 99999
    UNION ALL SELECT file_name, line_no, 'modification_date', 'min' FROM cast_rows WHERE modification_date < DATE '1999-08-14'
    UNION ALL SELECT file_name, line_no, 'modification_date', 'max' FROM cast_rows WHERE modification_date > DATE '2025-06-30'
),
formats AS (
    SELECT file_name, line_no, 'format' AS rule FROM projected
    WHERE portfolio_indicator IS NOT NULL AND NOT regexp_full_match(portfolio_indicator, '[A-Za-z0-9 !@#$%^&*()_+~]+')
    UNION ALL
    SELECT file_name, line_no, 'length' FROM projected
    WHERE portfolio_indicator IS NOT NULL AND length(portfolio_indicator) > 2
),
consistency AS (
    SELECT file_name, line_no, 'company_code' AS field, '>= just_number' AS rule FROM cast_rows WHERE company_code < just_number
    UNION ALL SELECT file_name, line_no, 'company_code', '<= 12300000' FROM cast_rows WHERE company_code > 12300000
    UNION ALL SELECT file_name, line_no, 'modification_date', '>= 2011-01-02' FROM cast_rows WHERE modification_date < DATE '2011-01-02'
    UNION ALL SELECT file_name, line_no, 'modification_date', '<= 2018-01-02' FROM cast_rows WHERE modification_date > DATE '2018-01-02'
),
findings AS (
    SELECT file_name, line_no, 3 AS severity FROM ingested WHERE NOT ok
    UNION ALL SELECT file_name, line_no, CASE WHEN field = 'portfolio_indicator' THEN 2 ELSE 3 END FROM not_null
    UNION ALL SELECT file_name, line_no, CASE WHEN e = 'modification_date' THEN 1 ELSE 3 END
              FROM (SELECT file_name, line_no, unnest(cast_errors) AS e FROM cast_rows)
    UNION ALL SELECT file_name, line_no, CASE WHEN field = 'modification_date' THEN 2 ELSE 3 END FROM ranges
    UNION ALL SELECT file_name, line_no, 2 FROM formats
    UNION ALL SELECT file_name, line_no, 2 FROM pk WHERE occurrences > 1
    UNION ALL SELECT file_name, line_no, CASE WHEN field = 'modification_date' THEN 2 ELSE 3 END FROM consistency
),
status AS (
    SELECT i.file_name, i.line_no,
           CASE max(f.severity) WHEN 3 THEN 'fatal' WHEN 2 THEN 'rejected' WHEN 1 THEN 'warned' ELSE 'ok' END AS status
    FROM ingested i LEFT JOIN findings f USING (file_name, line_no)
    GROUP BY 1, 2
),
gate AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE status = 'ok') AS ok,
           count(*) FILTER (WHERE status = 'warned') AS warned,
           count(*) FILTER (WHERE status = 'rejected') AS rejected,
           count(*) FILTER (WHERE status = 'fatal') AS fatal
    FROM status GROUP BY 1
),
files AS (SELECT DISTINCT file_name FROM portfolio_lines),
outcomes AS (
    SELECT f.file_name,
           coalesce(g.lines, 0) AS lines, coalesce(g.ok, 0) AS ok, coalesce(g.warned, 0) AS warned,
           coalesce(g.rejected, 0) AS rejected, coalesce(g.fatal, 0) AS fatal,
           CASE WHEN coalesce(g.fatal, 0) > 0 OR coalesce(g.rejected, 0) + coalesce(g.fatal, 0) > 0.6 * coalesce(g.lines, 0)
                THEN 'failed' ELSE 'loaded' END AS outcome
    FROM files f LEFT JOIN gate g USING (file_name)
)
"""

# Every data line split into the four source fields.
INGESTED_LINES = _LINES + "SELECT * FROM ingested"

# Well-formed lines with target names.
PROJECTED_LINES = _LINES + "SELECT * FROM projected"

# Typed values and failing field names.
TYPED_LINES = _LINES + """
SELECT file_name, line_no, company_code, just_number, portfolio_indicator, modification_date, cast_errors FROM cast_rows
"""

# Missing values in fields that may not be NULL.
MISSING_VALUES = _LINES + "SELECT * FROM not_null"

# Lines sharing company code and indicator with another line of their file.
REPEATED_PRIMARY_KEYS = _LINES + "SELECT * FROM pk WHERE occurrences > 1"

# Values outside their bounds.
OUT_OF_RANGE = _LINES + "SELECT * FROM ranges"

# Indicators breaking the character or length rule.
BAD_INDICATORS = _LINES + "SELECT * FROM formats"

# Broken cross-field and literal comparisons.
INCONSISTENT_LINES = _LINES + "SELECT * FROM consistency"

# Per file: line counts by status and the outcome.
FILE_OUTCOMES = _LINES + "SELECT * FROM outcomes"

# Declared metrics of the parsed company codes.
COMPANY_CODE_METRICS = _LINES + """
SELECT count(company_code) AS value_count, CAST(avg(company_code) AS DOUBLE) AS mean,
       CAST(stddev_samp(company_code) AS DOUBLE) AS stddev, min(company_code) AS min_value
FROM cast_rows
"""

# The loaded table: kept lines of files that load.
LOADED_LINES = _LINES + """
SELECT c.file_name, c.line_no, c.company_code, c.just_number, c.portfolio_indicator, c.modification_date,
       s.status = 'warned' AS warned
FROM cast_rows c
JOIN status s USING (file_name, line_no)
JOIN outcomes o USING (file_name)
WHERE s.status IN ('ok', 'warned') AND o.outcome = 'loaded'
"""
