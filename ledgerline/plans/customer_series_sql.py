"""Plain SQL statements of what the customer-series jobs return, for checking them.

They rest on one fact instead of on the change log: after the n-th accepted
load the table equals the n-th accepted extract (exact repeats once).  So the
state at every version is read straight from ``customer_extracts``, and a
version's changes are the full outer join of neighbouring states.  Written for
DuckDB over the Parquet tables registered as views.
"""

from __future__ import annotations

_PAYLOAD = [
    "entity_id",
    "valid_from_date",
    "valid_to_date",
    "gender_code",
    "last_name",
    "first_name",
    "birth_date",
    "country_code",
    "postal_code",
    "city",
    "street",
]
_ALL = ["entity_id", "customer_number"] + _PAYLOAD[1:]
_OUT = ["customer_number"] + _PAYLOAD


def _cols(prefix: str = "", cols=None, alias_prefix: str | None = None) -> str:
    cols = cols or _OUT
    if alias_prefix is None:
        return ", ".join(f"{prefix}{c}" for c in cols)
    return ", ".join(f"{prefix}{c} AS {alias_prefix}{c}" for c in cols)


def _differs(a: str, b: str, cols=None) -> str:
    return " OR ".join(f"{a}{c} IS DISTINCT FROM {b}{c}" for c in (cols or _PAYLOAD))


def _names_where(cond: str) -> str:
    """Sorted list of payload column names for which ``cond`` (with {c}) holds."""
    items = ", ".join(f"CASE WHEN {cond.format(c=c)} THEN '{c}' END" for c in sorted(_PAYLOAD))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SERIES = f"""
WITH sched AS (SELECT extract_label, load_order FROM load_schedule WHERE enabled),
ex AS (
    SELECT DISTINCT extract_label, {", ".join(_ALL)}
    FROM customer_extracts WHERE extract_label IN (SELECT extract_label FROM sched)
),
bad AS (
    SELECT extract_label FROM ex WHERE customer_number IS NULL
    UNION
    SELECT extract_label FROM ex WHERE customer_number IS NOT NULL
    GROUP BY extract_label, customer_number HAVING count(*) > 1
),
acc AS (
    SELECT extract_label, CAST(row_number() OVER (ORDER BY load_order) AS BIGINT) AS version
    FROM sched WHERE extract_label NOT IN (SELECT extract_label FROM bad)
),
last_v AS (SELECT max(version) AS v FROM acc),
st AS (SELECT a.version, a.extract_label AS tag, {_cols("e.")} FROM acc a JOIN ex e USING (extract_label)),
pairs AS (
    SELECT coalesce(n.version, o.version + 1) AS version,
           coalesce(n.customer_number, o.customer_number) AS customer_number,
           CASE WHEN o.customer_number IS NULL THEN 'I' WHEN n.customer_number IS NULL THEN 'D' ELSE 'U' END AS cdc,
           {_cols("o.", _PAYLOAD, "o_")}, {_cols("n.", _PAYLOAD, "n_")}
    FROM st n FULL OUTER JOIN st o ON n.customer_number = o.customer_number AND n.version = o.version + 1
    WHERE coalesce(n.version, o.version + 1) <= (SELECT v FROM last_v)
      AND (o.customer_number IS NULL OR n.customer_number IS NULL OR {_differs("o.", "n.")})
)
"""

_RANK = "row_number() OVER (ORDER BY last_name ASC NULLS FIRST, customer_number)"

# The table after all loads, ranked by last name.
CURRENT_TABLE = SERIES + f"SELECT {_cols()}, {_RANK} AS sort_rank FROM st WHERE version = (SELECT v FROM last_v)"

# The table at the first load's tag, ranked by last name.
TABLE_AT_FIRST_TAG = SERIES + f"SELECT {_cols()}, {_RANK} AS sort_rank FROM st WHERE tag = '2023_07_01'"

# The table after version 5.
TABLE_AT_VERSION_5 = SERIES + f"SELECT {_cols()} FROM st WHERE version = 5"

# The state at every tag.
TABLE_AT_EVERY_TAG = SERIES + f"SELECT tag, version AS snapshot_id, {_cols()} FROM st"

_FEED = f"""
feed AS (
    SELECT customer_number, {_cols("n_", _PAYLOAD, "")}, 'INSERT' AS _change_type, version
    FROM pairs WHERE cdc IN ('I', 'U')
    UNION ALL
    SELECT customer_number, {_cols("o_", _PAYLOAD, "")}, 'DELETE' AS _change_type, version
    FROM pairs WHERE cdc IN ('U', 'D')
)
"""

# Every row change of every version.
CHANGE_FEED = SERIES + "," + _FEED + f"""
SELECT {_cols()}, _change_type, CAST(version - 1 AS INTEGER) AS _change_ordinal, version AS _commit_snapshot_id FROM feed
"""

# Row changes after the first tag's version up to the last tag's version.
CHANGE_FEED_FIRST_TO_LAST_TAG = SERIES + "," + _FEED + f"""
SELECT {_cols()}, _change_type, CAST(version - 2 AS INTEGER) AS _change_ordinal, version AS _commit_snapshot_id
FROM feed WHERE version > 1
"""

# The change set of every load, ranked by last name within the label.
LOAD_CHANGE_SETS = SERIES + f"""
SELECT a.extract_label, p.customer_number, {_cols("p.n_", _PAYLOAD, "")}, p.cdc,
       row_number() OVER (PARTITION BY p.version ORDER BY p.n_last_name ASC NULLS FIRST, p.customer_number) AS report_rank
FROM pairs p JOIN acc a USING (version)
"""

# Net changes between the first and the last version.
NET_CHANGES_FIRST_TO_LAST = SERIES + f"""
, a AS (SELECT * FROM st WHERE version = 1), b AS (SELECT * FROM st WHERE version = (SELECT v FROM last_v))
SELECT coalesce(b.customer_number, a.customer_number) AS customer_number, {_cols("b.", _PAYLOAD, "")},
       CASE WHEN a.customer_number IS NULL THEN 'I' WHEN b.customer_number IS NULL THEN 'D' ELSE 'U' END AS cdc
FROM a FULL OUTER JOIN b ON a.customer_number = b.customer_number
WHERE a.customer_number IS NULL OR b.customer_number IS NULL OR {_differs("a.", "b.")}
"""

# Per customer: first and last version present, inserts, updates, deletes, present now.
KEY_TIMELINES = SERIES + """
, presence AS (SELECT customer_number, min(version) AS first_version, max(version) AS last_version FROM st GROUP BY 1),
counts AS (
    SELECT customer_number,
           CAST(count(*) FILTER (WHERE cdc = 'I') AS INTEGER) AS inserts,
           CAST(count(*) FILTER (WHERE cdc = 'U') AS INTEGER) AS updates,
           CAST(count(*) FILTER (WHERE cdc = 'D') AS INTEGER) AS deletes
    FROM pairs GROUP BY 1
)
SELECT p.customer_number, p.first_version, p.last_version, c.inserts, c.updates, c.deletes,
       p.last_version = (SELECT v FROM last_v) AS present_now
FROM presence p JOIN counts c USING (customer_number)
"""

# First and last version with their tags.
VERSION_BOUNDS = SERIES + """
SELECT min(version) AS first_version, arg_min(extract_label, version) AS first_tag,
       max(version) AS last_version, arg_max(extract_label, version) AS last_tag
FROM acc
"""

# One tag per accepted load.
TAG_LIST = SERIES + "SELECT extract_label AS tag, version AS snapshot_id FROM acc"

# Positional tags: the i-th version gets the i-th accepted label.
POSITIONAL_TAGS = SERIES + "SELECT CAST(version - 1 AS INTEGER) AS seq, version AS snapshot_id, extract_label AS tag FROM acc"

# Per tag and country: rows, open-ended validity, NULL names and streets, entities.
TAG_PROFILES = SERIES + """
SELECT tag, country_code, count(*) AS rows,
       count(*) FILTER (WHERE valid_to_date = '9999-12-31') AS open_ended,
       count(*) FILTER (WHERE first_name IS NULL) AS null_first_name,
       count(*) FILTER (WHERE street IS NULL) AS null_street,
       count(DISTINCT entity_id) AS entities
FROM st GROUP BY tag, country_code
"""

# Changes per version (2 on) and entity, with updates that moved entity.
CHANGES_PER_ENTITY = SERIES + """
SELECT version, CASE WHEN cdc = 'D' THEN o_entity_id ELSE n_entity_id END AS entity_id,
       count(*) FILTER (WHERE cdc = 'I') AS inserted,
       count(*) FILTER (WHERE cdc = 'U') AS updated,
       count(*) FILTER (WHERE cdc = 'D') AS deleted,
       count(*) FILTER (WHERE cdc = 'U' AND o_entity_id IS DISTINCT FROM n_entity_id) AS moved_in
FROM pairs WHERE version >= 2 GROUP BY 1, 2
"""

# The 100 customers with the most changed versions (2 on).
MOST_CHANGED_KEYS = SERIES + """
, c AS (SELECT customer_number, count(*) AS changes, max(version) AS last_changed_version
        FROM pairs WHERE version >= 2 GROUP BY 1 ORDER BY changes DESC, customer_number LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_number) AS INTEGER) AS rank,
       customer_number, changes, last_changed_version FROM c
"""

# Updates whose every difference is to or from NULL.
NULL_ONLY_UPDATES = SERIES + f"""
SELECT a.extract_label, p.customer_number,
       {_names_where("p.o_{c} IS DISTINCT FROM p.n_{c}")} AS changed_columns,
       CAST({" + ".join(f"(p.o_{c} IS NOT NULL AND p.n_{c} IS NULL)::INT" for c in _PAYLOAD)} AS INTEGER) AS to_null,
       CAST({" + ".join(f"(p.o_{c} IS NULL AND p.n_{c} IS NOT NULL)::INT" for c in _PAYLOAD)} AS INTEGER) AS from_null
FROM pairs p JOIN acc a USING (version)
WHERE p.cdc = 'U' AND p.version >= 2
  AND NOT ({" OR ".join(f"(p.o_{c} IS NOT NULL AND p.n_{c} IS NOT NULL AND p.o_{c} <> p.n_{c})" for c in _PAYLOAD)})
"""

# Updates undone by the next version.
REVERTED_UPDATES = SERIES + f"""
SELECT b.customer_number, a.version AS changed_version, b.version AS reverted_version,
       {_names_where("a.o_{c} IS DISTINCT FROM a.n_{c}")} AS changed_columns
FROM pairs a JOIN pairs b ON a.customer_number = b.customer_number AND b.version = a.version + 1
WHERE a.cdc = 'U' AND b.cdc = 'U' AND NOT ({_differs("a.o_", "b.n_")})
"""

# Deletions followed later by a re-insert of the same key.
DELETED_THEN_BACK = SERIES + f"""
, d AS (SELECT * FROM pairs WHERE cdc = 'D'),
back AS (
    SELECT d.customer_number, d.version AS deleted_version, min(i.version) AS reinserted_version
    FROM d JOIN pairs i ON i.customer_number = d.customer_number AND i.cdc = 'I' AND i.version > d.version
    GROUP BY 1, 2
)
SELECT b.customer_number, b.deleted_version, b.reinserted_version,
       CAST(b.reinserted_version - b.deleted_version AS INTEGER) AS gap_versions,
       NOT ({_differs("d.o_", "i.n_")}) AS same_row
FROM back b
JOIN d ON d.customer_number = b.customer_number AND d.version = b.deleted_version
JOIN pairs i ON i.customer_number = b.customer_number AND i.version = b.reinserted_version
"""

# Runs of identical rows per key with the versions they were current.
ROW_RUNS = SERIES + f"""
, starts AS (SELECT * FROM pairs WHERE cdc IN ('I', 'U')),
ends AS (SELECT customer_number, version FROM pairs WHERE cdc IN ('U', 'D'))
SELECT s.customer_number, {_cols("s.n_", _PAYLOAD, "")}, s.version AS from_version,
       (SELECT min(e.version) FROM ends e WHERE e.customer_number = s.customer_number AND e.version > s.version) AS to_version,
       (SELECT min(e.version) FROM ends e WHERE e.customer_number = s.customer_number AND e.version > s.version) IS NULL AS is_current
FROM starts s
"""

# Valid on 2024-03-15 in the table at tag 2024_03_01.
VALID_ON_DATE_AT_TAG = SERIES + f"""
SELECT {_cols()} FROM st
WHERE tag = '2024_03_01'
  AND regexp_full_match(valid_from_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND regexp_full_match(valid_to_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(valid_from_date, '%Y-%m-%d') IS NOT NULL
  AND try_strptime(valid_to_date, '%Y-%m-%d') IS NOT NULL
  AND CAST(try_strptime(valid_from_date, '%Y-%m-%d') AS DATE) <= DATE '2024-03-15'
  AND DATE '2024-03-15' <= CAST(try_strptime(valid_to_date, '%Y-%m-%d') AS DATE)
"""

# Per load after the first and per attribute: updated keys and the kinds of change.
ATTRIBUTE_CHURN = SERIES + f"""
, cols AS (SELECT unnest([{", ".join(f"'{c}'" for c in _PAYLOAD)}]) AS column_name),
grid AS (SELECT a.version, a.extract_label, c.column_name FROM acc a, cols c WHERE a.version >= 2),
vals AS (
    SELECT p.version, c.column_name,
           CASE c.column_name {" ".join(f"WHEN '{c}' THEN p.o_{c}" for c in _PAYLOAD)} END AS a,
           CASE c.column_name {" ".join(f"WHEN '{c}' THEN p.n_{c}" for c in _PAYLOAD)} END AS b
    FROM pairs p, cols c WHERE p.cdc = 'U'
),
counts AS (
    SELECT version, column_name, count(*) AS updated_keys,
           count(*) FILTER (WHERE lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(b, '^\\s+|\\s+$', '', 'g'))) AS whitespace_or_case_only,
           count(*) FILTER (WHERE nfc_normalize(a) = nfc_normalize(b)) AS unicode_form_only
    FROM vals WHERE a IS DISTINCT FROM b GROUP BY 1, 2
)
SELECT g.extract_label, g.column_name,
       coalesce(c.updated_keys, 0) AS updated_keys,
       coalesce(c.whitespace_or_case_only, 0) AS whitespace_or_case_only,
       coalesce(c.unicode_form_only, 0) AS unicode_form_only
FROM grid g LEFT JOIN counts c USING (version, column_name)
"""

# Key problems per label.
KEY_PROBLEMS = f"""
WITH ex AS (SELECT DISTINCT extract_label, {", ".join(_ALL)} FROM customer_extracts),
raw AS (SELECT extract_label, customer_number, count(*) AS n FROM customer_extracts GROUP BY 1, 2),
dist AS (SELECT extract_label, customer_number, count(*) AS d FROM ex GROUP BY 1, 2)
SELECT r.extract_label, 'null_key' AS violation, NULL AS customer_number, r.n AS row_count, NULL AS distinct_rows
FROM raw r WHERE r.customer_number IS NULL
UNION ALL
SELECT r.extract_label, 'conflicting_key', r.customer_number, r.n, d.d
FROM raw r JOIN dist d ON d.extract_label = r.extract_label AND d.customer_number = r.customer_number
WHERE r.customer_number IS NOT NULL AND d.d > 1
"""

# Positional tags with the rows of each version (the one-merge-per-extract load).
POSITIONAL_TAGS_WITH_ROWS = SERIES + """
SELECT a.extract_label AS tag, CAST(a.version - 1 AS INTEGER) AS seq, a.version AS snapshot_id,
       count(s.customer_number) AS rows
FROM acc a LEFT JOIN st s ON s.version = a.version
GROUP BY a.extract_label, a.version
"""
