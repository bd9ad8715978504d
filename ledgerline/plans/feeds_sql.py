"""Plain SQL statements for the landing-area, change-batch and key-check jobs.

Written for DuckDB over the Parquet tables registered as views.
"""

_CDC = "upper(regexp_replace(cdc, '^\\s+|\\s+$', '', 'g'))"
_EVENT_COLUMNS = (
    "change_id, batch_label, emitted_at, cdc, entity_id, customer_number, valid_from_date, valid_to_date, "
    "gender_code, last_name, first_name, birth_date, country_code, postal_code, city, street"
)

# One row per event id with the normalised change code and its copies.
UNIQUE_EVENTS = f"""
SELECT change_id, batch_label, emitted_at, {_CDC} AS cdc, entity_id, customer_number, valid_from_date,
       valid_to_date, gender_code, last_name, first_name, birth_date, country_code, postal_code, city, street,
       count(*) AS copies
FROM change_batches
GROUP BY {_EVENT_COLUMNS}
"""

# Events per batch and normalised kind.
EVENTS_PER_BATCH_AND_KIND = f"""
WITH e AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM change_batches)
SELECT batch_label,
       CASE WHEN {_CDC} IN ('I', 'U', 'D') THEN {_CDC} ELSE 'INVALID' END AS kind,
       count(*) AS events, count(DISTINCT customer_number) AS keys,
       count(*) FILTER (WHERE entity_id = '5120') AS hot_entity_events,
       min(emitted_at) AS first_emitted_at, max(emitted_at) AS last_emitted_at
FROM e GROUP BY 1, 2
"""

# Late events per batch.
LATE_EVENTS_PER_BATCH = f"""
WITH e AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM change_batches),
b AS (SELECT batch_label, max(emitted_at) AS m FROM e GROUP BY 1),
c AS (SELECT b1.batch_label, (SELECT max(b2.m) FROM b b2 WHERE b2.batch_label < b1.batch_label) AS cutoff FROM b b1)
SELECT e.batch_label, count(*) AS events,
       count(*) FILTER (WHERE e.emitted_at < c.cutoff) AS late_events,
       coalesce(max(CASE WHEN e.emitted_at < c.cutoff
                         THEN (epoch_us(c.cutoff) - epoch_us(e.emitted_at)) // 1000000 END), 0) AS max_lateness_seconds,
       count(DISTINCT e.customer_number) AS keys
FROM e JOIN c USING (batch_label) GROUP BY 1
"""

# Each delivered file once, with redeliveries, lateness and load position.
FILE_DELIVERIES = """
WITH f AS (
    SELECT file_name, any_value(extract_label) AS extract_label, count(DISTINCT received_at) AS deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM extract_manifest GROUP BY 1
)
SELECT f.*,
       coalesce(f.first_received_at > (SELECT min(g.first_received_at) FROM f g WHERE g.extract_label > f.extract_label), false) AS late,
       row_number() OVER (ORDER BY extract_label, file_name) AS load_order
FROM f
"""

# Declared against actual line counts per file.
FILE_RECONCILIATION = """
WITH d AS (SELECT file_name, arg_max(declared_rows, received_at) AS declared_rows FROM extract_manifest GROUP BY 1),
a AS (SELECT source_file AS file_name, count(*) AS actual_rows FROM customer_extracts GROUP BY 1)
SELECT coalesce(d.file_name, a.file_name) AS file_name, d.declared_rows, a.actual_rows,
       CASE WHEN d.file_name IS NULL THEN 'missing_notice' WHEN a.file_name IS NULL THEN 'missing_file'
            WHEN d.declared_rows = a.actual_rows THEN 'match' ELSE 'count_mismatch' END AS status
FROM d FULL OUTER JOIN a ON d.file_name = a.file_name
"""

# Repeated composite keys of lineitem.
LINEITEM_REPEATED_KEYS = """
WITH r AS (SELECT DISTINCT * FROM lineitem),
n AS (SELECT l_orderkey, l_linenumber, count(*) AS row_count FROM lineitem GROUP BY 1, 2),
d AS (SELECT l_orderkey, l_linenumber, count(*) AS distinct_rows FROM r GROUP BY 1, 2)
SELECT n.l_orderkey, n.l_linenumber, n.row_count, d.distinct_rows
FROM n JOIN d ON n.l_orderkey = d.l_orderkey AND n.l_linenumber IS NOT DISTINCT FROM d.l_linenumber
WHERE n.row_count > 1
"""
