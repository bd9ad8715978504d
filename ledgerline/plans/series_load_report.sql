-- Per enabled label of the schedule: accepted or not, version, rows after the load and
-- keys inserted / updated / deleted, computed directly from the extracts (the table after
-- version n equals the n-th accepted extract).
WITH sched AS (
    SELECT extract_label, load_order FROM load_schedule WHERE enabled
),
ex AS (
    SELECT DISTINCT extract_label, entity_id, customer_number, valid_from_date, valid_to_date,
           gender_code, last_name, first_name, birth_date, country_code, postal_code, city, street
    FROM customer_extracts
    WHERE extract_label IN (SELECT extract_label FROM sched)
),
bad AS (
    SELECT extract_label FROM ex WHERE customer_number IS NULL
    UNION
    SELECT extract_label FROM ex WHERE customer_number IS NOT NULL
    GROUP BY extract_label, customer_number HAVING count(*) > 1
),
acc AS (
    SELECT extract_label, row_number() OVER (ORDER BY load_order) AS version
    FROM sched WHERE extract_label NOT IN (SELECT extract_label FROM bad)
),
st AS (SELECT a.version, e.* FROM acc a JOIN ex e USING (extract_label)),
pairs AS (
    SELECT coalesce(n.version, o.version + 1) AS version,
           n.customer_number AS new_key, o.customer_number AS old_key,
           (n.entity_id IS DISTINCT FROM o.entity_id OR n.valid_from_date IS DISTINCT FROM o.valid_from_date
            OR n.valid_to_date IS DISTINCT FROM o.valid_to_date OR n.gender_code IS DISTINCT FROM o.gender_code
            OR n.last_name IS DISTINCT FROM o.last_name OR n.first_name IS DISTINCT FROM o.first_name
            OR n.birth_date IS DISTINCT FROM o.birth_date OR n.country_code IS DISTINCT FROM o.country_code
            OR n.postal_code IS DISTINCT FROM o.postal_code OR n.city IS DISTINCT FROM o.city
            OR n.street IS DISTINCT FROM o.street) AS changed
    FROM st n FULL OUTER JOIN st o
      ON n.customer_number = o.customer_number AND n.version = o.version + 1
),
counts AS (
    SELECT version,
           count(*) FILTER (WHERE old_key IS NULL) AS inserted,
           count(*) FILTER (WHERE new_key IS NOT NULL AND old_key IS NOT NULL AND changed) AS updated,
           count(*) FILTER (WHERE new_key IS NULL) AS deleted,
           count(*) FILTER (WHERE new_key IS NOT NULL) AS rows
    FROM pairs
    WHERE version <= (SELECT max(version) FROM acc)
    GROUP BY version
)
SELECT s.extract_label,
       a.version IS NOT NULL AS accepted,
       CAST(a.version AS BIGINT) AS version,
       CAST(CASE WHEN a.version IS NOT NULL THEN coalesce(c.rows, 0) END AS BIGINT) AS rows,
       CAST(CASE WHEN a.version IS NOT NULL THEN coalesce(c.inserted, 0) END AS BIGINT) AS inserted,
       CAST(CASE WHEN a.version IS NOT NULL THEN coalesce(c.updated, 0) END AS BIGINT) AS updated,
       CAST(CASE WHEN a.version IS NOT NULL THEN coalesce(c.deleted, 0) END AS BIGINT) AS deleted
FROM sched s
LEFT JOIN acc a USING (extract_label)
LEFT JOIN counts c ON c.version = a.version
