"""Plain SQL statements of what the extract jobs return, for checking them.

Each constant computes one job's result directly from ``customer_extracts``
with joins and ``IS DISTINCT FROM``, independently of the DataFrame code.  They
are written for DuckDB and run over the Parquet tables registered as views.
"""

_COLS = [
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
_ALL = "entity_id, customer_number, " + ", ".join(_COLS[1:])
_OUT = "customer_number, " + ", ".join(_COLS)


def _pair_cte(old_label: str = "2024_05_01", new_label: str = "2024_06_01") -> str:
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COLS)
    legacy = " OR ".join(f"coalesce(a.{c} <> b.{c}, false)" for c in _COLS)
    new_cols = ", ".join(f"b.{c} AS {c}" for c in _COLS)
    return f"""
WITH a AS (SELECT DISTINCT {_ALL} FROM customer_extracts WHERE extract_label = '{old_label}'),
b AS (SELECT DISTINCT {_ALL} FROM customer_extracts WHERE extract_label = '{new_label}'),
j AS (
    SELECT coalesce(b.customer_number, a.customer_number) AS customer_number, {new_cols},
           CASE WHEN a.customer_number IS NULL THEN 'I' WHEN b.customer_number IS NULL THEN 'D' ELSE 'U' END AS cdc,
           a.customer_number IS NULL OR b.customer_number IS NULL OR ({differs}) AS changed,
           a.customer_number IS NULL OR b.customer_number IS NULL OR ({legacy}) AS changed_legacy
    FROM a FULL OUTER JOIN b ON a.customer_number = b.customer_number
),
d AS (SELECT {_OUT}, cdc FROM j WHERE changed)
"""


# Customers whose presence or row differs between the two extracts (NULL equals NULL).
CHANGES_BETWEEN_EXTRACTS = _pair_cte() + f"SELECT {_OUT}, cdc FROM d"

# The same with SQL ``<>``: a difference involving NULL does not count.
CHANGES_BETWEEN_EXTRACTS_LEGACY = _pair_cte() + f"SELECT {_OUT}, cdc FROM j WHERE changed_legacy"

# Extract A with updated keys taking their row from extract B.
EXTRACT_WITH_UPDATES = _pair_cte() + f"""
SELECT {_OUT} FROM a WHERE customer_number NOT IN (SELECT customer_number FROM d WHERE cdc = 'U')
UNION ALL
SELECT {_OUT} FROM d WHERE cdc = 'U'
"""

# Extract A plus the customers only in extract B.
EXTRACT_WITH_INSERTS = _pair_cte() + f"""
SELECT {_OUT} FROM a
UNION ALL
SELECT {_OUT} FROM d WHERE cdc = 'I'
"""

# Extract A with updates and inserts, deleted keys kept.
EXTRACT_WITH_UPSERTS = _pair_cte() + f"""
SELECT {_OUT} FROM a WHERE customer_number NOT IN (SELECT customer_number FROM d WHERE cdc = 'U')
UNION ALL
SELECT {_OUT} FROM d WHERE cdc IN ('U', 'I')
"""

# Rows of extract A whose key is also in extract B.
EXTRACT_KEYS_STILL_PRESENT = _pair_cte() + f"""
SELECT {_OUT} FROM a WHERE customer_number IN (SELECT customer_number FROM b)
"""

# Rows of extract A whose key has no delete change.
EXTRACT_WITHOUT_DELETED = _pair_cte() + f"""
SELECT {_OUT} FROM a WHERE customer_number NOT IN (SELECT customer_number FROM d WHERE cdc = 'D')
"""

# Extract B itself, exact repeats once: what applying the whole change set, or one
# synchronising merge, must produce.
NEW_EXTRACT = _pair_cte() + f"SELECT {_OUT} FROM b"
