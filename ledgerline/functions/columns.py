"""Column-level building blocks shared by the operators.

Everything here returns ``pyspark.sql.Column`` expressions, so the work stays
inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The twelve columns of a customer extract, in file order.
CUSTOMER_COLUMNS = [
    "entity_id",
    "customer_number",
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
CUSTOMER_KEY = "customer_number"

# Columns of the customer table as reports show them: key first.
CUSTOMER_OUTPUT_COLUMNS = [CUSTOMER_KEY] + [c for c in CUSTOMER_COLUMNS if c != CUSTOMER_KEY]

# Change codes of a change set and change types of a change feed.
INSERT, UPDATE, DELETE = "I", "U", "D"
FEED_INSERT, FEED_DELETE = "INSERT", "DELETE"

# Business time that means "open-ended".
OPEN_ENDED_DATE = "9999-12-31"


def customer_schema() -> StructType:
    """Explicit reader schema: twelve nullable strings, no inference."""
    return StructType([StructField(c, StringType(), True) for c in CUSTOMER_COLUMNS])


def any_of(conditions: Sequence[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: Sequence[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def values_differ(left: Column, right: Column, null_safe: bool = True) -> Column:
    """True when two values differ.

    ``null_safe=True`` treats NULL as a value: NULL vs 'x' differs, NULL vs NULL
    does not.  ``null_safe=False`` is SQL's ``<>``: any NULL makes the
    comparison unknown, which counts as "not changed".
    """
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def rows_differ(left: str, right: str, columns: Sequence[str], null_safe: bool = True) -> Column:
    """True when struct/alias ``left`` and ``right`` differ in any of ``columns``."""
    return any_of(
        [values_differ(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe) for c in columns]
    )


def any_null(columns: Sequence[str]) -> Column:
    return any_of([F.col(c).isNull() for c in columns])


def array_literal(values: Sequence, kind: str) -> Column:
    """``values`` as one constant of the array type ``kind``, however many there are."""
    return F.from_json(F.lit(json.dumps(list(values))), kind)


def positions(versions: Sequence[int], last: int) -> Callable[[Column], Column]:
    """How many of the sorted ``versions`` lie before a version from 1 to ``last``; all of them for null."""
    before = array_literal([bisect_left(versions, v) for v in range(last + 1)], "array<int>")
    return lambda version: F.coalesce(F.get(before, version.cast("int")), F.lit(len(versions)))


def label_to_tag_py(label: str) -> str:
    """Tag name of an extract label: hyphens become underscores."""
    return label.replace("-", "_")


def normalized_cdc(raw: Column) -> Column:
    """Change code trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
