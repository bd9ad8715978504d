"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Naming a column of an earlier ``select`` does not ensure that: a later filter can
    bring the column's whole expression back, into the functions over arrays too.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
