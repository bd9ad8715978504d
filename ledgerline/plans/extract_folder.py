"""Load a folder of full customer extracts: one ``LABEL.csv`` for each delivery.

``LABEL.csv`` is a file or a folder of part files.  The labels come from these
names, so there is no schedule to keep.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, customer_schema
from ledgerline.plans.customer_series import customer_table, load_report
from ledgerline.sources.extracts import folder_extracts, folder_rows, header_of
from ledgerline.table.evolving import EvolvingTable


def load_extract_folder(spark: SparkSession, folder: str, table_path: str, escaped_breaks: bool = False) -> DataFrame:
    """Reset the versioned customer table at ``table_path`` and load every extract of ``folder`` in label order.

    One row per label, as ``load_extract_series`` reports it.  An extract whose
    header is not the twelve customer columns in order is rejected, as is one
    with unusable keys.  ``escaped_breaks`` is explained at ``folder_rows``.
    """
    paths = folder_extracts(spark, folder)
    refuse = {label: "wrong header" for label, path in paths.items() if header_of(spark, path) != CUSTOMER_COLUMNS}
    rows = folder_rows(spark, [path for label, path in paths.items() if label not in refuse], customer_schema(), escaped_breaks)
    table = customer_table(spark, table_path).reset()
    return load_report(spark, table.load_series(rows, list(paths), refuse=refuse))


def load_changing_folder(spark: SparkSession, folder: str, table_path: str, escaped_breaks: bool = False) -> DataFrame:
    """Load every extract of ``folder`` in label order, each with the columns its header names.

    The result is that of ``EvolvingTable.report``; a repeated call loads what is new.
    A header names each column once.
    """
    paths = folder_extracts(spark, folder)
    headers = {label: header_of(spark, path) for label, path in paths.items()}
    deliveries = []
    for columns, some in groupby(paths, headers.get):
        labels, schema = list(some), StructType([StructField(c, StringType()) for c in columns])
        deliveries.append((folder_rows(spark, [paths[x] for x in labels], schema, escaped_breaks), labels))
    return EvolvingTable(spark, table_path, [CUSTOMER_KEY]).load(deliveries)
