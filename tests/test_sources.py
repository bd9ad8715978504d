"""Delimited extract files and the anonymiser, on small invented inputs."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from support import rows_of
from ledgerline.functions.columns import CUSTOMER_COLUMNS
from ledgerline.sources.extracts import csv_extract_scan


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    return path


def test_pipe_delimited_crlf_utf8_series(spark):
    # Invented customers; the values are made up for the test.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "|".join(CUSTOMER_COLUMNS)
    row = "3293|100000001|2020-01-01|9999-12-31|F|Müller|Jörg|1980-02-03|DE|10115|Köln|Straße 1"
    p1 = write(folder, "2024_01_01.csv", f"{header}\r\n{row}\r\n")
    p2 = write(folder, "2024_02_01.csv", f"{header}\r\n{row.replace('Straße 1', 'Weg 2')}")
    df = csv_extract_scan(spark, [p1, p2])
    got = rows_of(df, ["source_file", "last_name", "street"])
    assert got == [("2024_01_01.csv", "Müller", "Straße 1"), ("2024_02_01.csv", "Müller", "Weg 2")]


def test_reordered_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    swapped = CUSTOMER_COLUMNS[:5] + ["first_name", "last_name"] + CUSTOMER_COLUMNS[7:]
    path = write(folder, "bad.csv", "|".join(swapped) + "\r\n" + "|".join(["x"] * 12) + "\r\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        csv_extract_scan(spark, path).collect()
