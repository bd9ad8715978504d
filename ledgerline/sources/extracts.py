"""Readers for extracts, schedules and other inputs.

All readers take paths as arguments and declare their schema explicitly, so no
job pays for a schema-inference pass and a reordered file is caught instead of
silently binding columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.columns import CUSTOMER_COLUMNS, customer_schema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_state(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A text that changes when the files of the named tables do; no file is opened for it."""
    states = []
    for name in names:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{base_dir.rstrip('/')}/{name}.parquet")
        files = listed.select("path", "length", "modificationTime")
        states.append(str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]))
    return ",".join(states)


def customer_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered extract lines, with their label, file and line number."""
    return read_table(spark, base_dir, "customer_extracts")


def extract_of(rows: DataFrame, label: str, columns: Sequence[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """The full extract of ``label``: its rows over ``columns``, exact repeats once.

    The label filter is pushed into the Parquet scan; ``distinct`` collapses
    repeated lines map-side before anything is shuffled.
    """
    return rows.where(F.col("extract_label") == F.lit(label)).select(*columns).distinct()


def schedule_labels(spark: SparkSession, base_dir: str) -> list[str]:
    """Enabled extract labels in load order.

    The schedule is a small, fixed list of labels (one row per delivery
    date), so bringing it to the driver is bounded.
    """
    schedule = read_table(spark, base_dir, "load_schedule")
    rows = (
        schedule.where(F.col("enabled"))
        .select("extract_label", "load_order")
        .orderBy("load_order", "extract_label")
        .collect()
    )
    return [r["extract_label"] for r in rows]


def csv_extract_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    sep: str = "|",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read delimited extract files with one header row under an explicit schema.

    ``enforceSchema=False`` makes Spark check the header against the schema,
    so a file with reordered columns fails instead of loading shifted values.
    Each row carries the file it came from as ``source_file``.
    """
    schema = schema or customer_schema()
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df.withColumn("source_file", F.col("_metadata.file_name"))


# ``LABEL.csv`` or ``LABEL.csv/part``: the extract's path, then its label.
_EXTRACT_PATH = r"^(.*?/([^/]+)\.csv)(?:/[^/]*)?$"


def folder_extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of each extract in ``folder`` by its label, in text order; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    found = files.select(F.regexp_extract("path", _EXTRACT_PATH, 2).alias("label"), F.regexp_extract("path", _EXTRACT_PATH, 1).alias("path"))
    return {r["label"]: r["path"] for r in found.where("label != ''").distinct().orderBy("label").collect()}


def header_of(spark: SparkSession, path: str, sep: str = "|") -> list[str]:
    """The column names in the first line of an extract; only that line is read."""
    return spark.read.option("header", True).option("sep", sep).csv(path).columns


def _with_line_breaks(value: Column) -> Column:
    """Undo the escapes ``\\n``, ``\\r`` and ``\\\\``; pairs of backslashes are taken from the left."""
    pieces = F.transform(F.split(value, r"\\\\", -1), lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    # Few values hold a backslash; the others are spared the work.
    return F.when(F.contains(value, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(value)


def folder_rows(spark: SparkSession, paths: Sequence[str], schema: StructType, escaped_breaks: bool = False, sep: str = "|") -> DataFrame:
    """The rows of extracts found by ``folder_extracts``, with their ``extract_label``.

    An empty field is null and a quoted empty one is empty text; quotes inside
    quotes are doubled.  Records are single lines, so that large files can be
    split.  Senders whose values hold line breaks write them as ``\\n`` and
    ``\\r``, and a backslash as two; ``escaped_breaks`` reads them back.  A part
    file whose header differs from ``schema`` fails the job.
    """
    if not paths:
        return spark.createDataFrame([], schema).withColumn("extract_label", F.lit(None).cast("string"))
    # Spark reads quoted empty fields as null too, unless they are told apart by a text that no field can hold.
    empty = "\n"
    options = {"header": True, "sep": sep, "escape": '"', "emptyValue": empty, "enforceSchema": False, "mode": "FAILFAST"}
    rows = spark.read.schema(schema).options(**options).csv(list(paths))
    # The file's address is URL-encoded, but for the plus sign.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    values = {c: F.when(F.col(c) != empty, F.col(c)).when(F.col(c).isNotNull(), "") for c in schema.names}
    if escaped_breaks:
        values = {c: _with_line_breaks(value) for c, value in values.items()}
    return rows.select(*[value.alias(c) for c, value in values.items()], F.regexp_extract(path, _EXTRACT_PATH, 2).alias("extract_label"))
