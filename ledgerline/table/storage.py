"""Where ledgerline keeps the data it writes for itself.

Jobs that need a table of their own (a versioned table rebuilt from extracts,
a checkpoint that cuts a long lineage) place it under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; ledgerline never falls back to a machine-local folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MissingCheckpointDir(RuntimeError):
    pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise MissingCheckpointDir(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_dir(spark)


def stable_name(*parts: str) -> str:
    """Short deterministic folder name for a combination of inputs."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return digest


def scratch_path(spark: SparkSession, kind: str, *inputs: str, fresh: bool = False) -> str:
    """A folder under the checkpoint dir for ``kind``.

    With ``fresh=False`` the same inputs map to the same folder, so a job can
    resume or reuse what an earlier run of the same session wrote.  With
    ``fresh=True`` every call gets a new folder.
    """
    base = checkpoint_dir(spark)
    suffix = uuid.uuid4().hex[:12] if fresh else stable_name(*inputs)
    return f"{base}/ledgerline/{kind}-{suffix}"


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema: StructType) -> DataFrame:
    """A few rows of the driver as a DataFrame; unlike one made from a list, it needs no Python worker.

    A time without a zone is local time, as in a list.
    """
    columns = {
        f.name: [r[k].astimezone(dt.timezone.utc) if isinstance(r[k], dt.datetime) else r[k] for r in rows]
        for k, f in enumerate(schema.fields)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list ``path``; only the file listing is resolved."""
    try:
        spark.read.schema("value string").text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
