"""Session helpers: where jobs keep their tables, checkpoints and stream state.

Every job that writes intermediate tables, keyed tables or streaming checkpoints
puts them under one shared root.  On a cluster that root is the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS or
an object store).  Only a local session without that setting gets a fresh
temporary folder of its own, which is then also registered as the session's
checkpoint directory so ``DataFrame.checkpoint()`` lands next to it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, reading it from the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their state"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="keyfold-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh table under the work root and reads it back.

    Jobs that run several actions over an expensive lineage (decoded messages)
    read this table instead of recomputing it; it also cuts the lineage, so a
    lost executor does not recompute the decoding.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
