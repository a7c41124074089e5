"""Where jobs put their outputs and lineage cuts.

Everything a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and a lost executor's
work can be recomputed or re-read. Only a session with a local master and no
such setting (a laptop or a test) gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "tripflow"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local, a new folder is created and
    registered as the session's checkpoint folder. On a cluster an unset
    setting is an error: a machine-local folder would not be shared.
    """
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if conf_value:
        return conf_value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tripflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{_SUBFOLDER}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used inside iterative jobs so each round's plan stays small and a lost
    executor does not force a recomputation from the first round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
