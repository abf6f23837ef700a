"""Where jobs write their outputs when the caller gives no folder.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint folder), so that every executor sees the same
files and outputs survive the loss of any one machine.  When neither is set, a
local session uses its warehouse folder; on a cluster that is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and (master == "local" or master.startswith("local[")):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """``<checkpoint root>/relpairs/<parts...>``."""
    return "/".join([checkpoint_root(spark), "relpairs", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder ``<checkpoint root>/relpairs/<name>/<unique id>`` for one job run,
    so concurrent or repeated runs never write into each other's outputs."""
    return work_dir(spark, name, uuid.uuid4().hex)
