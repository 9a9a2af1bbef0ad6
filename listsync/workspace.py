"""Where jobs keep what they write: snapshots, staged tables, logs and
streaming checkpoints.

Everything goes below the shared folder that the session names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files. Each run takes its own new sub-folder; nothing is ever
written over a path that is being read.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is registered as the checkpoint folder too, so that
    ``DataFrame.checkpoint()`` writes there. Only a local-mode session that
    names no folder gets a fresh temporary one: every process of such a
    session shares one machine. A cluster session without
    ``spark.checkpoint.dir`` is refused, because a folder local to the driver
    is not visible to the executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and "
                               "all executors; jobs keep snapshots, logs and state there")
        conf = tempfile.mkdtemp(prefix="listsync-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/listsync/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def same_or_nested(a: str, b: str) -> bool:
    """True when one path equals or contains the other."""
    na = os.path.normpath(a.replace("file:", "", 1)).rstrip("/") + "/"
    nb = os.path.normpath(b.replace("file:", "", 1)).rstrip("/") + "/"
    return na.startswith(nb) or nb.startswith(na)
