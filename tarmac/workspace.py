"""Where jobs write their intermediate and published tables.

Jobs that publish tables or keep streaming state write under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor and a restarted driver
see the same files. Each call gets a fresh sub-folder, so runs never collide.

Only a local session may lack that setting; it then gets a fresh temporary folder on
the single machine it runs on. A cluster session without it is an error, because a
machine-local folder would not survive losing that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

#: Folders handed out by :func:`fresh_dir` since this program started.
_FRESH: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; see the module docstring."""
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tarmac-")
    spark.conf.set(CHECKPOINT_DIR, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<shared>/tarmac/<name>/<unique id>`` (not created)."""
    path = f"{shared_dir(spark)}/tarmac/{name}/{uuid.uuid4().hex}"
    _FRESH.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of :func:`fresh_dir` that nothing reads any more.

    Any other path is refused, so no data is deleted that this program didn't write.
    """
    if path not in _FRESH:
        raise ValueError(f"{path} wasn't made by this program")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _FRESH.remove(path)
