"""Session helpers: where stored tables live and how Python code reaches
the executors."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored layers (POIs, preclusters, exports) and lineage cuts go there, so
    every executor of a cluster can read them back.  The session must name
    it; this library never picks a machine-local folder on its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored "
            "layers with SparkContext.setCheckpointDir or the session config"
        )
    return root.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The shared folder itself (Spark adds a per-application subfolder to
    the checkpoint directory); results that must outlive an application,
    such as resumable searches, live here."""
    return storage_root(spark).rsplit("/", 1)[0]


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a stored table under the storage root."""
    return f"{storage_root(spark)}/tables/{name}"


def input_digest(spark: SparkSession, folder: str) -> str:
    """A short name for a folder's present content: its path and each table's
    size and time of change, read through Spark's own file systems."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = [f"{s.getPath().getName()}:{s.getModificationTime()}:{fs.getContentSummary(s.getPath()).getLength()}"
              for s in fs.listStatus(path)]
    return hashlib.sha1("|".join([fs.makeQualified(path).toString(), *sorted(tables)]).encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and read it back: one job, and a lost executor recomputes nothing before
    it.  (An eager ``checkpoint()`` would run the plan twice.)  Joins merge the
    result instead of sending it to the driver, however small its files are."""
    spark = df.sparkSession
    path = f"{storage_root(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path).hint("merge")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per session).

    Arrow stages call helpers from this package on the executors, which may
    not have the source tree on their path.  The package is zipped into a
    fresh temporary file on the Spark driver and shipped with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="kiez-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for fn in filenames:
                if fn.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, fn)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(path)
    _SHIPPED.add(key)
