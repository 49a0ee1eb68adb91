"""Session helpers: the shared workspace folder, shipping this package to
executors, and reading named tables from a folder of Parquet files."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Applications (SparkContexts) this process has already shipped the package to.
_SHIPPED: set = set()


def workspace(spark: SparkSession) -> str:
    """Return the shared folder where jobs write tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; it must be visible to
    every executor.  Only a local-mode session without that setting gets a
    private scratch folder, which is then also set as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        base = conf_dir
    else:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="commentflow-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared workspace."""
    return f"{workspace(spark)}/commentflow/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``commentflow`` importable in executor Python workers.

    The session may be created elsewhere (a notebook, a scheduler), so the
    package is zipped once per application and added with ``addPyFile``;
    every session of that application then shares it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="commentflow-pkg-")
    zip_path = os.path.join(out_dir, "commentflow.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_below(spark: SparkSession, root: str, path: Column) -> Column:
    """The part of a file's ``path`` below the folder ``root``."""
    p, fs = _fs(spark, root)
    folder = fs.makeQualified(p).toUri().getRawPath().rstrip("/") + "/"
    return F.substring(path, F.locate(folder, path) + len(folder), F.length(path))


def committed_versions(spark: SparkSession, root: str, name: str = "version") -> list:
    """Names ``<name>=<value>`` of sub-folders of ``root`` whose write
    committed (a ``_SUCCESS`` marker exists), sorted by value text."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        folder = st.getPath().getName()
        if st.isDirectory() and folder.startswith(name + "="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(folder.split("=", 1)[1])
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
