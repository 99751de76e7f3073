"""Small file-system helpers on the Hadoop FileSystem of the session.

They work on any path Spark can read (local, HDFS, object stores) and are used
for commit markers, atomic publishing of job outputs and scratch folders.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; ``dst`` must not exist. Returns True on success."""
    fs, hsrc = _path(spark, src)
    _, hdst = _path(spark, dst)
    if fs.exists(hdst):
        return False
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``; it appears complete or not at all.

    The text is written to a temporary name beside it and renamed into place;
    fails if ``path`` already exists.
    """
    fs, hpath = _path(spark, path)
    _, htmp = _path(spark, f"{path}.tmp-{uuid.uuid4().hex}")
    stream = fs.create(htmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(htmp, hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under ``path``: names, sizes and modification times.

    Two readings of unchanged input give the same value; any rewritten file
    changes it.
    """
    fs, hpath = _path(spark, path)
    digest = hashlib.sha1(path.encode("utf-8"))
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    for entry in sorted(entries):
        digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:16]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: directories as they are, a single file as a glob."""
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``), because a
    machine-local folder is not visible to other executors. Only a local-mode
    session without one gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = current.get() if current.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="follownet-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder (HDFS or object store) "
        "for intermediate tables and checkpoints"
    )


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the scratch root for one run of ``purpose``."""
    return f"{scratch_root(spark)}/follownet/{purpose}/{uuid.uuid4().hex}"
