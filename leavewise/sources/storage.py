"""Work folders and file-system helpers on any Hadoop-compatible path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment to a shared file system;
    a missing setting is an error there. A local-mode session without it uses a
    folder of its warehouse.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    sc.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/leavewise/{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for each entry of a folder; empty if it is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def join_files(spark: SparkSession, head: str, parts: list[str], path: str) -> None:
    """Write ``head`` and then the bytes of all files ``parts``, in order, to a
    new file. The bytes are streamed through a small buffer."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray(head.encode("utf-8")))
        for part in parts:
            source = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing ``dst`` if it exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dpath = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dpath.toUri(), conf)
    parent = dpath.getParent()
    fs, _ = _fs_and_path(spark, dst)
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dpath, arr)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder to a new place, whose parent is made if needed."""
    fs, target = _fs_and_path(spark, dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs_and_path(spark, src)[1], target):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return a DataFrame
    reading it, so plans that use it several times do not recompute it and
    its lineage is cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df, purpose: str):
    """Write ``df`` as Parquet into a new folder and read it back. Joined on a
    key, such a table is shuffled directly before the join, which lets adaptive
    execution split a hot key's rows over several tasks; directly above an
    aggregation it can't."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders ``<prefix>*`` of ``path`` that hold a
    ``_SUCCESS`` marker, found with one glob instead of one call per folder."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs_and_path(spark, path)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{prefix}*/_SUCCESS")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)
