"""Session helpers: settings, a shared work folder and file-system access.

Jobs that write intermediate or published files need a folder that every
executor can reach.  The cluster names one in ``spark.checkpoint.dir``; work
folders are made below it, one fresh folder per job run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Listing the folders of a catalogued table takes at most 200 tasks: by default each
# of up to 10,000 folders gets its own, which takes longer to start than to run.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}

# Write options for tables with a folder for each community and day.  On a local or mounted folder Hadoop
# may start a process for the permissions of every folder and file it makes.  A checksum file beside each
# file takes three more, which is most of the time of writing a small one.  Other file systems ignore this.
MANY_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not yet created)."""
    return f"{shared_root(spark)}/postlake/{name}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to Hadoop's FileSystem for renames and listings.

    Spark writes files with generated names; publishing under stable names
    and swapping folders needs the rename and listing calls of the file
    system that holds the path (local, HDFS or an object store connector).
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(
            st.getPath().toString() for st in self.fs.listStatus(self.path(p)) if st.isFile()
        )

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(
            st.getPath().toString() for st in self.fs.listStatus(self.path(p)) if st.isDirectory()
        )

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def write_text(self, p: str, text: str) -> None:
        """Write a small new file; fails if it exists."""
        out = self.fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete_own(self, p: str) -> None:
        """Delete a folder this job created itself during the current run."""
        self.fs.delete(self.path(p), True)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For intermediate results that feed several branches of a plan: the
    branches read the saved files instead of recomputing the shuffles
    behind them, and a lost executor does not send the work back to the
    start."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df, name: str):
    """Write ``df`` once as Parquet into the shared work folder and read it back.

    The same purpose as :func:`materialize`, for wide or large results:
    the files are compressed and columnar, and a later step reads only the
    columns it needs."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
