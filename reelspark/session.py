"""Session-level helpers: where durable intermediate data lives and how tables are versioned.

Everything the jobs persist (published tables, lineage cuts, streaming checkpoints) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder must be visible to every
executor (HDFS, S3, a shared mount); it is read from the session and never invented here, except
that a session with no such setting (a laptop or a unit test) gets a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder for this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="reelspark-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/reelspark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and return a short-lineage copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


class TableStore:
    """Versioned parquet tables under one root folder.

    Every write goes to a fresh attempt folder inside a version folder
    (``<root>/<name>/v=<version>/a=<attempt>``). A version is complete once one of its attempts
    carries Spark's ``_SUCCESS`` commit marker, so readers always see a complete table, including
    while a merge is writing the next version. The current version is the newest complete one.
    Nothing is ever overwritten or removed: a half-written attempt left by a lost job stays where
    it is and is simply never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(spark, run_folder(spark, job))

    @classmethod
    def published(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The tables kept for ``data_dir``, at the same address in every run."""
        source = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        return cls(spark, f"{checkpoint_root(spark)}/reelspark/published/{source}")

    def _complete_attempt(self, version_path: str) -> str | None:
        for attempt in list_dirs(self.spark, version_path):
            path = f"{version_path}/{attempt}"
            if attempt.startswith("a=") and path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def _complete(self, name: str) -> list[tuple[str, str]]:
        """``(version, attempt path)`` of every complete version of ``name``, oldest first."""
        base = f"{self.root}/{name}"
        out = []
        for v in list_dirs(self.spark, base):
            if v.startswith("v="):
                path = self._complete_attempt(f"{base}/{v}")
                if path is not None:
                    out.append((v, path))
        return out

    def current_path(self, name: str) -> str | None:
        done = self._complete(name)
        return done[-1][1] if done else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partitions: int | None = None,
              version: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the table as read back.

        With an explicit ``version`` (for example a micro-batch id) the write is idempotent: a
        version that is already complete is kept and read back, so replaying a batch after a
        failure is harmless. The replayed batch is still evaluated, as a stream commits the state
        of its operators only for batches that were read to the end.
        """
        version = f"v={version}" if version else f"v={time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        version_path = f"{self.root}/{name}/{version}"
        done = self._complete_attempt(version_path)
        if done is not None:
            df.write.format("noop").mode("overwrite").save()
            return self.spark.read.parquet(done)
        path = f"{version_path}/a={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df.coalesce(partitions) if partitions else df
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def merge_new_files(self, name: str, inputs: dict[str, str],
                        merge: Callable[[DataFrame | None, dict[str, DataFrame]], DataFrame],
                        context: str = "") -> DataFrame:
        """Merge the input files that ``name`` doesn't hold yet into it and return the table.

        ``inputs`` maps a name to the path of a parquet table, and ``merge`` takes the current table and
        the new rows of each input that has any. Which files a version holds is written beside it first,
        under the same version, so a run that is lost in between is repeated whole and no file counts
        twice. When a merged file has changed or gone, or ``context`` has (a digest of what else the
        table depends on), the table is built anew from all files. Readers see the last complete version
        all the while. The list has one entry per input file, like the listing of any scan.
        """
        files = {(source, path, state) for source, table in inputs.items()
                 for path, state in _data_files(self.spark, table)}
        wanted = files | {("context", context, "")}
        held: set[tuple] = set()
        versions = self._complete(name)
        if versions:
            listed = self._complete_attempt(f"{self.root}/{name}_inputs/{versions[-1][0]}")
            held = {tuple(row) for row in self.spark.read.parquet(listed).collect()} if listed else set()
        keeps = bool(held) and held <= wanted
        current = self.spark.read.parquet(versions[-1][1]) if keeps else None
        fresh = files - held if keeps else files
        if keeps and not fresh:
            return current
        batches = {source: self.spark.read.parquet(*sorted(path for s, path, _ in fresh if s == source))
                   for source in inputs if any(s == source for s, _, _ in fresh)}
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        self.write(f"{name}_inputs", self.spark.createDataFrame(
            sorted(wanted), "source string, path string, state string"), partitions=1, version=version)
        return self.write(name, merge(current, batches), version=version)

    def versions(self, name: str) -> list[str]:
        """Names of the complete versions of ``name``, oldest first."""
        return [v for v, _ in self._complete(name)]

    def latest_before(self, name: str, version: str) -> DataFrame | None:
        """The newest complete version of ``name`` older than ``version`` (None if there is none)."""
        older = [p for v, p in self._complete(name) if v < f"v={version}"]
        return self.spark.read.parquet(older[-1]) if older else None

    def read_all_versions_before(self, name: str, version: str) -> DataFrame | None:
        """Every complete version of ``name`` older than ``version``, unioned."""
        older = [p for v, p in self._complete(name) if v < f"v={version}"]
        return self.spark.read.parquet(*older) if older else None

    def read_versions_between(self, name: str, after: str | None, before: str) -> DataFrame | None:
        """Complete versions of ``name`` newer than ``after`` (None: from the first) and older than
        ``before``, unioned."""
        lo = f"v={after}" if after is not None else ""
        paths = [p for v, p in self._complete(name) if lo < v < f"v={before}"]
        return self.spark.read.parquet(*paths) if paths else None

    def read_all_versions(self, name: str) -> DataFrame | None:
        """Every complete version of ``name`` unioned (for append-only tables written per batch)."""
        paths = [p for _, p in self._complete(name)]
        return self.spark.read.parquet(*paths) if paths else None

    def path_for(self, name: str) -> str:
        path = f"{self.root}/{name}"
        return path


def saved_model_path(spark: SparkSession, folder: str) -> str | None:
    """A completely saved ML model under ``folder`` (an attempt whose metadata was committed)."""
    for attempt in list_dirs(spark, folder):
        path = f"{folder}/{attempt}"
        if attempt.startswith("a=") and path_exists(spark, f"{path}/metadata/_SUCCESS"):
            return path
    return None


def save_model(model, folder: str) -> str:
    """Save an ML model to a fresh attempt folder under ``folder`` and return its path; an
    earlier, half-written attempt is left alone and never loaded."""
    path = f"{folder.rstrip('/')}/a={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    return path


def _data_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Each data file under ``path`` with its size and modification time."""
    fs, jpath = _hadoop_fs(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found.append((st.getPath().toString(), f"{st.getLen()}:{st.getModificationTime()}"))
    return found


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times).

    Derived artefacts such as fitted models are stored under this digest, so they are reused
    while the inputs are unchanged and rebuilt as soon as any input file changes.
    """
    parts = []
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
