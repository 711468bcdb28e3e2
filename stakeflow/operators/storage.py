"""Written tables: materialise and read back, replace whole partitions, track progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later queries scan the written files
    instead of recomputing the plan, and survive the loss of executors.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def read_back(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a written table with the columns and types given, partition columns included, also if it has no rows yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*["`" + c.replace("`", "``") + "`" for c in schema.names])


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` so that only the partitions it contains are replaced.

    Dynamic partition overwrite: a rerun for some epochs replaces exactly those
    epochs and leaves the others untouched, so the write is idempotent.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


class ProgressLog:
    """Which batches of a restartable job are complete and from what input, kept as a table.

    A batch is recorded only after its output is written; a batch whose output
    was written but not recorded is simply redone, which the idempotent writes
    allow. ``mark`` stands for the input a batch was made from: a batch whose
    input has another mark by now is due again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self) -> dict[int, str]:
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            return {}
        return {r.batch: r.mark for r in self.spark.read.schema("mark string, batch int").parquet(self.path).collect()}

    def record(self, marks: dict[int, str]) -> None:
        replace_partitions(self.spark.createDataFrame(list(marks.items()), "batch int, mark string"), self.path, "batch")


class RoundTables:
    """Loop state of an iterative job, written as one table per round.

    Reading a written table back gives a plan that is a plain file scan, so a
    loop of any length keeps a constant plan size and survives executor loss.
    Pinned tables (the loop's fixed inputs) stay until :meth:`close`; of the
    round tables only the last ``keep`` stay. Only folders this object wrote
    are ever removed.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root
        self.keep = keep
        self.count = 0
        self.pinned: list[str] = []
        self.rounds: list[str] = []

    def cut(self, df: DataFrame, pinned: bool = False) -> DataFrame:
        path = f"{self.root}/{'fixed' if pinned else 'round'}-{self.count:05d}"
        self.count += 1
        df.write.mode("overwrite").parquet(path)
        if pinned:
            self.pinned.append(path)
        else:
            self.rounds.append(path)
            while len(self.rounds) > self.keep:
                self._remove(self.rounds.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        for path in self.rounds[:-1] + self.pinned:
            self._remove(path)
        self.rounds = self.rounds[-1:]
        self.pinned = []

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class FoldedBatches:
    """Per-batch results of a stream, folded now and then into one base table.

    Each micro-batch writes its rows to ``{root}/batch-{id}``; a replayed batch
    overwrites the same folder, so it is counted once. Every ``fold_every``
    batches, the newest base and every batch written after it are combined by
    ``combine`` (a function from rows to rows of the same schema: a sum per
    key, a merge of changes, or the rows unchanged) into a new base named
    ``{root}/base-{last batch id}``. Readers take the newest base that
    finished writing plus the batches after it, so a stop at any point (before,
    during or after a fold) leaves the same table. Writing a batch costs the
    batch, not the table, and a read never scans more than ``fold_every``
    small batch folders. Folded folders this object wrote in this run are
    removed; ones left by an earlier run are only ignored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine, fold_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.fold_every = fold_every
        self.written: set[str] = set()

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self, prefix: str) -> dict[int, str]:
        """Folders ``{root}/{prefix}{n}`` that finished writing, by n."""
        hpath, fs = self._fs(self.root)
        if not fs.exists(hpath):
            return {}
        found = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
                path = f"{self.root}/{name}"
                marker, _ = self._fs(f"{path}/_SUCCESS")
                if fs.exists(marker):
                    found[int(name[len(prefix):])] = path
        return found

    def _layout(self) -> tuple[int, list[str]]:
        """The newest base's last batch id (-1 if none) and the folders to read."""
        bases = self._entries("base-")
        upto = max(bases) if bases else -1
        batches = [path for n, path in sorted(self._entries("batch-").items()) if n > upto]
        return upto, ([bases[upto]] if bases else []) + batches

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch-{batch_id}"
        df.write.mode("overwrite").parquet(path)
        self.written.add(path)
        # Folders of earlier runs count too, so short runs also come to fold.
        upto, _ = self._layout()
        if sum(n > upto for n in self._entries("batch-")) >= self.fold_every:
            self.fold()

    def read(self) -> DataFrame:
        _, paths = self._layout()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def fold(self) -> None:
        """Combine the newest base with later batches into a new base, then drop what it replaces."""
        upto, paths = self._layout()
        batch_ids = sorted(n for n in self._entries("batch-") if n > upto)
        if not batch_ids:
            return
        base = f"{self.root}/base-{batch_ids[-1]}"
        self.combine(self.spark.read.schema(self.schema).parquet(*paths)).write.mode("overwrite").parquet(base)
        self.written.add(base)
        for path in paths:
            if path in self.written and path != base:
                hpath, fs = self._fs(path)
                fs.delete(hpath, True)
                self.written.discard(path)
