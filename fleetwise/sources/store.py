"""A folder of Parquet tables with whole-or-nothing appends and rewrites.

Layout of one table::

    {root}/{name}/commit=N/batch=TAG/asset_kind=K/part-*.parquet   committed data
    {root}/{name}/_staging/...                                     writes in progress

A table is the sequence of its commits. An ordinary Spark write prepares a commit under
``_staging``; renaming the finished folder to the next free number commits it whole. The
rename refuses a number that is taken. So of two writers that reach for one number, one
gets it, and the other looks again: an append takes the next number, and a rewrite, which
was made from older rows, is made anew. No commit is lost either way.

A rewrite holds the whole table, and what came before it isn't read any more. The commits
before the first rewrite add to the table's seed file, if the store was opened over a
read-only folder holding ``{name}.parquet``.

Renaming a folder is atomic on HDFS and POSIX file systems. Object stores without that need
a transactional table format instead. Spark ignores folders that begin with ``_``, so a
write that died while staging is invisible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.sources.schemas import FOLDER_COLUMNS, SCHEMAS
from fleetwise.sources.tables import Tables, read_table

REWRITTEN = "rewritten"  # the tag of commits that hold the whole table

State = tuple[tuple[int, str], ...]  # (number, tag) of each commit


class ChangedMeanwhile(RuntimeError):
    """A table got new commits while its replacement was being made."""


class _FileSystem:
    """Hadoop FileSystem calls for a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def matching(self, pattern: str) -> list[str]:
        fs, p = self._fs(pattern)
        return [s.getPath().toString() for s in fs.globStatus(p) or []]

    def make(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        """Rename a folder that isn't empty to a path that must not exist yet; False if it does.

        ``FileSystem.rename`` would move the folder into an existing one, so
        this uses ``FileContext``, whose rename refuses an existing target. On a local disk
        it looks for the target first and then copies into one that came meanwhile, so there
        the system's own rename is used, which refuses a target that isn't empty."""
        fs, s = self._fs(src)
        hadoop = self._jvm.org.apache.hadoop.fs
        d = hadoop.Path(dst)
        fs.mkdirs(d.getParent())
        if fs.getScheme() == "file":
            source, target = (self._jvm.java.io.File(x.toUri().getPath()) for x in (s, d))
            if source.renameTo(target):
                return True
            if target.exists():
                return False
            raise OSError(f"can't rename {src} to {dst}")
        none = SparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        none[0] = getattr(hadoop, "Options$Rename").NONE
        try:
            hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                fs.makeQualified(s), fs.makeQualified(d), none
            )
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in str(e.java_exception):
                return False
            raise
        return True

    def delete(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.delete(p, True)


class TableStore:
    """The maintenance tables under ``root``, optionally seeded from ``seed``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = None if seed is None else seed.rstrip("/")
        self._fs = _FileSystem(spark)
        # Commits never change, so a table is read anew only after further ones.
        self._frames: dict[str, tuple[State, DataFrame]] = {}

    # -- reading ---------------------------------------------------------
    def state(self, name: str) -> State:
        """All commits of a table, in order."""
        paths = self._fs.matching(f"{self.root}/{name}/commit=*/batch=*")
        parts = (path.rsplit("/", 2)[1:] for path in paths)
        return tuple(sorted((int(n.partition("=")[2]), tag.partition("=")[2]) for n, tag in parts))

    def _read_commits(self, name: str, commits: State) -> DataFrame:
        schema, folder = SCHEMAS[name], f"{self.root}/{name}"
        if not commits:
            return self.spark.createDataFrame([], schema)
        paths = [f"{folder}/commit={n}" for n, _ in commits]
        rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        return rows.select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        state = self.state(name)
        held, rows = self._frames.get(name, (None, None))
        if held != state:
            rewrites = [i for i, (_, tag) in enumerate(state) if tag == REWRITTEN]
            rows = self._read_commits(name, state[rewrites[-1] :] if rewrites else state)
            seed = f"{self.seed}/{name}.parquet"
            if self.seed is not None and not rewrites and self._fs.exists(seed):
                rows = read_table(self.spark, seed, name).unionByName(rows) if state else read_table(self.spark, seed, name)
            self._frames[name] = (state, rows)
        return rows  # not what is kept, which another stream may have replaced by an older state

    def has_batch(self, name: str, tag: str) -> bool:
        return any(t == tag for _, t in self.state(name))

    def read_batch(self, name: str, tag: str) -> DataFrame:
        """The rows of one committed batch, as they were appended."""
        return self._read_commits(name, tuple(c for c in self.state(name) if c[1] == tag))

    def added(self, name: str, prefix: str = "") -> DataFrame:
        """Rows appended on top of the seed, whether the table was rewritten since or
        not, by batches whose tag begins with ``prefix``."""
        return self._read_commits(
            name, tuple(c for c in self.state(name) if c[1] != REWRITTEN and c[1].startswith(prefix))
        )

    def tables(self) -> Tables:
        """The current tables, each read when it is first used."""
        return Tables(self.read)

    # -- writing ---------------------------------------------------------
    def _stage(self, name: str, df: DataFrame, tag: str) -> str:
        staging = f"{self.root}/{name}/_staging/{uuid.uuid4().hex}"
        schema = SCHEMAS[name]
        writer = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write
        # Every job filters on one asset kind; partition directories let the
        # scans skip the other kind's files.
        writer = writer.partitionBy(*[c for c in FOLDER_COLUMNS if c in schema.fieldNames()])
        writer.parquet(f"{staging}/batch={tag}")
        return staging

    def _commit(self, name: str, staging: str, seen: State) -> bool:
        """Whether ``staging`` became the commit that follows those ``seen``."""
        number = seen[-1][0] + 1 if seen else 0
        return self._fs.rename(staging, f"{self.root}/{name}/commit={number}")

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Append ``df`` as one batch, committed whole or not at all.

        ``tag`` names the batch; appending a tag that is already committed
        does nothing, which makes a retried micro-batch idempotent. Returns the
        tag. ``df`` is evaluated once, by the write.
        """
        tag = tag or uuid.uuid4().hex
        if self.has_batch(name, tag):
            return tag
        staging = self._stage(name, df, tag)
        while not self._commit(name, staging, self.state(name)):
            if self.has_batch(name, tag):  # another writer was first with this batch
                self._fs.delete(staging)  # made by this call
                break
        return tag

    def append_new(self, name: str, rows: DataFrame, tag: str | None = None) -> int:
        """Append ``rows`` (already only the missing ones) as one batch and
        return how many rows the committed batch holds."""
        return self.read_batch(name, self.append(name, rows, tag)).count()

    def replace(self, name: str, df: DataFrame, seen: State) -> None:
        """Replace the whole table with ``df``, made from the table when its ``state`` was
        ``seen``; readers switch at once. If there are commits since, nothing is replaced
        and ``ChangedMeanwhile`` is raised."""
        staging = self._stage(name, df, REWRITTEN)
        if not self._commit(name, staging, seen):
            self._fs.delete(staging)  # made by this call
            raise ChangedMeanwhile(name)

    def rewrite(self, name: str, make: Callable[[], DataFrame], attempts: int = 5) -> None:
        """Replace a table by what ``make()`` gives, again if it changed meanwhile."""
        for attempt in range(attempts):
            seen = self.state(name)
            try:
                return self.replace(name, make(), seen)
            except ChangedMeanwhile:
                if attempt + 1 == attempts:
                    raise

    def reserve(self, sequence: str, count: int, first: Callable[[], int]) -> int:
        """The first of ``count`` numbers in a row that no other writer gets.

        A new sequence begins with ``first()``. Each reservation is an empty commit whose
        tag is the number that follows, so two writers can't take the same ones."""
        while True:
            seen = self.state(sequence)
            start = int(seen[-1][1]) if seen else first()
            staging = f"{self.root}/{sequence}/_staging/{uuid.uuid4().hex}"
            self._fs.make(f"{staging}/batch={start + count}")
            if self._commit(sequence, staging, seen):
                return start
            self._fs.delete(staging)  # made by this call
