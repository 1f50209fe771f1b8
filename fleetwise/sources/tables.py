"""Loading the maintenance tables with declared schemas.

``load_tables`` returns a ``Tables`` bundle that loads a table when it is first
used. No data is read until an action runs, so Catalyst prunes columns and pushes
filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.kinds import DOCUMENT_EVENT_TYPE, AssetKind
from fleetwise.sources.schemas import KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


class KeyViolation(ValueError):
    """A table key is null or repeated where the jobs need it unique."""


def check_schema(actual, declared, where: str, ordered: bool = True) -> None:
    """Fail unless ``actual`` has the declared column names and types (in
    order, unless ``ordered`` is False, as for partitioned directories)."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if not ordered:
        got, want = sorted(got, key=lambda x: x[0]), sorted(want, key=lambda x: x[0])
    if got != want:
        raise SchemaMismatch(
            f"{where}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )


def _files_without(spark: SparkSession, files: list[str], columns: list[str]) -> list[tuple[str, str]]:
    """(file, column) for each of ``columns`` that a Parquet file lacks. Only footers are
    read, many at a time and without a Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet
    only_schema = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def lacking(file: str) -> list[tuple[str, str]]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        footer = parquet.hadoop.ParquetFileReader.readFooter(conf, path, only_schema)
        schema = footer.getFileMetaData().getSchema()
        return [(file, c) for c in columns if not schema.containsField(c)]

    with ThreadPool(16) as pool:
        return [x for found in pool.imap(lacking, files) for x in found]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema, failing on mismatch.

    One job merges the schemas of all files, so that a wrong type or an unknown column in
    any of them is found; a file that lacks a column is found by its footer. The data is
    then scanned with the declared schema, so no type is ever inferred."""
    declared = SCHEMAS[name]
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e.java_exception):
            raise
        raise SchemaMismatch(f"{path}: {e}") from e
    check_schema(found.schema, declared, path, ordered=False)
    files = found.inputFiles()
    lacking = _files_without(spark, files, declared.fieldNames()) if len(files) > 1 else []
    if lacking:
        raise SchemaMismatch(f"{path}: columns missing from files: {lacking[:5]}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The inputs of the maintenance jobs, one DataFrame per table, as attributes.

    ``load`` gives a table by name when it is first used; ``frames`` are given at once."""

    def __init__(self, load: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        self._load, self._frames = load, frames

    def __getattr__(self, name: str) -> DataFrame:
        if name not in KEYS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def assets(self, kind: AssetKind) -> DataFrame:
        """Assets of one kind as (asset_id, type_code, serial_no)."""
        return self.table(kind.asset_table).select(
            F.col(kind.id_column).alias("asset_id"), "type_code", "serial_no"
        )

    def requests(self, kind: AssetKind) -> DataFrame:
        return self.table(kind.requests_table)

    def document_events(self, kind: AssetKind | None = None) -> DataFrame:
        """Natural keys (asset_kind, asset_id, docno_i) of DO events.

        Not deduplicated: existence tests use semi and anti joins, which are
        indifferent to repeated keys.
        """
        ev = self.maintenance_event.where(F.col("event_type") == DOCUMENT_EVENT_TYPE)
        if kind is not None:
            ev = ev.where(F.col("asset_kind") == kind.code)
        return ev.select("asset_kind", "asset_id", "docno_i")

    def rules(self, kind: AssetKind | None = None) -> DataFrame:
        r = self.effectivity
        if kind is not None:
            r = r.where(F.col("asset_kind") == kind.code)
        return r.select(
            "effectivity_id", "docno_i", "asset_kind", "type_code", "serial_from", "serial_to"
        )

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return Tables(self.table, **frames)


TABLE_NAMES = tuple(KEYS)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The input tables ``{root}/{name}.parquet``, each loaded when it is first used."""
    root = root.rstrip("/")
    return Tables(lambda name: read_table(spark, f"{root}/{name}.parquet", name))


def key_problems(t: Tables, names=TABLE_NAMES) -> DataFrame:
    """Null and repeated keys per table, as (table_name, problem, keys, rows).

    One partial aggregation per table over its key columns only (the scans
    read nothing else): null keys group together, so the same per-key counts
    give both the null-key rows and the repeated keys, and a hot key value is
    combined map-side before the shuffle.
    """
    parts = []
    for name in names:
        cols = KEYS[name]
        df = t.table(name)
        if name == "maintenance_event":
            df = df.where(F.col("event_type") == DOCUMENT_EVENT_TYPE)
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", any_null)
        summary = per_key.agg(
            F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("null_rows"),
            F.count(F.when(~F.col("has_null") & (F.col("n") > 1), 1)).alias("repeated_keys"),
            F.sum(F.when(~F.col("has_null") & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("repeated_rows"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        F.struct(
                            F.lit("null_key").alias("problem"),
                            F.col("null_rows").cast("long").alias("keys"),
                            F.col("null_rows").cast("long").alias("rows"),
                        ),
                        F.struct(
                            F.lit("repeated_key").alias("problem"),
                            F.col("repeated_keys").cast("long").alias("keys"),
                            F.col("repeated_rows").cast("long").alias("rows"),
                        ),
                    )
                ).alias("p"),
            ).select("table_name", "p.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("keys") > 0)


# Tables whose key the jobs need unique: a repeated document, asset or rule
# would multiply event and mapping rows. Requests, events and mappings may
# repeat keys; the jobs collapse them.
UNIQUE_KEYED = ("maintenance_document", "effectivity", "aircraft", "component")


def check_keys(t: Tables) -> None:
    """Fail when a catalog or fleet table has a null or repeated key."""
    bad = key_problems(t, UNIQUE_KEYED).collect()
    if bad:
        raise KeyViolation("; ".join(f"{r.table_name}: {r.problem} x{r.keys}" for r in bad))
