"""Where built tables live: staging under the checkpoint folder, the stored
retention table with its CSV copy, and single-file CSV exports.

Stored tables are written as versions: every build writes a new folder
``<root>/<kind>/build-<utc time>-<id>`` and readers take the newest complete
one (Spark's ``_SUCCESS`` marker present).  A finished build therefore replaces
the previous one for every reader at once, a stopped build is never seen, and
nothing the library did not create in the same run is ever deleted.  File
system calls go through Hadoop's ``FileSystem`` so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from keepwell.sources.schemas import RETENTION, RETENTION_NAMES

PARQUET = "parquet"
CSV = "csv"
EMPTY = "\x00empty"
CSV_TEXT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# ---------------------------------------------------------------------------
# file system helpers (Hadoop FileSystem through the JVM)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system."""
    fs, ps = _fs(spark, src)
    _, pd = _fs(spark, dst)
    if not fs.rename(ps, pd):
        raise OSError(f"could not move {src} to {dst}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this process created itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def bytes_in(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files under a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def files_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())


# ---------------------------------------------------------------------------
# scratch space


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                           "(e.g. on HDFS or an object store) before building tables")
    return d.rstrip("/")


def new_version_name() -> str:
    """A fresh, time-ordered version folder name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"build-{stamp}-{uuid.uuid4().hex[:8]}"


def stage(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate result under the checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the file, it does not re-run the
    whole upstream job) and lets several consumers share one computation.
    """
    path = f"{work_root(spark)}/keepwell-stage/{name}/{new_version_name()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------------------
# the stored retention table


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder under ``root`` (None when there is none)."""
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("build-") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


STATE = "state"


def write_state(spark: SparkSession, daily: DataFrame, table_dir: str, version: str) -> DataFrame:
    """Store the daily transaction grain of a build under its version and read it back.

    It is written before the table, which is derived from it; an incremental refresh
    starts from it.
    """
    path = f"{table_dir}/{STATE}/{version}"
    daily.write.mode("errorifexists").parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def write_retention(spark: SparkSession, r: DataFrame, table_dir: str, with_csv: bool = True,
                    version: str | None = None) -> dict:
    """Store R as a new version partitioned by status, plus a CSV copy with a header."""
    version = version or new_version_name()
    out = {}
    pq = f"{table_dir}/{PARQUET}/{version}"
    r.select(RETENTION_NAMES).write.mode("errorifexists").partitionBy("customer_status").parquet(pq)
    out["parquet"] = pq
    if with_csv:
        stored = read_retention_parquet(spark, pq)
        cp = f"{table_dir}/{CSV}/{version}"
        write_csv(stored, cp)
        out["csv"] = cp
    return out


def write_parts(spark: SparkSession, df: DataFrame, table_dir: str, by: str) -> DataFrame:
    """Add the rows of ``df`` to a table partitioned by ``by`` as a new version; returns these rows as stored."""
    path = f"{table_dir}/{new_version_name()}"
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def read_parts(spark: SparkSession, table_dir: str, by: str, schema) -> DataFrame | None:
    """The whole table of ``write_parts``: each partition from the newest complete version that has it, so a
    rerun replaces what it wrote before.  None without any version."""
    seen, out = set(), None
    for name in reversed(list_dirs(spark, table_dir)):
        path = f"{table_dir}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            continue
        new = {d.partition("=")[2] for d in list_dirs(spark, path) if d.startswith(f"{by}=")} - seen
        seen |= new
        if new or out is None:
            part = spark.read.schema(schema).parquet(path).filter(F.col(by).cast("string").isin(*new) if new else F.lit(False))
            out = part if out is None else out.unionByName(part)
    return out if out is None else out.select(schema.fieldNames())


# ---------------------------------------------------------------------------
# tables that change by buckets of holders

BUCKETS = 64  # fixed for tables that have been changed already
ROWS, RECORD = "rows", "record"
_RECORD = "version string, as_of timestamp_ntz, bucket int"


def holder_bucket() -> Column:
    """Bucket of a row's holder."""
    return F.pmod(F.xxhash64("holder_id"), F.lit(BUCKETS)).cast("int")


def changed_buckets(new: DataFrame, old: DataFrame) -> list[int]:
    """Buckets in which two tables with equal columns hold different rows, told by counts and sums of row hashes."""
    def sums(df: DataFrame, name: str) -> DataFrame:
        marks = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*new.columns).cast("decimal(20,0)")))
        return df.select(new.columns).groupBy(holder_bucket().alias("bucket")).agg(marks.alias(name))

    both = sums(new, "new").join(sums(old, "old"), "bucket", "full")
    return sorted(r[0] for r in both.filter(~F.col("new").eqNullSafe(F.col("old"))).select("bucket").collect())


class BucketTable:
    """A stored table whose rows are replaced bucket by bucket, a bucket being a fixed share of the holders.

    The newest full build under ``base_root`` is its base.  A change rewrites whole
    buckets: their rows go to a folder of their own, and a record written last says
    which buckets it replaced.  Readers take every bucket from the newest change that
    replaced it and the rest from the base, so the files of untouched buckets stay as they
    are, and a change that was stopped halfway is never seen.  A later full build starts anew.
    """

    def __init__(self, spark: SparkSession, base_root: str):
        self.spark, self.root = spark, f"{base_root}-changes"
        self.base = latest_version(spark, base_root)
        since = self.base.rpartition("/")[2] if self.base else ""
        records = [f"{self.root}/{v}/{RECORD}" for v in list_dirs(spark, self.root) if v > since]
        records = [r for r in records if path_exists(spark, f"{r}/_SUCCESS")]
        #: (version, moment, replaced buckets) of every complete change, newest first
        self.changes: list[tuple[str, dt.datetime, set[int]]] = []
        if records:
            found: dict[str, tuple[dt.datetime, set[int]]] = {}
            for r in spark.read.schema(_RECORD).parquet(*records).collect():
                found.setdefault(r["version"], (r["as_of"], set()))[1].add(r["bucket"])
            self.changes = [(v, moment, b - {None}) for v, (moment, b) in sorted(found.items(), reverse=True)]

    def rows(self, schema=None) -> DataFrame:
        """All rows as they stand now."""
        if self.base is None:
            raise FileNotFoundError(f"no complete build under {self.root.removesuffix('-changes')}")
        schema = schema or self.spark.read.parquet(self.base).schema
        columns, seen, parts = schema.fieldNames(), set(), []
        for version, _, replaced in self.changes:
            if replaced - seen and path_exists(self.spark, f"{self.root}/{version}/{ROWS}/_SUCCESS"):
                rows = self.spark.read.schema(StructType([*schema, StructField("bucket", IntegerType())])).parquet(f"{self.root}/{version}/{ROWS}")
                parts.append((rows if replaced.isdisjoint(seen) else rows.filter(~F.col("bucket").isin(*(replaced & seen)))).select(columns))
            seen |= replaced
        if len(seen) < BUCKETS:
            base = self.spark.read.schema(schema).parquet(self.base).select(columns)
            parts.append(base.filter(~holder_bucket().isin(*seen)) if seen else base)
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def replace(self, rows: DataFrame, replaced: list[int], as_of: dt.datetime, partition_by: list[str] | None = None) -> None:
        """Let ``rows`` stand for everything in the buckets ``replaced``; rows of other buckets are left out."""
        version = new_version_name()
        if replaced:
            (rows.withColumn("bucket", holder_bucket()).filter(F.col("bucket").isin(*replaced)).repartition(BUCKETS, "bucket")
             .write.partitionBy("bucket", *(partition_by or [])).parquet(f"{self.root}/{version}/{ROWS}"))
        record = self.spark.createDataFrame([(version, as_of, b) for b in replaced or [None]], _RECORD)
        record.coalesce(1).write.parquet(f"{self.root}/{version}/{RECORD}")
        self.changes.insert(0, (version, as_of, set(replaced)))


# ---------------------------------------------------------------------------
# reading and writing the table

def read_retention_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored retention table version with its declared schema."""
    return spark.read.schema(RETENTION).parquet(path).select(RETENTION_NAMES)


def read_retention_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV copy with the declared schema; 'None' in exit_type stays text."""
    return read_csv(spark, path, RETENTION).select(RETENTION_NAMES)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what ``write_csv`` wrote: quotes, line breaks, outer blanks and empty texts are kept."""
    df = (spark.read.schema(schema).options(**CSV_TEXT).option("multiLine", True).option("mode", "FAILFAST")
          .option("emptyValue", EMPTY).csv(path))  # else Spark reads "" as null
    return df.select([F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`")
                      for c, kind in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header line, UTF-8, no index column; texts keep their outer blanks."""
    df.write.mode("errorifexists").options(**CSV_TEXT).csv(path)


def load_retention(spark: SparkSession, table_dir: str, view_name: str | None = "customers") -> DataFrame:
    """Open the stored retention table, falling back to its CSV copy.

    Raises ``FileNotFoundError`` naming both looked-up locations when neither
    holds a complete build.  The rows are registered as a temp view for ad-hoc
    SQL when ``view_name`` is given.
    """
    table = BucketTable(spark, f"{table_dir}/{PARQUET}")
    if table.base is not None:
        df = table.rows(RETENTION).select(RETENTION_NAMES)
    else:
        cp = latest_version(spark, f"{table_dir}/{CSV}")
        if cp is None:
            raise FileNotFoundError(
                f"no retention table found: neither {table_dir}/{PARQUET} nor {table_dir}/{CSV} "
                "holds a complete build; run the build first")
        df = read_retention_csv(spark, cp)
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def export_single_csv(spark: SparkSession, df: DataFrame, out_dir: str, file_name: str) -> str:
    """Write a small, already-capped result as one UTF-8 CSV file ``out_dir/file_name``.

    The rows go through one task (``coalesce(1)``), which is only meant for
    display-sized results such as the capped call list.
    """
    scratch = f"{out_dir}/_tmp-{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", True).option("encoding", "UTF-8").csv(scratch)
    parts = [f for f in files_in(spark, scratch) if f.startswith("part-")]
    target = f"{out_dir}/{file_name}"
    if path_exists(spark, target):
        delete_own(spark, scratch)
        raise FileExistsError(f"{target} already exists")
    rename(spark, f"{scratch}/{parts[0]}", target)
    delete_own(spark, scratch)
    # a checksumming local file system moves the part file's .crc side file along with it
    side = f"{out_dir}/.{file_name}.crc"
    if path_exists(spark, side):
        delete_own(spark, side)
    return target
