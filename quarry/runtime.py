"""Shared run-time helpers: the shared work folder, lineage cuts and size checks.

Iterative jobs cut their lineage every round so that plans stay constant in size
and a lost executor only recomputes one round.  They do this with a table written
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage; only a local session may fall back to a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table (in estimated bytes) that a job will broadcast after counting it.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Where the tables that ``cut`` wrote in this run lie.
_CUT_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def work_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and return
    a fresh scan of it, dropping its lineage.

    A written table is used rather than ``checkpoint()`` because a checkpointed
    relation keeps the constraints of the plan it came from; in iterative jobs
    those compound round after round and planning time grows exponentially.
    A fresh scan starts every round from a clean plan.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _CUT_PATHS[table] = path
    return table


def number_rows(df: DataFrame) -> DataFrame:
    """Add ``_row``, a number of its own for every row, and write the table, so that later plans read the same numbers."""
    return cut(df.withColumn("_row", F.monotonically_increasing_id()))


def release(*tables: DataFrame) -> None:
    """Delete tables that ``cut`` wrote in this run and that no later plan reads.

    A loop calls it for the table of a finished round; other DataFrames are ignored.
    """
    for table in tables:
        path = _CUT_PATHS.pop(table, None)
        if path:
            spark = table.sparkSession
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def keep_by(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Keep ``rows`` on the executors, dealt by ``key`` over ``parts`` tasks and sorted by it.

    A loop that joins the same rows every round then shuffles only what ``join_kept`` joins
    to them.  The caller ends with ``unpersist``.
    """
    kept = rows.repartition(parts, key).sortWithinPartitions(key).persist()
    # Plans made before the rows are stored don't know yet how they are dealt, and would shuffle them.
    kept.count()
    return kept


def join_kept(kept: DataFrame, lookup: DataFrame, key: str, parts: int) -> DataFrame:
    """Join rows from ``keep_by`` to ``lookup``, which alone is shuffled."""
    return kept.join(lookup.repartition(parts, key).hint("merge"), key)


def task_count(rows: DataFrame, each: int = 4_000_000) -> int:
    """Tasks for ``keep_by``: one per core, or more if each would get over ``each`` rows.

    Few tasks are best for sums by another column, since every task sends a sum for each of its values.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // each + 1)


def join_unique(rows: DataFrame, lookup: DataFrame, on: str, how: str = "left", salts: int = 8) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per ``on``, without a hot task.

    ``lookup`` is repeated once per salt, so the rows of a frequent key spread
    over that many tasks.  The salt is a hash of the row, so a task that runs again
    deals its rows out alike.  Rows with a null key find no match.

    The copies grow with ``lookup`` and are many times its stored size, so they are
    always shuffled and never gathered on the driver for a broadcast.
    """
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    copies = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)]))).hint("merge")
    return rows.withColumn("_salt", spread).join(copies, [on, "_salt"], how).drop("_salt")


def save(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a fresh scan of what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that a job keeps at ``path``; without rows if none has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def claim_run(run_dir: str, rows: DataFrame, *settings) -> None:
    """Bind a run folder to its input rows and settings, so that a later call can't resume another run's rounds."""
    spark = rows.sparkSession
    sums = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    mark = repr((*sums, *settings))
    if path_exists(spark, f"{run_dir}/input/_SUCCESS"):
        if spark.read.text(f"{run_dir}/input").first()[0] != mark:
            raise ValueError(f"{run_dir} holds a run over other data or with other settings; choose a new folder")
    else:
        spark.createDataFrame([(mark,)], "value string").coalesce(1).write.mode("overwrite").text(f"{run_dir}/input")


def finished_rounds(spark: SparkSession, run_dir: str, prefix: str, last: str, at_most: int) -> int:
    """The latest round ``{prefix}=N`` up to ``at_most`` whose table ``last`` was written in full; 0 if none."""
    return max((n for n in (int(name.split("=")[1]) for name in list_dir(spark, run_dir) if name.startswith(f"{prefix}="))
                if n <= at_most and path_exists(spark, f"{run_dir}/{prefix}={n}/{last}/_SUCCESS")), default=0)


def maybe_broadcast(df: DataFrame, rows: int, bytes_per_row: int) -> DataFrame:
    """Hint a broadcast only when the counted size fits under the limit."""
    if rows * bytes_per_row <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df
