"""Where jobs keep intermediate and output data: the cluster's shared checkpoint folder.

Lineage is cut by reliable checkpoints or written tables in the folder named by
``spark.checkpoint.dir``, which every executor can reach.  Only a local session without
that setting gets a fresh temporary folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

#: The folders that this process staged tables in, by the DataFrame that reads them.
_STAGED: dict[int, tuple[weakref.ref, str]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, set to a new local folder only in local mode."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="starloom-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable checkpoints write into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, under the shared folder; never reused."""
    return f"{shared_dir(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a reliable checkpoint, fixing its partitions and order.

    Later steps may run several jobs over the result (counting, then writing); the
    checkpoint makes them all see identical partitions, and a lost executor re-reads the
    checkpoint instead of recomputing a nondeterministic plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Write options for tables whose single rows take megabytes.  Parquet keeps a row group in
#: memory and looks at its size only after 100 rows, which then are hundreds of megabytes.
LARGE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.page.size.row.check.min": 1,
}


#: Write options for tables of ordered numbers, which then take a few bits a row instead of 8 bytes.
ORDERED_ROWS = {"parquet.writer.version": "v2"}


def stage_parquet(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared folder and read it back.

    Later passes then read only the columns they need, and a lost executor re-reads the
    table instead of recomputing the plan that made it.  ``options`` are those of the writer.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.options(**(options or {})).parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[id(staged)] = (weakref.ref(staged, lambda _, key=id(staged): _STAGED.pop(key, None)), path)
    return staged


def discard(staged: DataFrame) -> None:
    """Delete the files behind a DataFrame that ``stage_parquet`` returned in this process.

    Nothing that is still to be computed may read them.  Any other DataFrame is left alone.
    """
    found = _STAGED.pop(id(staged), None)
    if found is None or found[0]() is not staged:
        return
    spark = staged.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(found[1])
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
