"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch directory for each (application ID, checkpoint directory) pair.
_run_dirs: dict[tuple[str, str], str] = {}
# Storage location of each DataFrame returned by ``materialize``.
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_dirs:
        run_dir = Location(spark, checkpoint_dir) / f"lexiloom-{uuid.uuid4().hex}"
        run_dir.create_temporary_folder()
        _run_dirs[run_key] = run_dir.uri
    return Location(spark, _run_dirs[run_key]) / uuid.uuid4().hex


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a temporary location for this run."""
    return (
        Location(spark, str(output_dir)) if output_dir else new_scratch_location(spark)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, truncating their lineage.

    Unlike a checkpoint, the result is columnar and has accurate size statistics. Downstream steps get
    column pruning, and Spark broadcasts the table only if it really is small. Upstream shuffle files
    are cleaned up immediately.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark)
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(location.uri)
    table = spark.read.schema(rows.schema).parquet(location.uri)
    _materialized_locations[table] = location
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` during the write, in the same Spark job.

    Metrics are observed in the job's final stage, where Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    table = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return table, Row(**observation.get)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        _materialized_locations.pop(table).remove()
