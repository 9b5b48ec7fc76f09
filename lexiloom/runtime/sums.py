"""Tree aggregation of a dense array over a DataFrame, used in each iteration of model fitting."""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Number of partial sums merged by each task.
FAN_IN = 32

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tree_sum(rows: DataFrame, aggregate_batch: BatchAggregator) -> np.ndarray:
    """Return the flattened sum of ``aggregate_batch`` over the Arrow batches of a materialized, non-empty DataFrame.

    Each task emits one array of doubles. These are merged by tree reduction, so only the total reaches the driver.
    """
    sums, num_partitions = (
        _sum_partitions(rows, aggregate_batch),
        rows.rdd.getNumPartitions(),
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums = _sum_partitions(
            sums.repartition(num_partitions),
            lambda batch: sum(map(np.frombuffer, batch["sum"].to_pylist())),
        )
    return sum(np.frombuffer(row["sum"]) for row in sums.collect())


def _sum_partitions(rows: DataFrame, aggregate_batch: BatchAggregator) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (aggregate_batch(batch) for batch in batches if len(batch))
        if (first := next(partial_sums, None)) is not None:
            yield pa.record_batch(
                {"sum": [sum(partial_sums, first).astype(np.float64).tobytes()]}
            )

    return rows.mapInArrow(sum_batches, "sum binary")
