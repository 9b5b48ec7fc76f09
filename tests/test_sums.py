import numpy as np

from lexiloom.runtime.sums import tree_sum


def test_tree_sum_collects_one_array_from_multiple_partitions(spark, monkeypatch):
    df = spark.range(100, numPartitions=5)
    collected_rows = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_rows.extend(original_collect(self)) or collected_rows,
    )
    assert tree_sum(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()])
    ).tolist() == [100, 4950]
    assert len(collected_rows) == 1
