"""Resolves replies to the root post of their thread."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.operators.joins import join_lookup
from lexiloom.runtime.scratch import materialize


def find_thread_roots(posts: DataFrame, parent_col: str = "reply_to_sid") -> DataFrame:
    """Return the ``id``, ``root_id`` and ``depth`` of each reply. ``id`` must be unique in ``posts``.

    A post whose parent is null or missing is a root. Uses pointer jumping, so a chain of depth d takes
    log2(d) iterations, and only unresolved replies are rewritten. If an iteration resolves no replies,
    the remaining ones are in a cycle or descend from one, and are dropped.
    """
    replies = posts.filter(F.col(parent_col).isNotNull()).select(
        "id",
        F.col(parent_col).alias("ancestor"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("rooted"),
    )
    pending = materialize(
        join_lookup(
            replies,
            posts.select(F.col("id").alias("ancestor")),
            ["ancestor"],
            "left_semi",
        )
    )
    resolved = []
    while True:
        pointers = reduce(DataFrame.union, resolved, pending).toDF(
            "ancestor", "next", "further", "next_is_root"
        )
        updated = materialize(
            join_lookup(pending, pointers, ["ancestor"]).select(
                "id",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
                F.coalesce("next_is_root", F.lit(True)).alias("rooted"),
            )
        )
        resolved.append(updated.filter("rooted"))
        pending = updated.filter("NOT rooted")
        any_resolved, all_resolved = updated.agg(
            F.some("rooted"), F.every("rooted")
        ).first()
        if all_resolved or not any_resolved:
            return reduce(DataFrame.union, resolved).select(
                "id", F.col("ancestor").alias("root_id"), "depth"
            )
