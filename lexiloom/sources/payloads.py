"""Store raw payloads as Spark VARIANT, which preserves unknown fields, and profile their nested values."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.times import utc_day
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, release
from lexiloom.runtime.session import configured
from lexiloom.sources.tables import Table

# By default, a duplicate key invalidates the whole payload. With this setting, the last occurrence is kept.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Random sentinel value that does not occur in any payload.
_END_MARKER = uuid.uuid4().hex
# Maps Spark type name prefixes to JSON type names. All other types are numbers.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_MAX_LEVELS_PER_PASS = 8


def store_payloads(feed: DataFrame, location: Location) -> DataFrame:
    """Parse each delivery's payload once into the VARIANT column ``status``, then store and return the result.

    ``status`` is null unless the payload is exactly one JSON value. Use ``variant_get`` to read its fields.
    """
    # The parser ignores trailing text, so wrap the payload in an array and check that the sentinel directly follows it.
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(f',"{_END_MARKER}"]'))
    )
    is_single_value = F.try_variant_get("pair", "$[1]", "string") == _END_MARKER
    status = F.when(is_single_value, F.variant_get("pair", "$[0]", "variant"))
    with configured(feed.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        parsed = feed.withColumn("pair", wrapped_payload).select(
            "delivery_id", "pulled_at", status.alias("status")
        )
        return Table(location).replace(parsed)


def profile_fields(statuses: DataFrame) -> DataFrame:
    """Compute ``occurrences``, ``deliveries``, ``first_seen`` and ``last_seen`` per JSON ``path`` and ``type``."""
    with _flatten_json_values(statuses) as values:
        return materialize(
            values.groupBy("path", "type").agg(
                F.count("*").alias("occurrences"),
                F.count_distinct("delivery_id").alias("deliveries"),
                F.min("pulled_at").alias("first_seen"),
                F.max("pulled_at").alias("last_seen"),
            )
        )


def store_daily_field_counts(statuses: DataFrame, location: Location) -> DataFrame:
    """Store and return the number of ``deliveries`` per ``path``, ``type`` and UTC ``day`` of ``pulled_at``."""
    with _flatten_json_values(statuses) as values:
        by_day = values.groupBy("path", "type", utc_day("pulled_at").alias("day"))
        return Table(location).replace(
            by_day.agg(F.count_distinct("delivery_id").alias("deliveries"))
        )


@contextmanager
def _flatten_json_values(statuses: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame with the ``delivery_id``, ``pulled_at``, ``path`` and ``type`` of every value at any depth.

    The DataFrame is only valid inside the ``with`` block. Objects and arrays are exploded level by level until none
    remain. Deeper levels have fewer values, so later passes process more levels at once.
    """
    roots = _add_json_type(
        statuses.withColumns({"path": F.lit("$"), "value": F.col("status")})
    )
    passes, pending, levels_per_pass = [], roots, 1
    while not passes or not pending.isEmpty():
        levels = [_explode_children(pending)]
        while len(levels) < levels_per_pass:
            levels.append(_explode_children(levels[-1]))
        exploded_levels = [
            level.withColumn("container", F.lit(None)) for level in levels[:-1]
        ]
        passes.append(materialize(reduce(DataFrame.union, exploded_levels, levels[-1])))
        pending = passes[-1].dropna(subset="container")
        levels_per_pass = min(2 * levels_per_pass, _MAX_LEVELS_PER_PASS)

    try:
        yield reduce(
            DataFrame.union, [level.drop("container") for level in (roots, *passes)]
        )
    finally:
        release(*passes)


def _explode_children(values: DataFrame) -> DataFrame:
    """Explode one nesting level, appending '.<key>' to the path for object fields and '[]' for array elements."""
    children = values.lateralJoin(
        values.sparkSession.tvf.variant_explode(F.col("container").outer())
    )
    path_segment = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    return _add_json_type(children.withColumn("path", F.concat("path", path_segment)))


def _add_json_type(values: DataFrame) -> DataFrame:
    """Replace ``value`` with its JSON ``type``, retaining objects and arrays in ``container``."""
    typed = values.withColumn("schema", F.schema_of_variant("value")).withColumn(
        "type", _json_type(F.col("schema"))
    )
    container = F.when(F.col("type").isin("object", "array"), F.col("value"))
    return typed.select(
        "delivery_id", "pulled_at", "path", "type", container.alias("container")
    )


def _json_type(schema: Column) -> Column:
    type_expr = F.when(schema.isNull(), "invalid")
    for prefix, type_name in _JSON_TYPE_NAMES.items():
        type_expr = type_expr.when(schema.startswith(prefix), type_name)
    return type_expr.otherwise("number")
