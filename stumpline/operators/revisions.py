"""Delivery-level diff between stored match documents and their corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stumpline.operators.deliveries import deliveries, raw_innings
from stumpline.schema import DELIVERY_KEY, DELIVERY_SCHEMA

_COMPARED = [
    name for name in DELIVERY_SCHEMA.names if name not in (*DELIVERY_KEY, "meta_date")
]


def revision_changes(
    existing: DataFrame, corrected: DataFrame, ids: DataFrame
) -> DataFrame:
    """Diff existing and corrected documents by delivery key, for the matches in ``ids``.

    ``change`` is 'added', 'removed' or 'changed'. ``fields`` lists the columns whose distinct
    values differ, so duplicate rows have no effect. ``old_total`` and ``new_total`` are the
    maximum ``total`` for the key in each version.
    """

    def tag_deliveries(documents: DataFrame, is_new: bool) -> DataFrame:
        balls = deliveries(raw_innings(documents.join(ids, "id", "left_semi")))
        return balls.select(
            *DELIVERY_KEY, struct(*_COMPARED).alias("row"), lit(is_new).alias("is_new")
        )

    def get_name_if_changed(name: str) -> Column:
        old, new = (
            sort_array(array_distinct(f"{side}.{name}")) for side in ("old", "new")
        )
        return when(old != new, name)

    versions_by_key = (
        tag_deliveries(existing, False)
        .union(tag_deliveries(corrected, True))
        .groupBy(*DELIVERY_KEY)
        .agg(
            collect_set(when(~col("is_new"), col("row"))).alias("old"),
            collect_set(when(col("is_new"), col("row"))).alias("new"),
        )
    )
    change_type = when(size("old") == 0, "added").when(size("new") == 0, "removed")
    changes = versions_by_key.filter(col("old") != col("new")).select(
        *DELIVERY_KEY,
        change_type.otherwise("changed").alias("change"),
        array_compact(array(*map(get_name_if_changed, _COMPARED))).alias("fields"),
        array_max("old.total").alias("old_total"),
        array_max("new.total").alias("new_total"),
    )
    return changes.filter(size("fields") > 0)
