"""Build change data capture (CDC) feeds that represent table changes as deleted and inserted row images.

A feed has the table's columns, ``action`` (``DELETE`` or ``INSERT``) and ``is_update``. An update is a ``DELETE`` of
the before image and an ``INSERT`` of the after image, both flagged. Applying a feed to the old table gives the new one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.ordering import repeat_rows
from tallywharf.operators.skew import lookup_join


def build_feed_from_images(
    images_df: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Build a change feed from ``before`` and ``after`` structs, each null if the row didn't exist at that point.

    ``leading_cols`` precede the image's columns in the output.
    """
    unpivot_expr = "inline(array(struct('DELETE' AS action, before AS image), struct('INSERT' AS action, after AS image)))"
    changed_df = images_df.filter("NOT before <=> after")
    actions_df = changed_df.select(
        *leading_cols,
        F.expr(unpivot_expr),
        F.expr("before IS NOT NULL AND after IS NOT NULL AS is_update")
    )
    return actions_df.filter("image IS NOT NULL").select(
        *leading_cols, "image.*", "action", "is_update"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the change feed between two snapshots, comparing only ``key`` and ``columns``.

    Keys may be duplicated or null: a row whose count changes by n produces n feed rows. ``is_update`` marks the rows
    of a non-null key that has both deletes and inserts.
    """
    signed_df = old_df.select(key, *columns, F.lit(-1).alias("_gain")).union(
        new_df.select(key, *columns, F.lit(1))
    )
    net_changes_df = (
        signed_df.groupBy(key, *columns)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain <> 0")
    )
    is_update = F.isnotnull(key) & F.expr("min(_gain) < 0 AND max(_gain) > 0")
    flagged_df = lookup_join(
        net_changes_df,
        net_changes_df.groupBy(key).agg(is_update.alias("is_update")),
        [key],
    )
    action = F.expr("IF(_gain < 0, 'DELETE', 'INSERT') AS action")
    return repeat_rows(
        flagged_df.select(
            key, *columns, action, "is_update", F.abs("_gain").alias("_copies")
        ),
        "_copies",
    )
