"""What came before an event, without sorting all events of a user in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: list[str], order: list[str], carried: list[str],
                  name: str = "previous") -> DataFrame:
    """Add the struct ``name`` with the ``carried`` columns of the row before, per ``keys``.

    Rows are ordered by ``day`` and then ``order``, which must tell the rows of
    a day apart. Each day is sorted on its own; only the last row of each day
    meets those of the other days, so a busy account is spread over its days.
    The first row of all has null.
    """
    own = F.struct(*carried)
    within = Window.partitionBy(*keys, "day").orderBy(*order)
    last = (rows.groupBy(*keys, "day").agg(F.max_by(own, F.struct(*order)).alias("_last"))
            .withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("day"))).drop("_last"))
    return (rows.withColumn(name, F.lag(own).over(within)).join(last, [*keys, "day"])
            .withColumn(name, F.coalesce(name, "_before")).drop("_before"))
