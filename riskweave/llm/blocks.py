"""Split groups whose rows must all meet into blocks, so that no task gets a whole hot group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str | list[str], spread: Column, most: int) -> DataFrame:
    """``rows`` with ``block_a``, ``block_b`` and ``own``, to be grouped by ``(key, block_a, block_b)``.

    A key with up to ``most`` rows is one block. A larger one is dealt to
    several by the hash of ``spread``, and each of its rows is sent to every
    pair of blocks that holds its ``own``. So any two rows of a key meet: in
    exactly one pair ``(a, b)`` that holds both their own blocks and nothing
    else. Keys must be of a bounded number, because their sizes are broadcast.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(spread, F.lit(7)), F.col("blocks")).cast("int")
    return (rows.join(F.broadcast(sizes), key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")})
            .drop("other", "blocks"))
