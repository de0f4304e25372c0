"""Connected components of a link table that no single task or driver holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import store


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("child <> parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two integer columns (a, b). Returns (child, parent), one row
    per node that is not itself the smallest of its component; an empty link
    table gives no rows.

    Two steps alternate until nothing changes: every node hangs its larger
    neighbours on its smallest neighbour, then every node hangs its smaller
    neighbours there. The number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated and stored before they are joined back: a
    node with very many neighbours is then a skewed key of a plain join, which
    adaptive execution splits over tasks.
    """
    pairs = store(_distinct_pairs(links.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))), "links")
    state = None
    while True:
        new_state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if new_state == state or not new_state[0]:
            return pairs
        state = new_state
        both = pairs.select(F.col("parent").alias("node"), F.col("child").alias("other")).union(
            pairs.select(F.col("child").alias("node"), F.col("parent").alias("other")))
        lowest = store(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")), "lowest-neighbours")
        outer = store(_distinct_pairs(both.where("other > node").join(lowest, "node").select(
            F.col("other").alias("child"), F.col("low").alias("parent"))), "links")
        lowest = store(outer.groupBy("child").agg(F.min("parent").alias("low")), "lowest-neighbours")
        inner = outer.join(lowest, "child").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        pairs = store(_distinct_pairs(inner.union(lowest.toDF("child", "parent"))), "links")
