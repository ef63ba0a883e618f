"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import shared_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: point the neighbours of each node at its smallest neighbour.

    With ``larger_only`` each node passes its smallest neighbour to its larger neighbours;
    otherwise to its smaller neighbours and itself.  Both keep the components as they are.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link, ``root`` being the smallest of its component.

    ``links`` has two columns of one ordered type.  Links from a node to itself and repeated
    links change nothing; rows with a NULL end are left out.  The links shrink to one star per
    component in a number of steps that grows with the logarithm of the longest path, and each
    step is checkpointed.  A node that many others link to is met as partial minima and by a
    join that adaptive execution can split.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    current = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
                          ).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
                                   ).distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                            ).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        current = _to_smallest(_to_smallest(current, True), False).checkpoint()
