"""Roots and depths in a forest of parent links, by pointer doubling.

Every round doubles how far each node looks up its chain of parents, so a chain of a
million nodes takes twenty rounds. A node is finished once it has reached a root, and
only unfinished nodes take part in the next round's join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import stored


def forest_roots(nodes: DataFrame) -> DataFrame:
    """Root of every node and its distance from it: ``id``, ``root``, ``depth``.

    ``nodes`` has unique ``id`` and ``parent``, which is null for a root. A parent that is
    no node counts as null. Where parents run in a circle, the smallest id of the circle
    is a root. Each round is stored, so a lost executor repeats one round at most.
    """
    ids = nodes.select(F.col("id").alias("parent"), F.col("id").alias("to"))
    up = nodes.select("id", "parent").join(ids, "parent", "left")
    # `least` is the smallest id met after leaving a node. Only the smallest node of a circle meets itself as that.
    state = stored(up.select("id", "to", F.col("to").alias("parent"), F.col("to").alias("least"), F.lit(1).cast("bigint").alias("steps"))
                   .select("id", F.coalesce("to", "id").alias("to"), "parent", "least",
                           F.when(F.col("to").isNull(), 0).otherwise(F.col("steps")).alias("steps"),
                           F.col("to").isNull().alias("done")), "forest")
    reach, circles_cut = 1, False
    while True:
        open_nodes, circles = state.where("NOT done").agg(F.count(F.lit(1)), F.count_if(F.col("least") == F.col("id"))).first()
        if not open_nodes:
            return state.select("id", F.col("to").alias("root"), F.col("steps").cast("int").alias("depth"))
        if not circles_cut and reach >= open_nodes:  # all nodes of a circle are open, so every circle has been run through
            circles_cut = True
            if circles:
                state = _cut_circles(state)
        state = stored(_double(state), "forest")
        reach *= 2


def _cut_circles(state: DataFrame) -> DataFrame:
    """Make the smallest node of each circle a root, and let all open nodes start again from their parents."""
    is_root = ~F.col("done") & (F.col("least") == F.col("id"))
    again = ~F.col("done")
    return stored(state.select(
        "id", F.when(is_root, F.col("id")).when(again, F.col("parent")).otherwise(F.col("to")).alias("to"), "parent", "least",
        F.when(is_root, 0).when(again, 1).otherwise(F.col("steps")).alias("steps"), (F.col("done") | is_root).alias("done")), "forest")


def _double(state: DataFrame) -> DataFrame:
    """Let every open node look up as far again, from where it has come."""
    ahead = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("least").alias("next_least"),
                         F.col("steps").alias("next_steps"), F.col("done").alias("next_done"))
    moved = state.where("NOT done").join(ahead, "to").select(
        "id", F.col("next").alias("to"), "parent", F.least("least", "next_least").alias("least"),
        (F.col("steps") + F.col("next_steps")).alias("steps"), F.col("next_done").alias("done"))
    return state.where("done").unionByName(moved)
