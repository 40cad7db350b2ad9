"""Connected components of a large undirected graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and self-loops
    do not matter. Returns ``(id, component_id)``. Alternates two contractions until
    nothing changes: each node hands its larger neighbours, then its smaller ones, to the
    smallest id next to it. The number of passes grows with the logarithm of the graph's
    size, and every aggregate combines before it shuffles, so a hub is no hot spot.
    An empty table gives an empty result; edges with a null end are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    tidy = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, mark = scratch.write(tidy), None
    while True:
        row = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == mark or row[0] == 0:
            break
        mark = tuple(row)
        # Larger neighbours of a node move to the smallest id around it.
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        following = scratch.write(small)
        scratch.drop(current)
        current = following
    return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        current.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of ``left[i]`` and ``right[i]`` in place; labels are each set's smallest index."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels[:] = jumped
