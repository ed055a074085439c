"""Connected components of very large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); the
    component is its smallest node.

    Each pass points all larger neighbours of a node at its smallest one, then
    all smaller neighbours likewise, until the links form stars.  A node's
    neighbours are only ever reduced by ``min``, never gathered.  Null ends and
    links from a node to itself are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    links = stage.write(links, "links-0")
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        inward = inward.where("a != b").distinct()
        links = stage.write(inward, f"links-{turn}")
        stage.drop(f"links-{turn - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each entry's smallest linked entry) after linking entries ``a`` with ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
