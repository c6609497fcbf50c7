"""Connected components of similarity graphs, which consist mostly of stars and near-cliques."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.llm.scratch import Materializer
from voltloom.operators.joins import lookup


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with the minimum id in its `component`.

    Each iteration contracts every node into the node with the lowest hash within two hops. A star
    of any size converges in one iteration, and a path of length n in O(log n) iterations.
    """
    edges = edges.select("a", "b").where(F.col("a") != F.col("b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_find_two_hop_minimum(edges, seed=len(mappings))))
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(
            contracted.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = relabel_nodes(mapping, "component", labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = lookup(labels, min_nodes, ["component"])
    return materialize(joined.select("node", F.col("smallest").alias("component")))


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unlabelled nodes unchanged."""
    labels = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = df.join(labels, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _find_two_hop_minimum(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return F.min_by(column, F.xxhash64(F.lit(seed), column))

    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("via"))
        for x in "ab"
        for y in "ab"
    ]
    adjacency = edges.select(F.inline(F.array(*pairs)))
    one_hop_min = adjacency.groupBy("via").agg(min_by_hash("node").alias("near"))
    return (
        lookup(adjacency, one_hop_min, ["via"])
        .groupBy("node")
        .agg(min_by_hash("near").alias("component"))
    )
