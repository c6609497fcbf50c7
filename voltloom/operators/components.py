"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.operators.joins import lookup
from voltloom.sources.scratch import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with its `component`.

    A component is identified by one of its nodes. Each iteration merges every node into the node
    with the lowest hash among itself and its neighbours. This removes a constant fraction of the
    nodes, so the iteration count is logarithmic in the component size, even for a path graph.
    Each iteration is checkpointed.
    """
    edges = checkpointed(_simplify_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(_find_min_neighbors(edges, seed=len(mappings)))
        edges = checkpointed(
            _simplify_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup(mapping, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("end"))
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["end"].alias("component"))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
    return joined.withColumn(endpoint, F.col("component")).drop("component")
