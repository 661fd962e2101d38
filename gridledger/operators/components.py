"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the lowest hash. That removes a constant
fraction of the nodes regardless of topology, so even a long chain takes O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.scratch import materialize, scratch_scope

# Any star graph fully contracts in three iterations with one hash; reseeding would only halve it.
PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(node, other)`` edges.

    The label is an arbitrary node of the component. Nodes with only self-loops are excluded.
    """
    with scratch_scope(edges.sparkSession) as persist_result:
        edges = materialize(_deduplicate_edges(edges))
        contractions = []
        while not contractions or not edges.isEmpty():
            node_mapping = materialize(
                _contract_edges(edges, len(contractions) // PASSES_PER_HASH)
            )
            contractions.append(node_mapping)
            edges = _relabel(
                _relabel(edges, "node", node_mapping), "other", node_mapping
            )
            edges = materialize(_deduplicate_edges(edges))
        labels = contractions.pop()
        for node_mapping in reversed(contractions):
            labels = _relabel(node_mapping, "component", labels)
        return persist_result(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_edges.filter("node != other").distinct()


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other)"
    )
    return (
        edges.selectExpr("array(node, other) AS ends", f"{min_hash_node_sql} AS choice")
        .selectExpr("explode(ends) AS node", "choice")
        .groupBy("node")
        .agg(expr(f"min_by(choice, xxhash64({seed}, choice)) AS component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled_df = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled_df.withColumn(column, expr(f"coalesce(_label, {column})")).select(
        *df.columns
    )
