"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step reconnects nodes to the smallest node in a neighbourhood and never increases the edge count. A
path of length n converges in O(log n) steps. Neighbourhoods are reduced with an aggregate and a
join, so the edges of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from viewledger.operators.joins import lookup
from viewledger.scratch import checkpoint_as_table


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``df`` is an undirected edge list: two non-null columns of the same orderable type.
    """
    pairs_df = df.toDF("one", "other").where(col("one") != col("other"))
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df = checkpoint_as_table(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_as_table(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = lookup(edges_df, min_neighbour_df, ["low"])
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges_df, min_neighbour_df, ["high"])
    return joined_df.select(new_high, "smallest").toDF("high", "low").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
