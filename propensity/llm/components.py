"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from the larger id to the smaller, and the edge count never increases. After a number of iterations
roughly logarithmic in the longest path, every component converges to a star centred on its smallest id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from propensity.llm.tables import with_group_totals
from propensity.runtime import checkpoint_dataframe


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    endpoints = edges.withColumn("node", explode(array("high", "low")))
    return endpoints.withColumn("leaves", col("node") == col("high"))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(bool_or("leaves").alias("leaves"), count("*").alias("n"))
    )
    return degrees.filter("leaves AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest id among its lower endpoint and that endpoint's neighbours."""
    aggregations = {"smallest": (F.min, "low")}
    endpoints = with_group_totals(
        _explode_endpoints(edges), ["node"], aggregations, salt_by=("high", "low")
    )
    return (
        endpoints.filter("NOT leaves")
        .select("high", col("smallest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    edges_with_min = with_group_totals(
        edges, ["high"], {"smallest": (F.min, "low")}, salt_by=("low",)
    )
    return edges_with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` of a two-column edge list to ``component_id``, its component's smallest id."""
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = checkpoint_dataframe(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")
