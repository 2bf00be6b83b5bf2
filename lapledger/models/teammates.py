"""Group drivers by the connected components of the teammate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from lapledger.operators.joins import join_on
from lapledger.sources.scratch import materialize, create_scratch_folder


def find_teammate_groups(drivers: DataFrame) -> DataFrame:
    """Return each driver number with its ``group_id`` (the group's minimum) and ``group_size``.

    Drivers are teammates if they share a team in a session. Each gets an edge only to the smallest
    driver number in that line-up, which yields the same components as connecting all pairs.
    """
    lineup_keys = ["session_key", "team_name"]
    with_team = drivers.where("team_name IS NOT NULL")
    min_numbers = with_team.groupBy(*lineup_keys).agg(
        F.min("driver_number").alias("low")
    )
    edges = join_on(with_team, min_numbers, lineup_keys).selectExpr(
        "driver_number AS high", "low"
    )
    components = connected_components(edges.where("high > low"))
    members = (
        drivers.select("driver_number")
        .distinct()
        .join(
            components.withColumnRenamed("high", "driver_number"),
            "driver_number",
            "left",
        )
        .select("driver_number", coalesce("low", "driver_number").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_on(members, group_sizes, ["group_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``high`` to a smaller ``low`` until each targets its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    polylogarithmic regardless of graph diameter. Each iteration is checkpointed to the shared
    scratch directory.
    """
    spark, previous_dir = edges.sparkSession, None
    edges = edges.distinct()
    while True:
        checkpoint_dir = create_scratch_folder(spark, "links")
        edges = materialize(edges, checkpoint_dir)
        if previous_dir is not None:
            previous_dir.discard()
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))
        previous_dir = checkpoint_dir


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its ``low`` node, if that is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    with_min = join_on(edges, min_neighbours, ["low"], "left")
    return with_min.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min = join_on(edges, _find_min_neighbours(edges), ["high"])
    return with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: a node with an outgoing edge has no other edges."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
        .groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
