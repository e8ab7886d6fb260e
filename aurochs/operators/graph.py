"""Weighted trip graph between areas: transition weights, an undamped
power-iteration rank, the origin x destination matrix and area comparisons.

The iteration is a join of the (small, reused) edge table with the current
scores followed by a sum per destination; lineage is cut with reliable
checkpoints every few steps so a long run neither grows its plan nor depends
on recomputing early steps after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurochs.session import checkpoint_root

SRC, DST, TRIPS = "pickup_community_area", "dropoff_community_area", "trips"


def complete_trips(trips: DataFrame) -> DataFrame:
    """Trip rows with both areas and a trip count."""
    return trips.where(F.col(SRC).isNotNull() & F.col(DST).isNotNull() & F.col(TRIPS).isNotNull())


def transition_weights(trips: DataFrame) -> DataFrame:
    """``(src, dst, trips, p)``: parallel rows summed, each origin's weights
    scaled to total 1."""
    edges = (complete_trips(trips)
             .groupBy(F.col(SRC).alias("src"), F.col(DST).alias("dst"))
             .agg(F.sum(TRIPS).alias("trips")))
    out_total = F.sum("trips").over(Window.partitionBy("src"))
    return edges.withColumn("p", F.when(out_total != 0, F.col("trips") / out_total))


def observe_trip_totals(trips: DataFrame):
    """Attach an observation gathering, as a side result of the edge job, the
    trip total of every row with a count, the number of rows read and the trip
    total of the rows that form edges."""
    from pyspark.sql import Observation
    obs = Observation("trip_totals")
    complete = F.col(SRC).isNotNull() & F.col(DST).isNotNull()
    observed = trips.observe(
        obs,
        F.coalesce(F.sum(TRIPS), F.lit(0)).cast("long").alias("total_trips"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(complete, F.col(TRIPS))), F.lit(0)).cast("long").alias("edge_trips"))
    return observed, obs


def materialized_edges(trips: DataFrame):
    """Transition weights written once to the checkpoint folder, with the
    observed trip totals of that same pass."""
    checkpoint_root(trips.sparkSession)
    observed, obs = observe_trip_totals(trips)
    edges = transition_weights(observed).checkpoint(eager=True)
    return edges, obs.get


def rank_iterations(edges: DataFrame, start: float, steps: int = 6,
                    checkpoint_every: int = 3) -> list[DataFrame]:
    """Scores ``(node, score)`` after 0..steps updates, every node starting at
    ``start``; ``score'(v) = sum over (u, v) of p(u, v) * score(u)``, no damping."""
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct())
    scores = nodes.select("node", F.lit(start).cast("double").alias("score"))
    out = [scores]
    for step in range(1, steps + 1):
        flow = (edges.join(scores, edges.src == scores.node)
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("p") * F.col("score")).alias("score")))
        scores = (nodes.join(flow, "node", "left")
                  .select("node", F.coalesce("score", F.lit(0.0)).alias("score")))
        if checkpoint_every and step % checkpoint_every == 0:
            scores = scores.checkpoint(eager=True)
        out.append(scores)
    return out


def _ranked(trips: DataFrame, steps: int) -> list[DataFrame]:
    """Scores after each step, starting at one part of all trips.  The total comes
    from the stored edges, which a rerun task can't count twice."""
    edges, _ = materialized_edges(trips)
    total = edges.agg(F.sum("trips")).first()[0]
    return rank_iterations(edges, 1.0 / total if total else 0.0, steps)


def traffic_rank_steps(trips: DataFrame, steps: int = 6) -> DataFrame:
    """``(node, step, score)`` for the start and each update."""
    iters = _ranked(trips, steps)
    parts = [s.select("node", F.lit(i).cast("int").alias("step"), "score") for i, s in enumerate(iters)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def traffic_rank(trips: DataFrame, steps: int = 6) -> DataFrame:
    """``(node, score, rank)`` after ``steps`` updates; node 0 (a placeholder
    area) is dropped, ranks run 1..n by score, ties by node.  The node set is
    the set of areas, a small fixed domain, so one ordered window ranks it."""
    final = _ranked(trips, steps)[-1].where(F.col("node") != 0)
    order = Window.orderBy(F.col("score").desc(), F.col("node"))
    return final.withColumn("rank", F.row_number().over(order).cast("int"))


def flow_matrix(trips: DataFrame, areas: DataFrame, area: str = "area") -> DataFrame:
    """Dense origin x destination matrix in long form over the area table's
    nodes: ``log10`` of summed trips, null where none (or not positive).

    The output is n x n by definition; n is the size of the (fixed) area
    lookup, so the pair grid is generated from its node list."""
    nodes = areas.where(F.col(area).isNotNull()).agg(
        F.array_sort(F.collect_set(F.col(area))).alias("_nodes"))
    grid = (nodes.select(F.explode("_nodes").alias("pickup_area"), "_nodes")
            .select("pickup_area", F.explode("_nodes").alias("dropoff_area")))
    sums = (complete_trips(trips)
            .groupBy(F.col(SRC).alias("pickup_area"), F.col(DST).alias("dropoff_area"))
            .agg(F.sum(TRIPS).alias("_t")))
    return (grid.join(sums, ["pickup_area", "dropoff_area"], "left")
            .select("pickup_area", "dropoff_area",
                    F.when(F.col("_t") > 0, F.log10("_t")).alias("log_trips")))


def rank_vs_index(areas: DataFrame, ranks: DataFrame) -> DataFrame:
    """Area attributes beside the area's rank and ``1 / hardship``."""
    a = areas.where(F.col("area").isNotNull())
    return (a.join(ranks, a.area == ranks.node, "left")
            .select("area", "name", "hardship", "income", "score", "rank",
                    F.when(F.col("hardship") != 0, 1.0 / F.col("hardship")).alias("inverse_hardship")))


def damped_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-6) -> DataFrame:
    """``(node, n_in, score)`` for every distinct ``node``: the share of time that
    a visitor spends there who follows a random link with probability
    ``damping`` and else, or where there is no link, goes to any node.

    ``links(src, dst)`` count once each and only between nodes.  Scores sum to 1.
    Steps are repeated until every score is within ``tolerance``, relatively, of
    the solution: what is still to come is at most ``damping / (1 - damping)``
    times the last change, and no score is below ``(1 - damping) / n``."""
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    known = (links.select("src", "dst").distinct().join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
             .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    n_out = known.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share"))
    edges = known.join(n_out, "src").checkpoint(eager=True)
    n_in = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n_in"))
    # A score is what flows in along links and an equal part of the rest.
    step = nodes.join(n_in, "node", "left").select(
        "node", F.coalesce("n_in", F.lit(0)).alias("n_in"), F.lit(0.0).alias("flow"))
    total, change = 0.0, 1.0
    while n and change * damping / (1 - damping) > tolerance * (1 - damping) / n:
        score = F.col("flow") + (1 - total) / n
        flow = (edges.join(step.select(F.col("node").alias("src"), score.alias("score")), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("flow")))
        step = (step.withColumnRenamed("flow", "last").join(flow, "node", "left")
                .select("node", "n_in", "last", F.coalesce("flow", F.lit(0.0)).alias("flow")).checkpoint(eager=True))
        before, (total, moved) = total, step.agg(F.sum("flow"), F.sum(F.abs(F.col("flow") - F.col("last")))).first()
        step, change = step.drop("last"), moved + abs(total - before)
    return step.select("node", "n_in", (F.col("flow") + (1 - total) / max(n, 1)).alias("score"))
