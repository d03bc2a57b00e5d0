"""Balanced label propagation: partition a graph into evenly sized shards with a small edge cut.

In each pass, a node proposes a move to the shard that holds most of its neighbours. Moves between two shards are
accepted, best first, as long as they offset each other or the target has free capacity (Ugander and Backstrom,
"Balanced Label Propagation for Partitioning Massive Graphs", 2013). The driver collects only one number per shard.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.operators.joins import HotKeys, lookup_join
from salesmart.runtime import write_scratch_table, working_tables


def partition_graph(
    nodes: DataFrame, links: DataFrame, num_shards: int, max_passes: int = 10
) -> DataFrame:
    """Assign a ``shard`` to each row with a unique ``node`` and positive ``size``. ``links`` is a two-column edge list.

    Linked nodes start in random shards and move until no move has a gain or ``max_passes`` is reached. Isolated nodes
    then fill the remaining capacity. No shard exceeds the mean shard size by more than the size of the largest node.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    total_size, mean_size = nodes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()
    both_directions = F.expr("stack(2, one, other, other, one) AS (node, neighbour)")
    with working_tables(nodes.sparkSession, "propagation") as materialise:
        edges = materialise(
            links.toDF("one", "other")
            .filter("one != other")
            .select(both_directions)
            .distinct()
        )
        graph = _Graph(
            edges,
            HotKeys.of(edges, "node"),
            num_shards,
            -(-total_size // num_shards),
            materialise,
        )
        linked_nodes = nodes.join(edges.select("node").distinct(), "node")
        initial_shard = F.pmod(F.xxhash64("node"), F.lit(num_shards)).cast("int")
        assignments = materialise(
            linked_nodes.select(
                "node",
                "size",
                initial_shard.alias("shard"),
                F.lit(False).alias("was_refused"),
            )
        )
        for _ in range(max_passes):
            proposals = materialise(graph.wishes(assignments))
            if proposals.isEmpty():
                break
            assignments = materialise(
                graph.moved(
                    assignments, materialise(graph.without_conflicts(proposals))
                )
            )

        assignments = graph.within_capacity(assignments.drop("was_refused"))
        unassigned = materialise(
            nodes.select("node", "size").join(assignments, "node", "left_anti")
        )
        return write_scratch_table(
            graph.filled(assignments, unassigned, mean_size), "shards"
        )


@dataclass(frozen=True)
class _Graph:
    """``edges`` holds each link in both directions. Assignments have the columns ``node``, ``size`` and ``shard``."""

    edges: DataFrame
    hubs: HotKeys
    shards: int
    capacity: int
    store: Callable[[DataFrame], DataFrame]

    def wishes(self, assignments: DataFrame) -> DataFrame:
        """Propose a move, with its ``gain``, for each node with more neighbours in a ``target`` shard than in its own.

        A node whose move was just rejected skips one pass, so that its neighbours can move to its shard instead.
        """
        labels = assignments.selectExpr("node AS neighbour", "shard AS target")
        neighbour_counts = (
            self._with_neighbours(self.edges, labels).groupBy("node", "target").count()
        )
        candidates = (
            assignments.filter("NOT was_refused")
            .join(neighbour_counts, "node")
            .groupBy("node", "size", "shard")
        )
        # Break ties by hash to spread them evenly across shards.
        best = F.max(F.struct("count", F.hash("node", "target"), "target"))
        local_count = F.sum(
            F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
        )
        return candidates.agg(
            best.target.alias("target"), (best["count"] - local_count).alias("gain")
        ).filter("gain > 0")

    def without_conflicts(self, proposals: DataFrame) -> DataFrame:
        """Defer the lower-gain move when a node would leave the shard that its neighbour is moving to.

        The remaining moves can't reduce each other's gain, so every pass lowers the edge cut without oscillating.
        """
        proposal_edges = lookup_join(
            self.edges, proposals, ["node"], "inner", hot_keys=self.hubs
        )
        pairs = self._with_neighbours(
            proposal_edges,
            proposals.selectExpr("node AS neighbour", "struct(*) AS rival"),
        )
        deferred = pairs.filter(
            "(rival.shard = target OR rival.target = shard)"
            " AND (rival.gain > gain OR rival.gain = gain AND neighbour < node)"
        )
        return proposals.join(deferred.select("node").distinct(), "node", "left_anti")

    def moved(self, assignments: DataFrame, proposals: DataFrame) -> DataFrame:
        free_capacity = self._room(assignments)
        if all(
            requested <= free
            for requested, free in zip(self._sizes(proposals, "target"), free_capacity)
        ):
            decisions = proposals.withColumn("is_granted", F.lit(True))
        else:
            decisions = self._under_quotas(proposals, free_capacity)
        return assignments.join(
            decisions.select("node", "target", "is_granted"), "node", "left"
        ).selectExpr(
            "node",
            "size",
            "IF(is_granted, target, shard) AS shard",
            "is_granted <=> false AS was_refused",
        )

    def within_capacity(self, assignments: DataFrame) -> DataFrame:
        """Evict nodes that overflow a shard's capacity. Random initialisation and uneven swaps can leave a few."""
        if max(self._sizes(assignments, "shard")) <= self.capacity:
            return assignments
        with_offsets = add_prefix_sum(assignments, "below", "size", ["shard"], ["node"])
        return self.store(
            with_offsets.filter(F.col("below") + F.col("size") <= self.capacity).drop(
                "below"
            )
        )

    def filled(
        self, assignments: DataFrame, unassigned: DataFrame, mean_size: float
    ) -> DataFrame:
        """Distribute unassigned nodes in proportion to free capacity: large first, then small to balance the load."""
        unassigned = unassigned.withColumn("is_small", F.col("size") <= mean_size)
        with_offsets = self.store(
            add_prefix_sum(
                unassigned, "below", "size", ["is_small"], [F.xxhash64("node"), "node"]
            )
        )
        for is_small, group_size in sorted(
            with_offsets.groupBy("is_small").sum("size").collect()
        ):
            free_capacity = self._room(assignments)
            boundaries = [
                group_size * cumulative / sum(free_capacity)
                for cumulative in accumulate(free_capacity[:-1])
            ]
            preceding_boundaries = F.filter(
                F.lit(boundaries).cast("array<double>"),
                lambda end: end < F.col("below") + F.col("size") / 2,
            )
            new_assignments = with_offsets.filter(F.col("is_small") == is_small).select(
                "node", "size", F.size(preceding_boundaries).alias("shard")
            )
            assignments = assignments.unionByName(new_assignments)
        return assignments

    def _under_quotas(
        self, proposals: DataFrame, free_capacity: Sequence[int]
    ) -> DataFrame:
        """Accept moves up to a quota: shard pairs swap equal sizes, and any excess shares the target's free capacity."""
        flows = proposals.groupBy("shard", "target").agg(F.sum("size").alias("wanted"))
        pair_window = Window.partitionBy(
            F.least("shard", "target"), F.greatest("shard", "target")
        )
        swap_size = F.when(
            F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
        ).otherwise(0)
        flows = flows.withColumn("swapped", swap_size).withColumn(
            "beyond", F.col("wanted") - F.col("swapped")
        )
        excess_share = F.zeroifnull(
            F.try_divide("beyond", F.sum("beyond").over(Window.partitionBy("target")))
        )
        quota = F.col("swapped") + excess_share * F.get(
            F.lit(list(free_capacity)), "target"
        )

        priority_order = [(F.col("gain") / F.col("size")).desc(), "node"]
        ranked = add_prefix_sum(
            proposals, "ahead", "size", ["shard", "target"], priority_order
        )
        quotas = self.store(flows.select("shard", "target", quota.alias("quota")))
        with_quotas = lookup_join(
            ranked,
            quotas,
            ["shard", "target"],
            hot_keys=HotKeys.of(proposals, "shard", "target"),
        )
        return with_quotas.withColumn(
            "is_granted", F.col("ahead") + F.col("size") <= F.col("quota")
        )

    def _with_neighbours(self, edges: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(
            edges, lookup, ["neighbour"], "inner", hot_keys=self.hubs.named("neighbour")
        )

    def _room(self, assignments: DataFrame) -> list[int]:
        return [
            max(0, self.capacity - load) for load in self._sizes(assignments, "shard")
        ]

    def _sizes(self, nodes: DataFrame, shard_column: str) -> list[int]:
        totals = dict(nodes.groupBy(shard_column).sum("size").collect())
        return [totals.get(shard_id, 0) for shard_id in range(self.shards)]
