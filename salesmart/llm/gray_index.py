"""A hierarchical index that links 64-bit codes within a maximum Hamming distance.

Codes are sorted by Gray rank, so neighbours share most of their leading bits. Each index node stores the
``pattern`` and ``mask`` of the bits shared by all codes in its subtree. The index is self-joined from the top down.
Each node pair accumulates the Hamming distance over the bits fixed in both nodes, and is pruned with its subtrees
once that exceeds the maximum (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

The upper levels are DataFrames traversed with joins. The levels within a page of codes are traversed inside a task.

With a single tree, each page would be compared with hundreds of others in a large corpus. The index therefore builds
``max_distance + 1`` trees, each with a different bit segment rotated to the front. Matching codes agree on at least
one whole segment, so each tree can also prune on any difference in its leading segment. This limits comparisons
mostly to neighbouring pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.gray_pages import PageMatcher
from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.operators.parallelism import repartition_by_keys
from salesmart.runtime import write_scratch_table

_SIGN_BIT = -(2**63)


def gray_rank(code: Column) -> Column:
    """Return the code's position in the reflected Gray sequence, offset so that it sorts as a signed integer."""
    rank = F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda bits, shift: bits.bitwiseXOR(
            F.call_function("shiftrightunsigned", bits, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(_SIGN_BIT))


@dataclass(frozen=True)
class GrayIndex:
    """Hamming distance index with ``page_size`` codes per page and ``branches`` children per upper-level node.

    Each task compares two pages at a time.
    """

    max_distance: int
    page_size: int = 1024
    branches: int = 32

    def __post_init__(self):
        if not 0 <= self.max_distance < 64 or self.page_size < 1 or self.branches < 2:
            raise ValueError(
                "The distance must be 0 to 63, pages can't be empty, and nodes need two children."
            )

    @property
    def segment_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def links(self, codes: DataFrame) -> DataFrame:
        """Return (``node``, ``parent``) edges between the distinct ``code`` values.

        The edges form the same connected components as the full set of pairs within ``max_distance``.
        """
        pages = write_scratch_table(self.pages(codes), "pages")
        pairs = self.close_pages(pages)
        for side in ("left", "right"):
            pairs = pairs.join(
                pages.selectExpr("tree", f"node AS {side}", f"codes AS {side}_codes"),
                ["tree", side],
            )
        matcher = PageMatcher(self.max_distance, self.segment_bits)
        return repartition_by_keys(pairs, "tree", "left", "right").mapInArrow(
            matcher.link_pages, "node bigint, parent bigint"
        )

    def pages(self, codes: DataFrame) -> DataFrame:
        """Sort each ``tree``'s rotated ``codes`` in Gray order and split them into pages numbered by ``node``."""
        rotation = f"tree * {self.segment_bits}"
        rotated = codes.withColumn(
            "tree", F.explode(F.lit(list(range(self.max_distance + 1))))
        ).selectExpr(
            "tree",
            f"shiftleft(code, {rotation}) | shiftrightunsigned(code, 64 - {rotation}) AS code",
        )
        ranked = rotated.withColumn("rank", gray_rank(F.col("code")))
        numbered = add_prefix_sum(ranked, "position", F.lit(1), ["tree"], ["rank"])
        return numbered.groupBy(
            "tree", F.expr(f"position DIV {self.page_size}").alias("node")
        ).agg(
            *_shared_bits("code", "-1L"),
            F.sort_array(F.collect_list(F.struct("rank", "code"))).code.alias("codes"),
        )

    def close_pages(self, pages: DataFrame) -> DataFrame:
        """Return each ``tree``'s candidate page pairs (``left <= right``) after pruning at every index level."""
        levels = [pages.drop("codes")]
        last_node = pages.agg(F.max("node")).first()[0] or 0
        while last_node := last_node // self.branches:
            parents = levels[-1].groupBy(
                "tree", F.expr(f"node DIV {self.branches}").alias("node")
            )
            levels.append(parents.agg(*_shared_bits("pattern", "mask")))

        roots = pages.sparkSession.range(self.max_distance + 1, numPartitions=1)
        pairs = roots.selectExpr(
            "int(id) AS tree",
            "0L AS left",
            "0L AS right",
            "0L AS compared",
            "0 AS differences",
        )
        for level in reversed(levels):
            pairs = self._close_children(pairs, level)
        return pairs.select("tree", "left", "right")

    def _close_children(self, pairs: DataFrame, level: DataFrame) -> DataFrame:
        for side, child_alias in (("left", "one"), ("right", "other")):
            children = level.selectExpr(
                "tree",
                f"node DIV {self.branches} AS {side}",
                f"struct(*) AS {child_alias}",
            )
            pairs = pairs.join(children, ["tree", side])
        new_diff_bits = (
            "(one.pattern ^ other.pattern) & one.mask & other.mask & ~compared"
        )
        segment_matches = (
            F.shiftrightunsigned(F.expr(new_diff_bits), 64 - self.segment_bits) == 0
        )
        children = pairs.filter(
            F.expr("one.node <= other.node") & segment_matches
        ).selectExpr(
            "tree",
            "one.node AS left",
            "other.node AS right",
            "one.mask & other.mask AS compared",
            f"differences + bit_count({new_diff_bits}) AS differences",
        )
        return children.filter(F.col("differences") <= self.max_distance)


def _shared_bits(pattern: str, mask: str) -> tuple[Column, Column]:
    """Return the ``pattern`` and ``mask`` aggregates for the bits fixed to the same value in all children."""
    shared_mask = f"bit_and({mask}) & ~(bit_and({pattern}) ^ bit_or({pattern}))"
    return F.bit_and(pattern).alias("pattern"), F.expr(shared_mask).alias("mask")
