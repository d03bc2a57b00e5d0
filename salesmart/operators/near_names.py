"""Fuzzy matching of names within an edit distance of 1, using blocking keys to avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import HotKeys, lookup_join
from salesmart.operators.parallelism import repartition_by_keys
from salesmart.runtime import materialise

# Names up to this length get one mask per character. Longer names get this many wider masks, which keeps
# the cost linear in the name length.
MASKS_PER_LENGTH = 256


def find_similar_name_pairs(
    df: DataFrame, member: str, name: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return all pairs ``member_a`` < ``member_b`` that match on ``group_cols`` and have names at most one edit apart.

    ``edit_distance`` is the minimum over the two members' names. Input columns must not be null.
    """
    members = materialise(
        df.select(
            F.col(member).alias("member"),
            F.struct(*group_cols).alias("place"),
            F.col(name).alias("name"),
        )
        .distinct()
        .withColumn("name_key", F.xxhash64("place", "name"))
    )
    left_df, right_df = (
        members.toDF(*(f"{column}_{side}" for column in members.columns))
        for side in "ab"
    )
    # Repartition one side by member first, so that a very common name doesn't generate all its pairs in one task.
    candidates = repartition_by_keys(
        lookup_join(
            left_df, _generate_candidate_pairs(members), ["name_key_a"], "inner"
        ),
        "member_a",
        "name_key_b",
    )
    return (
        lookup_join(
            candidates,
            right_df,
            ["name_key_b"],
            "inner",
            hot_keys=HotKeys.of(right_df, "name_key_b"),
        )
        .withColumn("edit_distance", F.levenshtein("name_a", "name_b", 1))
        .filter("member_a != member_b AND place_a = place_b AND edit_distance >= 0")
        .withColumns(
            {
                "member_a": F.least("member_a", "member_b"),
                "member_b": F.greatest("member_a", "member_b"),
            }
        )
        .groupBy("member_a", "member_b")
        .agg(F.min("edit_distance").alias("edit_distance"))
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return pairs of name keys that share a blocking key, plus a self-pair for each name with multiple members."""
    names = members.groupBy("name_key", "place", "name").count()
    # Spark's size estimate doesn't account for the many masks per name, so without the hint it might broadcast them.
    masks = _generate_blocking_keys(repartition_by_keys(names, "name_key")).hint(
        "merge"
    )
    candidates = (
        masks.toDF("mask", "name_key_a")
        .join(masks.toDF("mask", "name_key_b"), "mask")
        .drop("mask")
    )
    self_pairs = names.filter("count > 1").select("name_key", "name_key")
    return materialise(
        candidates.filter("name_key_a < name_key_b").union(self_pairs).distinct()
    )


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Hash each name with one segment masked at a time, both at its own length and at its length plus one.

    At the longer name's length, two names one edit apart share the prefix and suffix around the edited segment.
    """
    return (
        names.withColumn(
            "size", F.expr("explode(array(length(name), length(name) + 1))")
        )
        .withColumn("width", F.expr(f"int(ceil(size / {MASKS_PER_LENGTH}))"))
        .withColumn("start", F.expr("explode(sequence(0, size - 1, width))"))
        .selectExpr(
            "xxhash64(place, size, left(name, start), right(name, size - start - width)) AS mask",
            "name_key",
        )
    )
