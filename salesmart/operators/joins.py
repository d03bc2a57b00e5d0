"""Skew-aware joins from a large DataFrame to a lookup table, where one key may account for many of the rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.groups import commonest_values
from salesmart.operators.parallelism import estimate_size_bytes, get_shuffle_partitions
from salesmart.runtime import write_scratch_table
from salesmart.schemas import quoted

# Maximum number of keys to salt. No key beyond this limit can account for more than 0.1% of the rows.
HOT_KEY_LIMIT = 1000

# Salted keys are hash-partitioned, so with too few buckets some partitions would get several times their share.
_MIN_SALT_BUCKETS = 128

# Floating-point sums may differ in their last bits when a task is retried, so they can't be used to derive a salt.
_DETERMINISTIC_TYPES = {"string", "int", "bigint", "date", "timestamp_ntz"}


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a set of key columns. Detection is lazy: it runs once, and only if a join needs it."""

    columns: Sequence[str]
    find_hashes: Callable[[], list[int]]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "HotKeys":
        return cls.of_each(df, [columns])[0]

    @classmethod
    def of_each(cls, df: DataFrame, keys: Sequence[Sequence[str]]) -> list["HotKeys"]:
        """Return one instance per key, all sharing a single detection pass over ``df``."""
        get_hashes = cache(lambda: _find_hot_key_hashes(df, keys))
        return [
            cls(columns, lambda index=index: get_hashes()[index])
            for index, columns in enumerate(keys)
        ]

    def named(self, *columns: str) -> "HotKeys":
        """Return a copy that applies the same hot keys to different column names."""
        return replace(self, columns=columns)

    def test(self) -> Column | None:
        """Return a predicate matching rows with a hot key, or None if there are no hot keys."""
        hash_literals = ", ".join(f"{value}L" for value in self.find_hashes())
        return (
            F.expr(f"{_key_hash(self.columns)} IN ({hash_literals})")
            if hash_literals
            else None
        )


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def measured(aggregated_df: DataFrame) -> DataFrame:
    """Materialise an aggregate to get accurate size statistics before a join, unless it can already be broadcast.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side unnecessarily.
    """
    if can_broadcast(aggregated_df):
        return aggregated_df
    return write_scratch_table(aggregated_df, "measured")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table on shared key columns: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Broadcasts the table if it is small enough, and otherwise falls back to :func:`salted_join`.

    With ``null_safe``, null keys match each other. Detecting hot keys takes an extra pass over ``df``;
    supply ``hot_keys``, for some or all of the join keys, if they can be computed from a cheaper DataFrame.
    """
    if can_broadcast(table):
        return _join(df, F.broadcast(table), keys, how, null_safe)
    return salted_join(df, table, keys, how, null_safe=null_safe, hot_keys=hot_keys)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but without a broadcast hint.

    Rows with hot keys are salted across all shuffle partitions, and only the matching lookup rows are replicated.
    """
    is_hot = (hot_keys or HotKeys.of(df, *keys)).test()
    if is_hot is None:
        return _join(df, table, keys, how, null_safe)

    num_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_SALT_BUCKETS)
    # The partition id spreads out duplicate rows and, unlike a random number, is stable across task retries.
    deterministic_cols = [
        quoted(name) for name, dtype in df.dtypes if dtype in _DETERMINISTIC_TYPES
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *deterministic_cols), F.lit(num_salts))
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _join(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")


def star_join(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to several lookup tables, given as a mapping from join key to table.

    ``key_source`` is a cheaper DataFrame with the same keys as ``df``, used to detect hot keys.
    """
    hot_keys = HotKeys.of_each(
        df if key_source is None else key_source, [[key] for key in tables]
    )
    # Run the shuffle joins first, while the rows are still narrow.
    for key, hot_values in sorted(
        zip(tables, hot_keys), key=lambda entry: can_broadcast(tables[entry[0]])
    ):
        df = lookup_join(df, tables[key], [key], how, hot_keys=hot_values)
    return df


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each key, return the hashes of values whose row count exceeds half of an average shuffle partition.

    A DataFrame small enough to broadcast has no hot keys. Counts come from frequent-item sketches, whose
    estimation errors can affect partitioning but never the join result.
    """
    if can_broadcast(df):
        return [[] for _ in keys]
    sketch_rows = commonest_values(
        df, list(map(_key_hash, keys)), HOT_KEY_LIMIT, 6 * HOT_KEY_LIMIT
    ).collect()
    total_rows, top_values = sketch_rows[0] if sketch_rows else (0, [[]] * len(keys))
    skew_threshold = total_rows / get_shuffle_partitions(df.sparkSession) / 2
    return [
        [value for value, count in estimates if count > skew_threshold]
        for estimates in top_values
    ]


def _join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return df.join(table, list(keys), how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
