"""Helpers for computing results on narrow rows and joining them back to the wide source rows.

Operators shuffle a 16-byte digest of each row instead of its text. Unlike an id, the digest is never null and
distinguishes rows that share an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from salesmart.functions import ColumnOrName, as_column
from salesmart.llm.bloom import might_contain
from salesmart.operators.joins import HotKeys, can_broadcast, lookup_join, salted_join
from salesmart.runtime import write_scratch_table
from salesmart.schemas import quoted


def digest(*cols: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns. Null hashes differently from every other value."""
    hash_inputs = [expr for col in map(as_column, cols) for expr in (col.isNull(), col)]
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
                for salt in (1, 2)
            )
        )
    )


def row_key(df: DataFrame) -> Column:
    """Return the digest of all columns, aliased as ``row_key``. Only duplicate rows share a key."""
    return digest(*map(_to_hashable, df.schema)).alias("row_key")


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))


def join_source_rows(results_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Join each result to its source row on ``row_key``. Returns the source columns, then the other result columns.

    The wide source rows are shuffled once, after map-side deduplication. They are never broadcast: Spark estimates
    their size from the files on disk, and near-duplicates can be hundreds of times larger in memory.
    """
    deduplicated = _pack_rows(source_df).dropDuplicates(["row_key"]).hint("merge")
    joined = salted_join(
        write_scratch_table(results_df, "decisions"), deduplicated, ["row_key"]
    )
    source_row = F.coalesce(
        "row",
        F.raise_error(
            "The input gave other rows when it was read again. Store it first."
        ),
    )
    return _unpack_rows(joined.withColumn("row", source_row), source_df, results_df)


def annotate_rows(
    source_df: DataFrame, results_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join the results on ``row_key``, appending their other columns to each source row (null if unmatched).

    If a narrow table has the most duplicated row keys, pass them as ``hot_keys`` to avoid a scan of the wide rows.
    """
    joined = lookup_join(
        _pack_rows(source_df),
        write_scratch_table(results_df, "findings"),
        ["row_key"],
        hot_keys=hot_keys,
    )
    return _unpack_rows(joined, source_df, results_df)


def anti_join_rows(source_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the source rows whose ``row_key`` is not in ``results_df``. Intended for removing a small fraction.

    If there are too many keys to broadcast, a Bloom filter lets nearly all non-matching rows bypass the shuffle.
    """
    keys = write_scratch_table(results_df.select("row_key").distinct(), "findings")
    packed = _pack_rows(source_df)
    if can_broadcast(keys):
        return lookup_join(packed, keys, ["row_key"], "left_anti").select("row.*")
    might_match = might_contain(keys, F.xxhash64("row_key"))
    false_positives = lookup_join(
        write_scratch_table(packed.filter(might_match), "suspects"),
        keys,
        ["row_key"],
        "left_anti",
    )
    return packed.filter(~might_match).union(false_positives).select("row.*")


def _to_hashable(field: StructField) -> Column:
    col = F.col(quoted(field.name))
    is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return col if is_primitive else F.to_json(F.struct(col))


def _pack_rows(df: DataFrame) -> DataFrame:
    return df.select(row_key(df), F.struct("*").alias("row"))


def _unpack_rows(
    joined: DataFrame, source_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    result_cols = [name for name in results_df.columns if name != "row_key"]
    source_cols = [
        F.col("row").getField(name).alias(name)
        for name in source_df.columns
        if name.lower() not in result_cols
    ]
    return joined.select(*source_cols, *result_cols)
