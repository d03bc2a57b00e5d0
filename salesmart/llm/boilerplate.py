"""Remove boilerplate lines that appear on many different sites, such as notices, menus and licence text.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during aggregation, so even a
line that appears on every page costs only a few kilobytes per task. Exact counts are computed only for lines whose
estimate is near the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column
from salesmart.llm.rows import annotate_rows, row_key
from salesmart.llm.spans import let
from salesmart.operators.joins import HotKeys, lookup_join
from salesmart.runtime import write_scratch_table, working_tables

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int,
    site_col: ColumnOrName = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from the ``text`` column.

    Adds ``removed_lines`` with their zero-based positions. Text is split on line feeds, and lines are compared after
    trimming whitespace. ``site_col`` may be any expression, such as the host of a URL.

    Blank lines and lines that repeat on only a few sites are preserved. Null text stays null, and text with every
    line removed becomes empty. Null sites are not counted, but their documents are still cleaned. Duplicate rows
    are preserved, long texts are processed in full, and empty input gives empty output. Other columns are
    unchanged, except that an existing ``removed_lines`` column is overwritten.
    """
    lines = docs.select(
        row_key(docs),
        _site_hash(site_col),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(" \t\r\f\v"))
    hashed_lines = lines.filter(trimmed_line != "").select(
        "row_key", "line_no", "site", F.xxhash64(trimmed_line).alias("line_hash")
    )
    with working_tables(docs.sparkSession, "lines") as store:
        occurrences = store(hashed_lines)
        hot_line_hashes, hot_row_keys = HotKeys.of_each(
            occurrences, [["line_hash"], ["row_key"]]
        )
        boilerplate_hashes = store(
            find_boilerplate_lines(
                occurrences, min_sites, sketch_bits, hot_line_hashes
            ).select("line_hash")
        )
        lines_to_remove = lookup_join(
            occurrences.drop("site"),
            boilerplate_hashes,
            ["line_hash"],
            "left_semi",
            hot_keys=hot_line_hashes,
        )
        positions = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
        annotated = annotate_rows(
            docs, lines_to_remove.groupBy("row_key").agg(positions), hot_row_keys
        )
    cleaned_text = F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
        _remove_lines("text", "removed_lines")
    )
    return annotated.withColumns(
        {"text": cleaned_text, "removed_lines": F.coalesce("removed_lines", F.array())}
    )


def find_boilerplate_lines(
    occurrences: DataFrame,
    min_sites: int,
    sketch_bits: int = 12,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct values of ``site``.

    ``sites`` holds the distinct count, and ``is_exact`` is false where it is an estimate. Sketches have
    ``2 ** sketch_bits`` registers.
    """
    margin = 1 + _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = min_sites / margin
    upper_bound = min_sites * margin
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    approx_counts = occurrences.groupBy("line_hash").agg(approx_sites)
    approx_counts = write_scratch_table(
        approx_counts.filter(F.col("sites") >= math.floor(lower_bound)), "line_spread"
    )

    is_borderline = F.col("sites") <= math.ceil(upper_bound)
    borderline_hashes = approx_counts.filter(is_borderline).select("line_hash")
    borderline_occurrences = lookup_join(
        occurrences.select("line_hash", "site"),
        borderline_hashes,
        ["line_hash"],
        "left_semi",
        hot_keys=hot_keys,
    )
    exact_counts = borderline_occurrences.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites"), F.lit(True).alias("is_exact")
    )
    above_threshold = approx_counts.filter(~is_borderline).withColumn(
        "is_exact", F.lit(False)
    )
    return above_threshold.unionByName(exact_counts.filter(F.col("sites") >= min_sites))


def _site_hash(site_col: ColumnOrName) -> Column:
    return F.when(as_column(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")


def _remove_lines(text_col: str, positions_col: str) -> Column:
    """Remove the lines at the given zero-based positions, which must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(positions_col, -1)
        upper_bounds = F.array_append(positions_col, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(lines, low + 2, high - low - 1),
            )
        )

    return F.array_join(let(F.split(text_col, "\n"), get_remaining_lines), "\n")
