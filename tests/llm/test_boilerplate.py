import random
from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import collect_by_id, documents, with_conflicting_columns
from tests.support import NO_BROADCAST, collect_sorted_rows, settings


def test_boilerplate_removal_matches_exact_site_counts(spark):
    rng = random.Random(9)
    lines = ["", " ", *(f"line {i}" for i in range(150))]
    weights = [1 / (rank + 1) for rank in range(len(lines))]
    rows = [
        (n, "\n".join(rng.choices(lines, weights, k=6)), f"site {rng.randrange(25)}")
        for n in range(400)
    ]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(str.strip, text.split("\n")):
            sites_by_line[line].add(site)
    assert {9, 10} <= set(map(len, sites_by_line.values()))
    expected = {
        n: "\n".join(line for line in text.split("\n") if len(sites_by_line[line]) < 10)
        for n, text, _ in rows
    }
    with settings(spark, NO_BROADCAST):
        assert (
            collect_by_id(remove_boilerplate(documents(spark, rows), 10), "text")
            == expected
        )


def test_estimates_near_threshold_fall_back_to_exact_counts(spark):
    """Line n appears on n sites unique to it; the small sketches give an estimation error of several percent."""
    lines_df = spark.range(10, 1000, 3).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS number"
    )
    result = find_boilerplate_lines(
        lines_df.withColumn("site", F.xxhash64("line_hash", "number")),
        400,
        sketch_bits=7,
    ).collect()
    assert sorted(row.line_hash for row in result) == list(range(400, 1000, 3))
    assert all(row.sites == row.line_hash for row in result if row.is_exact)
    assert any(row.sites != row.line_hash for row in result)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"menu\nown {i}" for i in range(30_000))
    rows = [
        (1, "menu", "a"),
        (2, " menu\r\n\nv menu\n", "b"),
        (3, "pair\nmenu", None),
        (4, None, "a"),
        (5, "", "b"),
    ]
    rows += [(None, "pair\npair", "a"), (None, "pair\npair", "a"), (6, long_text, "a")]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(docs.withColumn("removed_lines", F.lit("old")), 2)
    assert cleaned_df.columns == [*docs.columns, "removed_lines"]
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "removed_lines")
    ) == [
        (None, "pair\npair", []),
        (None, "pair\npair", []),
        (1, "", [0]),
        (2, "\nv menu\n", [0]),
        (3, "pair", [1]),
        (4, None, []),
        (5, "", []),
        (6, long_text.replace("menu\n", ""), list(range(0, 60_000, 2))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, []), 2).isEmpty()
