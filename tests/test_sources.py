"""Tests for file, table, database, topic and HTTP sources. JDBC tests use an in-process embedded Derby database."""

import io
import os
import random
import uuid
from datetime import date, datetime
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse
from urllib.response import addinfourl

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart import runtime
from salesmart.ingest import copies
from salesmart.market.fetching import fetch_overviews
from salesmart.schemas import BAR_SCHEMA, MESSAGE_SCHEMA
from salesmart.session import ObjectStore
from salesmart.sources import files
from salesmart.sources.databases import CatalogDatabase, JdbcDatabase, append_rows
from salesmart.sources.market_service import HttpService
from salesmart.sources.partitioned import PartitionedTable, by_month
from salesmart.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.support import list_data_files, create_df, collect_sorted_rows, settings


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    if request.param == "catalog":
        return CatalogDatabase(spark, name, f"{tmp_path}/it's a folder")
    return JdbcDatabase(spark, f"jdbc:derby:memory:{name};create=true", connections=3)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    values = [
        "".join(rng.choices('a ",\\\n\r\t#é😀\0', k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    df = create_df(
        spark,
        {"first": "string", "last": "string"},
        [*zip(values, reversed(values)), ("NULL", None)],
    )
    assert collect_sorted_rows(
        files.write_csv(df, f"{tmp_path}/csv")
    ) == collect_sorted_rows(df)


def test_csv_readers_strip_byte_order_mark_from_header(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text('\ufeffcode,item\n007,"14 7/8"" x 11"", white"\n', encoding="utf-8")
    string_df = files.read_csv(spark, str(path))
    inferred_df = files.read_csv_inferred(spark, str(path))
    assert string_df.columns == inferred_df.columns == ["code", "item"]
    assert collect_sorted_rows(string_df) == [("007", '14 7/8" x 11", white')]
    assert collect_sorted_rows(inferred_df) == [(7, '14 7/8" x 11", white')]


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("profit,sales\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(
            spark, str(tmp_path), {"sales": "double", "profit": "double"}
        ).collect()


def test_json_array_yields_one_row_per_element(spark, tmp_path):
    (tmp_path / "bars.json").write_text('[\n{"close": 1.5},\n{"close": 2.5}\n]')
    assert collect_sorted_rows(files.read_json_documents(spark, str(tmp_path))) == [
        (1.5,),
        (2.5,),
    ]


def test_write_with_quarantine_clears_previously_rejected_rows(spark, tmp_path):
    files.write_with_quarantine(spark.range(4), F.col("id") > 1, f"{tmp_path}/out")
    accepted_df, rejected_df = files.write_with_quarantine(
        spark.range(2), F.col("id") > 1, f"{tmp_path}/out"
    )
    assert (collect_sorted_rows(accepted_df), collect_sorted_rows(rejected_df)) == (
        [(0,), (1,)],
        [],
    )


def test_database_appends_by_column_name_and_overwrites(spark, database):
    schema = {"id": "bigint", "name": "string", "day": "date", "amount": "double"}
    rows = [
        (None, None, None, None),
        (-5, "é 😀", date(2024, 2, 29), 0.1),
        (2**40, "", date(1999, 1, 1), -3.0),
    ]
    df = create_df(spark, schema, rows)
    append_rows(database, "things", df)
    append_rows(database, "things", df.select(*reversed(schema)))
    assert collect_sorted_rows(database.read("things")) == [
        row for row in rows for _ in range(2)
    ]

    database.replace("things", df.filter("id < 0"))
    assert collect_sorted_rows(database.read("things")) == [rows[1]]
    assert dict(database.read("things").dtypes) == schema


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    append_rows(
        CatalogDatabase(spark, f"test_{uuid.uuid4().hex}", os.path.relpath(tmp_path)),
        "ids",
        spark.range(1),
    )
    assert list_data_files(tmp_path / "ids")


def test_failed_write_raises(spark, database):
    database.create("things", {"id": "bigint"})
    with pytest.raises((ValueError, PySparkException), match="other"):
        database.append("things", spark.range(3).toDF("other"))


def test_copy_files_preserves_timestamps_in_non_utc_session(spark, database, tmp_path):
    bars = [
        (
            "A",
            datetime(2024, 3, 10, 2, 30),
            1.0,
            2.0,
            None,
            1.5,
            7,
            datetime(2024, 3, 11, 0, 0, 0, 1),
        )
    ]
    create_df(spark, BAR_SCHEMA, bars).write.parquet(f"{tmp_path}/bars")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        copies.copy_files(spark, f"{tmp_path}/bars", "parquet", database, "bars")
        assert collect_sorted_rows(database.read("bars")) == bars


def test_copy_files_preserves_leading_zeros_in_csv(spark, database, tmp_path):
    (tmp_path / "roster.csv").write_text("code,name\n007,Ann\n")
    copies.copy_files(spark, f"{tmp_path}/roster.csv", "csv", database, "roster")
    assert collect_sorted_rows(database.read("roster")) == [("007", "Ann")]


def test_land_as_text_casts_to_string_and_rejects_oversized_values(spark, database):
    df = create_df(
        spark,
        {"1. open": "double", "day": "date"},
        [(1.5, date(2024, 1, 2)), (1 / 3, date(2024, 1, 3))],
    )
    stored_df, rejected_df = copies.land_as_text(df, database, "texts", width=10)
    assert collect_sorted_rows(stored_df) == [("1.5", "2024-01-02")]
    assert collect_sorted_rows(rejected_df) == [
        ("0.3333333333333333", "2024-01-03", "1. open")
    ]


def test_jdbc_reads_in_parallel(spark):
    database = JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
    append_rows(database, "numbers", spark.range(90))
    partition_sizes_df = (
        database.read("numbers")
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert [
        25 < count < 35 for _, count in collect_sorted_rows(partition_sizes_df)
    ] == [True] * 3


JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def monthly(spark, tmp_path):
    table = PartitionedTable(
        spark,
        f"{tmp_path}/table",
        {"id": "int", "day": "date", "value": "int"},
        by_month("day"),
    )
    table.write(
        create_df(
            spark,
            table.layout,
            [(0, None, 0), (1, JANUARY, 0), (2, FEBRUARY, 0), (3, FEBRUARY, 0)],
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    files_before = list_data_files(monthly.path)
    monthly.upsert(
        create_df(spark, monthly.layout, [(3, FEBRUARY, 1), (4, FEBRUARY, 1)]), ["id"]
    )
    assert [(key, value) for key, _, value in collect_sorted_rows(monthly.read())] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
    assert {
        file.parent.name for file in files_before - list_data_files(monthly.path)
    } == {"day_month=2024-02-01"}


def test_rewrite_clears_partitions_without_replacement_rows(monthly):
    monthly.rewrite(
        monthly.partitions() - {"2024-01-01"}, monthly.read().filter("id = 2")
    )
    assert collect_sorted_rows(monthly.read()) == [(1, JANUARY, 0), (2, FEBRUARY, 0)]


def test_failed_partition_write_leaves_table_unchanged(monthly):
    rows_before = collect_sorted_rows(monthly.read())
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        monthly.write(monthly.read().withColumn("value", F.expr("1 DIV (id - 3)")))
    assert collect_sorted_rows(monthly.read()) == rows_before


def test_folder_topic_continues_offsets_and_ignores_duplicate_delivery(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    payloads_df = spark.range(0, 4, numPartitions=2).selectExpr(
        "binary(string(id)) AS payload"
    )
    for delivery_id in ("monday", "monday", "tuesday"):
        topic.publish(payloads_df, delivery_id)
    partition_offsets = collect_sorted_rows(
        topic.read().select("topic_partition", "msg_offset")
    )
    assert partition_offsets == [
        (partition, offset) for partition in range(2) for offset in range(4)
    ]


def test_publish_does_not_rescan_older_deliveries(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    payloads_df = spark.range(0, 2, numPartitions=1).selectExpr(
        "binary(string(id)) AS payload"
    )
    for delivery_id in ("monday", "tuesday"):
        topic.publish(payloads_df, delivery_id)
    for file in list_data_files(tmp_path / "topic" / "monday"):
        file.write_text("Made unreadable for the test.")
    topic.publish(payloads_df, "friday")
    assert collect_sorted_rows(
        spark.read.parquet(f"{topic.path}/friday").select("msg_offset")
    ) == [(4,), (5,)]


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        records_df = spark.sql(
            "SELECT 3 AS partition, 9L AS offset, TIMESTAMP '2024-07-01 12:00:00Z' AS timestamp, X'7B7D' AS value"
        )
        messages_df = from_kafka_records(records_df)
        assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
        assert collect_sorted_rows(messages_df) == [
            (3, 9, datetime(2024, 7, 1, 12), b"{}")
        ]


def test_kafka_starting_offsets_default_to_earliest_unless_overridden(spark):
    assert (
        KafkaTopic(spark, "broker.invalid:9092", "orders").reader_options()[
            "startingOffsets"
        ]
        == "earliest"
    )
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "orders", {"startingOffsets": "latest"}
    )
    assert topic.reader_options()["startingOffsets"] == "latest"


def test_object_store_builds_s3a_settings_and_omits_credentials_from_repr():
    # Dummy credentials for testing only.
    store = ObjectStore("http://store.invalid:9000", "made-up-id", "made-up-secret")
    assert store.settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert store.settings()["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "made-up" not in repr(store)
    assert (
        "spark.hadoop.fs.s3a.access.key"
        not in ObjectStore("https://store.invalid").settings()
    )


def test_fetch_overviews_requests_each_symbol_once_and_tolerates_failures(
    spark, tmp_path
):
    request_log = tmp_path / "requests"

    def fake_open_url(url, timeout):
        query = parse_qs(urlparse(url).query)
        (symbol,) = query["symbol"]
        with request_log.open("a") as log:
            log.write(f"{symbol} {query['apikey'][0]}\n")
        if symbol == "SLOW":
            raise TimeoutError
        if symbol == "BUSY":
            raise HTTPError(url, 429, "Too many requests", {}, io.BytesIO(b"Slow down"))
        return addinfourl(
            io.BytesIO(b'{"Symbol": "A&B", "Name": "Two\\nlines", "MarketCap": "12"}'),
            {},
            url,
            200,
        )

    # Dummy API key for testing only.
    service = HttpService(
        "https://quotes.invalid/query",
        "made-up-key",
        connections=2,
        open_url=fake_open_url,
    )
    listing_df = create_df(
        spark, {"Symbol": "string"}, [("A&B",), ("A&B",), ("SLOW",), ("BUSY",), (None,)]
    )
    companies_df, failed_df = fetch_overviews(listing_df, service, f"{tmp_path}/out")

    assert collect_sorted_rows(companies_df) == [
        ("A&B", "Two\nlines", None, None, None, 12)
    ]
    assert collect_sorted_rows(failed_df) == [("BUSY", "failed"), ("SLOW", "failed")]
    statuses_df = spark.read.parquet(f"{tmp_path}/out/answers").select(
        "symbol", "http_status"
    )
    assert collect_sorted_rows(statuses_df) == [
        ("A&B", 200),
        ("BUSY", 429),
        ("SLOW", None),
    ]
    assert sorted(request_log.read_text().splitlines()) == [
        f"{name} made-up-key" for name in ("A&B", "BUSY", "SLOW")
    ]

    initial_df = spark.read.parquet(f"{tmp_path}/out/answers")
    refetched_df = service.fetch("overview", statuses_df)
    assert (
        len(
            set(
                collect_sorted_rows(initial_df.select("response_id"))
                + collect_sorted_rows(refetched_df.select("response_id"))
            )
        )
        == 6
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/job_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(make_fake_cluster_session({}), "job")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
