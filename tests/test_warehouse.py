"""Tests for warehouse loads: stable surrogate keys, constraint violation reporting and idempotent maintenance."""

import re
import uuid
from datetime import date

import pytest

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.operators.joins import lookup_join
from salesmart.schemas import ADDRESS_COLUMNS, RAW_LINE_SCHEMA, TYPED_LINE_SCHEMA
from salesmart.sources import folders
from salesmart.sources.databases import CatalogDatabase, JdbcDatabase, replace_rows
from salesmart.sources.partitioned import PartitionedTable, by_month
from salesmart.warehouse import (
    dimensions,
    integrity,
    mart,
    model,
    normalised,
    rekeying,
    star,
    upkeep,
)
from salesmart.warehouse.incremental import (
    IncrementalWarehouse,
    with_existing_ids,
    assign_surrogate_keys,
)
from salesmart.warehouse.jobs import (
    build_dim_location,
    build_fact_sales,
    load_warehouse_incrementally,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_table,
    list_data_files,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
    spark_work,
    write_data_folder,
)


@pytest.fixture
def lines(spark, awkward_folder):
    return read_table(spark, awkward_folder, "staged_lines")


@pytest.fixture
def stored(spark, awkward_folder):
    return StoredWarehouse(spark, awkward_folder)


@pytest.fixture
def database(spark, tmp_path):
    return CatalogDatabase(spark, f"test_{uuid.uuid4().hex}", f"{tmp_path}/database")


def test_star_reload_from_repartitioned_lines_produces_same_rows_and_ids(
    lines, database
):
    violations_df = star.load_star(lines, database)
    assert collect_sorted_rows(violations_df) == [
        ("dim_product", "product_id", "null_key", None, 1)
    ]
    initial_rows = [
        collect_sorted_rows(database.read(table.name)) for table in model.STAR_TABLES
    ]

    star.load_star(lines.repartition(5, "sales"), database)
    assert [
        collect_sorted_rows(database.read(table.name)) for table in model.STAR_TABLES
    ] == initial_rows
    assert database.read("fact_sales").filter("location_id IS NULL").isEmpty()


def test_star_and_mart_load_over_jdbc(spark, lines, database):
    jdbc_database = JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    marts = []
    for target in (jdbc_database, database):
        star.load_star(lines, target)
        marts.append(mart.refresh_mart(target, target).drop("id").toArrow())
    assert_same_table(*marts)


def test_location_keys_distinguish_null_positions(spark):
    lines_df = create_df(
        spark,
        TYPED_LINE_SCHEMA,
        [{"city": "Aa"}, {"state": "Aa"}, {"city": "A", "state": "a"}, {}],
    )
    locations_df = dimensions.location_dimension(lines_df)
    assert locations_df.select("location_id").distinct().count() == 4

    addresses_df = dimensions.with_typed_address(lines_df).withColumn(
        "computed", dimensions.location_key()
    )
    assert (
        lookup_join(addresses_df, locations_df, ADDRESS_COLUMNS, null_safe=True)
        .filter("computed = location_id")
        .count()
        == 4
    )
    assert lookup_join(addresses_df, locations_df, ADDRESS_COLUMNS, "inner").isEmpty()


def test_normalised_load_reports_violations_and_keeps_invalid_rows(spark, database):
    line = {
        "row_id": "1",
        "order_id": "O",
        "customer_id": "C",
        "customer_name": "Ann",
        "product_id": "P",
        "city": "A",
    }
    export_df = create_df(
        spark,
        RAW_LINE_SCHEMA,
        [line, line, line | {"row_id": "2", "postal_code": "12345678901"}],
    )
    database.create("orders", model.ORDERS.layout)
    database.append(
        "orders",
        create_df(
            spark, model.ORDERS.layout, [{"order_id": "Old", "customer_id": "Gone"}]
        ),
    )

    assert collect_sorted_rows(normalised.load_normalised(export_df, database)) == [
        ("customer_locations", "customer_id", "repeated_key", "C", 2),
        ("customer_locations", "postal_code", "too_long", "12345678901", 1),
        ("orders", "customer_id", "orphan_key", "Gone", 1),
        ("products", "product_name", "missing", None, 1),
    ]
    assert database.read("customer_locations").count() == 2


def test_child_tables_are_not_written_when_parent_write_fails(spark, database):
    database.create("customers", {"unexpected": "int"})
    with pytest.raises(ValueError, match="customers"):
        normalised.load_normalised(
            create_df(spark, RAW_LINE_SCHEMA, [{"order_id": "O", "customer_id": "C"}]),
            database,
        )
    assert not list_data_files(f"{database.location}/orders")


def test_repeated_customer_upsert_rewrites_no_files(spark, lines, stored, tmp_path):
    table = upkeep.dimension_table(
        spark, f"{tmp_path}/customers", model.DIM_CUSTOMER, buckets=4
    )
    table.write(stored.read("dim_customer"))
    upkeep.upsert_members(table, model.DIM_CUSTOMER, lines)
    files_before = list_data_files(table.path)
    actions_df = upkeep.upsert_members(table, model.DIM_CUSTOMER, lines)
    assert collect_sorted_rows(actions_df.select("merge_action").distinct()) == [
        ("unchanged",)
    ]
    assert list_data_files(table.path) == files_before


def test_extend_dates_preserves_existing_ids(lines, stored, database):
    replace_rows(database, "dim_date", stored.read("dim_date"))
    row_counts = []
    previous_rows = set(collect_sorted_rows(stored.read("dim_date")))
    for batch_df in (lines.filter("year(order_date) = 2023"), lines, lines):
        upkeep.extend_dates(database, batch_df)
        rows = collect_sorted_rows(database.read("dim_date"))
        assert previous_rows <= set(rows)
        previous_rows = set(rows)
        row_counts.append(len(rows))
    assert row_counts[0] < row_counts[1] == row_counts[2]


def test_add_missing_members_is_idempotent_and_preserves_existing_members(
    lines, stored, database
):
    products_df = stored.read("dim_product")
    facts_df = stored.read("fact_sales")
    replace_rows(database, "dim_product", products_df)
    added_df = upkeep.add_missing_members(
        database, model.DIM_PRODUCT, facts_df, lines.filter("product_id != 'P1'")
    )
    assert upkeep.add_missing_members(
        database, model.DIM_PRODUCT, facts_df, lines
    ).isEmpty()
    assert collect_sorted_rows(database.read("dim_product")) == collect_sorted_rows(
        products_df.union(added_df.select(*products_df.columns))
    )
    placeholders = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            added_df.filter("is_placeholder").select(*products_df.columns)
        )
    }
    staged_ids = {key for (key,) in collect_sorted_rows(lines.select("product_id"))} - {
        "P1"
    }
    unstaged_ids = {
        key for (key,) in collect_sorted_rows(added_df.select("product_id"))
    } - staged_ids
    assert "P1" in unstaged_ids and placeholders == dict.fromkeys(
        unstaged_ids, ("NULL", "NULL", "NULL")
    )


def test_facts_contain_keys_and_measures_of_source_lines(spark, tmp_path):
    line = {
        "order_id": "O",
        "customer_id": "C",
        "product_id": "P",
        "postal_code": "05408",
        "quantity": 2,
        "sales": 9.5,
    }
    rows = [
        line | {"order_date": date(2024, 2, 29)},
        line | {"postal_code": "5408.0"},
        line | {"order_id": None},
    ]
    folder = write_data_folder(tmp_path, staged_lines=rows)
    (location_id,) = (
        build_dim_location(spark, folder).toArrow()["location_id"].to_pylist()
    )
    assert collect_sorted_rows(build_fact_sales(spark, folder)) == [
        (1, None, "C", "P", location_id, "O", 2, None, None, None, 9.5),
        (2, 202402291, "C", "P", location_id, "O", 2, None, None, None, 9.5),
    ]


def test_restated_order_moves_facts_to_new_month_partition(spark, tmp_path, database):
    original_date = date(2024, 1, 31)
    restated_date = date(2024, 2, 1)
    other_date = date(2020, 5, 5)
    facts = [(1, 7, "A"), (2, None, "A"), (3, 8, "B"), (4, 8, "NULL")]
    folder = write_data_folder(
        tmp_path,
        dw_facts=[
            dict(zip(["fact_id", "date_id", "order_id"], fact)) for fact in facts
        ],
        dw_dates=[
            {"date_id": key, "full_date": day, "order_type": "Order"}
            for key, day in ((7, original_date), (8, other_date))
        ],
        dw_orders=[("B",), ("B",)],
    )
    warehouse = IncrementalWarehouse(spark, f"{tmp_path}/warehouse", buckets=2)
    warehouse.adopt(StoredWarehouse(spark, folder))
    unaffected_files = list_data_files(
        tmp_path / "warehouse" / "fact_sales" / "order_date_month=2020-05-01"
    )
    line = {
        "order_date": restated_date,
        "customer_id": "K",
        "product_id": "P",
        "sales": 1.5,
    }
    lines_df = create_df(
        spark,
        TYPED_LINE_SCHEMA,
        [line | {"order_id": order_id} for order_id in ("A", "A", "C", "NULL", None)],
    )

    assert collect_sorted_rows(warehouse.load(lines_df)) == [
        ("A", "restated"),
        ("C", "new"),
    ]
    dimension_rows = [
        collect_sorted_rows(warehouse.read(table.name)) for table in model.DIMENSIONS
    ]
    warehouse.load(lines_df)
    assert [
        collect_sorted_rows(warehouse.read(table.name)) for table in model.DIMENSIONS
    ] == dimension_rows
    assert collect_sorted_rows(
        star.described_facts(warehouse).select("order_id", "order_date")
    ) == [
        ("A", restated_date),
        ("A", restated_date),
        ("B", other_date),
        ("C", restated_date),
        ("NULL", other_date),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(warehouse.path)
    assert spark.read.parquet(warehouse.quarantine_path).count() == 2
    assert integrity.find_key_violations(warehouse, model.STAR_TABLES).isEmpty()
    assert collect_sorted_rows(
        mart.refresh_mart(warehouse, database).select("customer_id", "sales")
    ) == [("K", 4.5)]


@pytest.mark.parametrize(
    ("used", "first"), [([], 1), ([-7], 1), ([5], 6), ([1, 4, 2**63 - 2], 5)]
)
def test_new_surrogate_keys_are_positive_and_unused(spark, used, first):
    existing_df = create_df(spark, {"key": "bigint"}, [(None,), *zip(used)])
    assert [
        key
        for _, key in collect_sorted_rows(
            assign_surrogate_keys(spark.range(2), "key", existing_df)
        )
    ] == [first, first + 1]


@pytest.mark.parametrize("earlier", [[], [-2], [1, 5], [1, 2**63 - 1]])
def test_only_existing_ids_are_marked_regardless_of_new_id_range(spark, earlier):
    keys = [None, -2, 1, 3, 5, 6]
    df, existing_df = (
        create_df(spark, {"key": "bigint"}, list(zip(ids))) for ids in (keys, earlier)
    )
    assert collect_sorted_rows(with_existing_ids(df, "key", existing_df)) == [
        (key, key if key in earlier else None) for key in keys
    ]


def test_fully_enriched_facts_are_not_reshuffled(spark, awkward_folder):
    with settings(spark, NO_BROADCAST | {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_query_plan(load_warehouse_incrementally(spark, awkward_folder))
    shuffle_inputs = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
    ]
    assert shuffle_inputs and not any(
        {"sales", "customer_name", "product_name", "city"} <= columns
        for columns in shuffle_inputs
    )


def test_new_partitions_are_written_once_without_shuffle_and_survive_failed_swap(
    spark, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("The storage went away.")

    schema = {"day": "date", "amount": "int"}
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    table = PartitionedTable(spark, str(tmp_path), schema, by_month("day"))
    table.write(create_df(spark, schema, [(january, 1)]))
    retained_rows = [(january, 2)]
    new_rows = [(january, 3), (february, 4)]
    with spark_work(spark) as metrics, monkeypatch.context() as patch, pytest.raises(
        OSError
    ):
        patch.setattr(PartitionedTable, "_swap_in", raise_storage_error)
        table.write_with_clustered(
            create_df(spark, schema, retained_rows), create_df(spark, schema, new_rows)
        )
    assert metrics["shuffled_rows"] == len(retained_rows)
    assert collect_sorted_rows(table.read()) == retained_rows + new_rows

    table.write(table.read(["2024-01-01"]))
    assert collect_sorted_rows(table.read()) == retained_rows + new_rows
    assert list(tmp_path.rglob("*=2024-02-01")) == [tmp_path / "day_month=2024-02-01"]
    table.write(create_df(spark, schema, [(date(2024, 3, 1), 5)]))
    assert list(tmp_path.rglob("*=2024-03-01")) == [tmp_path / "day_month=2024-03-01"]


def test_rekeying_deduplicates_members_and_preserves_original_keys_of_orphan_facts(
    spark, tmp_path, database
):
    folder = write_data_folder(
        tmp_path,
        dw_locations=[(30, "Aa"), (10, "Aa"), (20, "aa")],
        dw_facts=[
            {"fact_id": 9, "location_id": 30},
            {"fact_id": 5, "location_id": 10, "order_id": "Gone"},
        ],
    )
    rekeying.rekey_warehouse(StoredWarehouse(spark, folder), database)
    assert collect_sorted_rows(database.read("dim_location_id_map")) == [
        (10, 1),
        (20, 2),
        (30, 1),
    ]
    assert collect_sorted_rows(
        database.read("fact_sales").select("fact_id", "location_id")
    ) == [(1, 1)]
    rejected_df = database.read(rekeying.REJECTED_FACTS)
    assert collect_sorted_rows(
        rejected_df.select("fact_id", "location_id", "rejected_for")
    ) == [(5, 10, "order_id")]


def test_incremental_mart_recovers_from_failure_before_recording_progress(
    spark, stored, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("The storage went away.")

    incremental_mart = mart.IncrementalMart(spark, f"{tmp_path}/mart")
    incremental_mart.refresh(stored, up_to_fact_id=100)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "create_marker", raise_storage_error)
        incremental_mart.refresh(stored, up_to_fact_id=500)
    fact_ids = [
        fact_id
        for (fact_id,) in collect_sorted_rows(
            stored.read("fact_sales").select("fact_id")
        )
    ]
    assert incremental_mart.covered_fact_id() == max(
        fact_id for fact_id in fact_ids if fact_id <= 100
    )

    incremental_mart.refresh(stored)
    files_before = list_data_files(incremental_mart.path)
    incremental_mart.refresh(stored)
    assert list_data_files(incremental_mart.path) == files_before
    assert incremental_mart.covered_fact_id() == max(fact_ids)
    full_refresh_df = mart.build_mart(stored).drop("id")
    assert_same_table(
        incremental_mart.table.read().select(*full_refresh_df.columns).toArrow(),
        full_refresh_df.toArrow(),
    )
