"""Multi-stage pipeline jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.ingest.export import write_export
from salesmart.operators.columns import union_all
from salesmart.operators.joins import lookup_join
from salesmart.operators.parallelism import repartition_if_small
from salesmart.plans.end_to_end import WarehouseFlow
from salesmart.plans.releases import Release, ReleaseStore
from salesmart.runtime import new_scratch_path
from salesmart.sources.databases import CatalogDatabase
from salesmart.sources.topics import FolderTopic
from salesmart.warehouse import model


def run_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order export through the topic, landing, staging and star schema layers, and return the sales mart."""
    work_dir = new_scratch_path(spark, "flow")
    flow = WarehouseFlow(
        spark,
        export_folder=f"{work_dir}/export",
        topic=FolderTopic(spark, f"{work_dir}/topic"),
        work_folder=work_dir,
        warehouse=CatalogDatabase.scratch(spark, "warehouse"),
        mart=CatalogDatabase.scratch(spark, "mart"),
    )
    write_export(
        repartition_if_small(read_table(spark, data_dir, "order_export")),
        flow.export_folder,
    )
    mart = flow.run()
    dim_date = flow.warehouse.read(model.DIM_DATE.name).selectExpr(
        "date_id", "full_date AS order_date"
    )
    return lookup_join(mart, dim_date, ["date_id"], "inner").select(
        "order_date",
        "customer_id",
        "product_id",
        "category",
        "segment",
        "quantity",
        "sales",
        "profit",
    )


def publish_warehouse_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch readers from the stored warehouse to a new release, simulating an interrupted and resumed load.

    Returns the release visible to readers in each ``phase``, with row counts and sales per table. Readers see the
    stored warehouse ``before`` the load and while it is ``interrupted``, and only the new tables ``after`` it.
    """
    lines = read_table(spark, data_dir, "staged_lines")
    store = ReleaseStore(spark, new_scratch_path(spark, "releases"))
    store.adopt("stored", StoredWarehouse(spark, data_dir))
    release_by_phase = {"before": store.current()}
    store.release("staged").fill_star(lines, model.DIMENSIONS)
    release_by_phase["interrupted"] = store.current()
    store.load("staged", lines)
    release_by_phase["after"] = store.current()

    labelled_rows = union_all(
        _label_release_rows(phase, release)
        for phase, release in release_by_phase.items()
    )
    return labelled_rows.groupBy("phase", "release_name", "table_name").agg(
        F.count("*").alias("row_count"), F.sum("sales").alias("sales")
    )


def _label_release_rows(phase: str, release: Release) -> DataFrame:
    tables = {name: release.read(name) for name in release.tables()}
    all_rows = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "sales" if "sales" in df.columns else "double(NULL) AS sales",
        )
        for name, df in tables.items()
    )
    return all_rows.withColumns(
        {"phase": F.lit(phase), "release_name": F.lit(release.name)}
    )
