"""End-to-end pipeline: export files -> topic -> landing zone -> staging zone -> star schema -> sales mart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.ingest.cleaning import STANDARD_RULES, CleaningRules
from salesmart.ingest.export import stream_export
from salesmart.ingest.staging import read_staging, stage_lines
from salesmart.runtime import run_concurrently
from salesmart.sources.databases import Database
from salesmart.sources.files import read_text_lines, write_parquet
from salesmart.sources.topics import Topic
from salesmart.streaming.landing import land_messages, publish_lines
from salesmart.streaming.running import run_available
from salesmart.warehouse.mart import refresh_mart
from salesmart.warehouse.star import check_star, fill_star


@dataclass(frozen=True)
class WarehouseFlow:
    """The warehouse pipeline with its sources and sinks. The topic and the databases hold their own credentials.

    ``work_folder`` contains the landing zone, staging zone and streaming checkpoints, and must persist between
    runs. The first two stages resume from their checkpoints and the other three overwrite their output, so the
    pipeline can be rerun after a failure at any point, or whenever new export files arrive.
    """

    spark: SparkSession
    export_folder: str
    topic: Topic
    work_folder: str
    warehouse: Database
    mart: Database
    rules: CleaningRules = STANDARD_RULES
    export_has_line_breaks: bool = True

    @property
    def landing_folder(self) -> str:
        return f"{self.work_folder}/landing"

    @property
    def staging_folder(self) -> str:
        return f"{self.work_folder}/staging"

    def run(self) -> DataFrame:
        """Run all five stages, validating keys concurrently with the last one, and return the stored mart."""
        self.publish()
        self.land()
        self.stage()
        self.load()
        mart_df, _ = run_concurrently(self.spark, self.refresh, self.check)
        return mart_df

    def publish(self) -> None:
        """Publish each line of any unprocessed export files to the topic."""
        lines = stream_export(
            self.spark, self.export_folder, self.export_has_line_breaks
        )
        run_available(
            publish_lines(lines, self.topic), f"{self.work_folder}/progress/publish"
        )

    def land(self) -> None:
        """Clean any unprocessed messages and write them to the landing zone."""
        writer = land_messages(self.topic.stream(), self.landing_folder, self.rules)
        run_available(writer, f"{self.work_folder}/progress/land")

    def stage(self) -> None:
        """Rebuild the staging zone from the committed landing files."""
        stage_lines(
            read_text_lines(self.spark, self.landing_folder), self.staging_folder
        )

    def load(self) -> None:
        """Rebuild the star schema from staging, which is parsed once for all six tables."""
        lines = write_parquet(
            read_staging(self.spark, self.staging_folder),
            f"{self.work_folder}/parsed_staging",
        )
        fill_star(lines, self.warehouse)

    def check(self) -> DataFrame:
        """Write the star schema's key violations to the warehouse and return them."""
        return check_star(self.warehouse)

    def refresh(self) -> DataFrame:
        """Refresh the mart from the star schema and return it."""
        return refresh_mart(self.warehouse, self.mart)
