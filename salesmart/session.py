"""SparkSession setup for the CLI and scripts. Jobs can also run in any existing session."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """S3-compatible storage config for ``s3a://`` paths. Uses Hadoop's credential chain if no keys are set."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style_access: bool = True

    def settings(self) -> dict[str, str]:
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style_access).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value is not None
        }


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    object_store: ObjectStore | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("salesmart")
    if master:
        builder = builder.master(master)
    store_settings = object_store.settings() if object_store else {}
    return builder.config(
        map={**DEFAULT_SETTINGS, **store_settings, **(settings or {})}
    ).getOrCreate()
