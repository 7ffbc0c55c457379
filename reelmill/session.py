"""Create a SparkSession and configure its access to an S3-compatible object store."""

import logging
import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_REQUIRED_ENV_VARS = {
    "fs.s3a.access.key": "REELMILL_S3_ACCESS_KEY",
    "fs.s3a.secret.key": "REELMILL_S3_SECRET_KEY",
    "fs.s3a.endpoint": "REELMILL_S3_ENDPOINT",
}
_REGION_ENV_VAR = "REELMILL_S3_REGION"

# Use Hadoop's S3A connector over TLS with virtual-hosted-style addressing.
_CONNECTOR_SETTINGS = {
    "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    "fs.s3a.connection.ssl.enabled": "true",
    "fs.s3a.path.style.access": "false",
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketch aggregation falls back to sorting above this many groups per task; the default is too low for years and genres.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. Master and resources come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    configure_object_store(spark)
    return spark


def get_object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Return the Hadoop settings for ``s3a://`` paths, or an empty dict if the key, secret or endpoint is missing."""
    settings = {
        setting: environment.get(env_var, "")
        for setting, env_var in _REQUIRED_ENV_VARS.items()
    }
    if not all(settings.values()):
        return {}
    if environment.get(_REGION_ENV_VAR):
        settings["fs.s3a.endpoint.region"] = environment[_REGION_ENV_VAR]
    return {**_CONNECTOR_SETTINGS, **settings}


def configure_object_store(
    spark: SparkSession, environment: Mapping[str, str] = os.environ
) -> bool:
    """Apply the settings from ``get_object_store_settings`` to a running session, and return whether any were applied."""
    settings = get_object_store_settings(environment)
    if not settings:
        log.info(
            "Object store not configured: key, secret and endpoint are not all given"
        )
        return False
    hadoop_configuration = spark.sparkContext._jsc.hadoopConfiguration()
    for setting, value in settings.items():
        hadoop_configuration.set(setting, value)
    log.info("Object store configured for endpoint %s", settings["fs.s3a.endpoint"])
    return True
