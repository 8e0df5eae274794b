"""End-to-end pipeline under one root directory: load CSV drops, store raw and staging tables, publish the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from orderloom.plans.batch import BatchReport, run_daily_batches
from orderloom.plans.publish import publish_staging, publish_to_catalog, publish_views
from orderloom.plans.staging import STAGING_ZONE
from orderloom.quality.integrity import publish_referential_log
from orderloom.sources.loader import Drop, LoadReport, load_drops
from orderloom.sources.raw import RAW_ZONE, LoadedRawTables
from orderloom.sources.zone import Zone

STAR_ZONE = "star"
FACT_ZONE = "fact"
QUALITY_ZONE = "quality"


@dataclass(frozen=True)
class PlatformReport:
    """The load and batch reports of a pipeline run, and the names of the published relations."""

    loads: list[LoadReport]
    batches: list[BatchReport]
    relations: list[str]


def run_platform(
    spark: SparkSession,
    drops: Sequence[Drop],
    root: str,
    as_of: datetime,
    enforce_widths: bool = True,
    database: str | None = None,
) -> PlatformReport:
    """Load the drops into ``<root>/raw``, merge them day by day into ``<root>/staging`` and publish the star schema.

    Lateness is evaluated at ``as_of``. The star schema is published as session views or, if ``database`` is set,
    written to ``<root>/star`` and registered in that database. Every step resumes from the state under ``root``, so it
    is safe to rerun after a failure or with additional drops. The report includes rolled-back batches.
    """
    raw_zone = Zone(spark, f"{root}/{RAW_ZONE}")
    staging_zone = Zone(spark, f"{root}/{STAGING_ZONE}")
    loads = load_drops(raw_zone, drops)
    batches = run_daily_batches(
        LoadedRawTables(raw_zone.snapshot()), staging_zone, enforce_widths
    )
    if database:
        relations = publish_to_catalog(
            Zone(spark, f"{root}/{STAR_ZONE}"), staging_zone.snapshot(), database, as_of
        )
    else:
        relations = publish_views(spark, staging_zone.snapshot(), as_of)
    return PlatformReport(loads, batches, relations)


def publish_stored_tables(
    spark: SparkSession, root: str, database: str | None = None
) -> list[str]:
    """Register the eight staging tables and both quality logs under ``root`` for SQL access, and return their names.

    The relations read the stored data, reflect all later commits and replace any existing definitions.
    """
    staging, quality = (
        Zone(spark, f"{root}/{name}") for name in (STAGING_ZONE, QUALITY_ZONE)
    )
    return publish_staging(staging, database) + publish_referential_log(
        quality, database
    )
