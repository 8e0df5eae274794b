"""Keep the latest version of each key across batches, regardless of arrival order.

Unlike in the daily merge, a late-arriving older version does not overwrite a newer one. This applies to every entity
that is staged only from its own versions, which excludes products and geolocation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.operators.upsert import sum_rule
from orderloom.operators.versions import version_ordering_sql, select_latest_versions
from orderloom.plans.entities import Entity
from orderloom.plans.gates import accepted_rows
from orderloom.plans.staging import with_staged_values


def latest_per_key(
    entity: Entity, raw_df: DataFrame, seen_at: Column | None = None
) -> DataFrame:
    """Return the latest staged record per key of a batch or stream, with its ``loaded_at`` and ``version_count``.

    If ``seen_at`` is given, its minimum and maximum per key are added as ``first_seen`` and ``last_seen``.
    """
    versions = with_staged_values(entity, accepted_rows(entity, raw_df))
    extra_aggs = {"version_count": count("*")}
    if seen_at is not None:
        versions = versions.withColumn("seen_at", seen_at)
        extra_aggs |= {"first_seen": F.min("seen_at"), "last_seen": F.max("seen_at")}
    value_columns = [*entity.attribute_names, "loaded_at"]
    return select_latest_versions(
        versions, entity.key_names, entity.newest_by, value_columns, **extra_aggs
    )


def keep_latest_rule(entity: Entity) -> dict[str, str]:
    """Build the upsert rule for :func:`latest_per_key` output: keep the newer record and sum the version counts."""
    new, old = (
        version_ordering_sql(entity.newest_by, entity.attribute_names, prefix)
        for prefix in ("new.", "old.")
    )
    updates = {
        name: f"if({new} > {old}, new.{name}, old.{name})"
        for name in [*entity.attribute_names, "loaded_at"]
    }
    return updates | sum_rule(["version_count"])
