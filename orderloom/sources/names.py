"""SQL views over a zone's tables that track its latest commit.

All of a zone's views select from one internal commit view, which unions the tables of a commit. Each commit replaces
only that view, so all views update atomically, and Spark's optimizer prunes the tables that a query does not use. If a
writer crashes just after committing, the views stay on the previous commit until the next one.
"""

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from orderloom.sources.zone import Snapshot

_DATABASES = "_named_in"


def register_views(
    snapshot: "Snapshot",
    columns: Mapping[str, Sequence[str]],
    database: str | None = None,
) -> list[str]:
    """Register views over the given table columns and return their names. Without a ``database`` they are temporary."""
    zone = snapshot.zone
    commit_view = _commit_view_name(snapshot)
    table_names = ",".join(columns)
    if database:
        zone.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        zone.files.publish(
            f"{zone.root}/{_DATABASES}/database={database}", table_names.encode()
        )
    else:
        zone.spark.conf.set(f"orderloom.{commit_view}", table_names)
    _update_commit_view(snapshot, list(columns), database)
    source = f"FROM {qualified_name(database, commit_view)} WHERE _table ="
    return [
        create_view(
            zone.spark,
            database,
            table,
            f"SELECT {', '.join(column_names)} {source} '{table}'",
        )
        for table, column_names in columns.items()
    ]


def repoint_views(snapshot: "Snapshot") -> None:
    """Point all of the zone's views, in this session and in its catalog's databases, at the given snapshot."""
    zone = snapshot.zone
    if table_names := zone.spark.conf.get(
        f"orderloom.{_commit_view_name(snapshot)}", None
    ):
        _update_commit_view(snapshot, table_names.split(","), None)
    for marker_file in zone.files.children(f"{zone.root}/{_DATABASES}"):
        if zone.spark.catalog.databaseExists(
            _quote_identifier(database := marker_file.name.partition("=")[2])
        ):
            _update_commit_view(
                snapshot,
                zone.files.read(marker_file.path).decode().split(","),
                database,
            )


def create_view(
    spark: SparkSession, database: str | None, name: str, query: str
) -> str:
    """Create or update a view and return its name. Spark re-resolves the SQL text each time the view is used."""
    view = qualified_name(database, name)
    if not database:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
        return name
    # Use ALTER for an existing view, because CREATE OR REPLACE would briefly drop it.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
    return f"{database}.{name}"


def qualified_name(database: str | None, name: str) -> str:
    return f"{_quote_identifier(database)}.{name}" if database else name


def _commit_view_name(snapshot: "Snapshot") -> str:
    return f"_commit_{sha256(snapshot.zone.root.encode()).hexdigest()[:16]}"


def _update_commit_view(
    snapshot: "Snapshot", tables: Sequence[str], database: str | None
) -> None:
    spark = snapshot.zone.spark
    types = {
        name: data_type
        for table in tables
        for name, data_type in snapshot.stored[table].columns.items()
    }

    def build_select(table: str) -> str:
        schema = snapshot.stored[table].columns
        columns = (
            name if name in schema else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in types.items()
        )
        source = f"({_files_sql(snapshot, table)})" if database else f"{{{table}}}"
        return f"SELECT '{table}' AS _table, {', '.join(columns)} FROM {source}"

    union_sql = " UNION ALL ".join(map(build_select, tables))
    if database:
        create_view(spark, database, _commit_view_name(snapshot), union_sql)
    else:
        spark.sql(
            union_sql, **{table: snapshot[table] for table in tables}
        ).createOrReplaceTempView(_commit_view_name(snapshot))


def _files_sql(snapshot: "Snapshot", table: str) -> str:
    """Build a query that reads a table directly from its files, since a catalog view can store only SQL text."""
    metadata = snapshot.stored[table]
    if not metadata.rows:
        return f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in metadata.columns.items())} LIMIT 0"
    select = f"SELECT {', '.join(metadata.columns)} FROM"
    base, updates = (
        f"parquet.{_quote_identifier(snapshot.pattern(table, f))}"
        for f in (metadata.folders, metadata.update_folders)
    )
    if not metadata.updated_rows:
        return f"{select} {base}"
    return f"{select} {updates} UNION ALL {select} {base} LEFT ANTI JOIN {updates} USING ({', '.join(metadata.keys)})"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
