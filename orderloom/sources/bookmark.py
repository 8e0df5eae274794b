"""Job bookmarks for incremental reads of the raw tables."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from orderloom.sources.raw import RawTables, ReadPosition
from orderloom.sources.schemas import RAW_TABLES, TRANSLATIONS
from orderloom.sources.zone import Snapshot
from orderloom.tables import LazyTables, Tables


class Bookmark:
    """A job's read positions in the given raw ``tables``, stored in its zone's progress metadata.

    Positions are committed atomically with the job's output, so every raw row is processed exactly once.
    """

    def __init__(
        self, raw: RawTables, snapshot: Snapshot, tables: Iterable[str] = RAW_TABLES
    ):
        self._raw = raw
        self._tables = list(tables)
        self._stored = snapshot.progress.setdefault("positions", {})

    def pending_loads(self, end_date: date = date.max) -> dict[str, list[ReadPosition]]:
        """Return the end positions of each table's unread loads through ``end_date``."""
        return {
            table: [
                end
                for end in end_positions
                if end.day <= end_date and not self._position(table).has_seen(end)
            ]
            for table, end_positions in self._raw.load_ends(self._tables).items()
        }

    def pending_rows(self, end_date: date = date.max) -> Tables:
        """Return the unread rows through ``end_date``. The translations lookup table is always read in full."""
        positions = {table: self._position(table) for table in self._tables} | {
            TRANSLATIONS: ReadPosition()
        }
        return LazyTables(
            positions, lambda table: self._raw.unread(table, positions[table], end_date)
        )

    def consumed_rows(self) -> Tables:
        """Return the rows that have already been read."""
        return LazyTables(
            self._tables, lambda table: self._raw.seen(table, self._position(table))
        )

    def advance(self, end_date: date = date.max) -> None:
        """Mark all loads through ``end_date`` as read. This is persisted only if the transaction commits."""
        for table, end_positions in self.pending_loads(end_date).items():
            self._stored[table] = reduce(
                ReadPosition.extended_to, end_positions, self._position(table)
            ).to_json()

    def _position(self, table: str) -> ReadPosition:
        return ReadPosition.from_json(self._stored.get(table))
