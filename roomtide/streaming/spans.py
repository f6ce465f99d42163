"""Maintain tables of dashboard session spans incrementally from the request log."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.joins import union_all
from roomtide.plans import sessions
from roomtide.session import cached
from roomtide.sources.catalog import Warehouse

TableReader = Callable[[str], DataFrame]


class SessionSpans:
    """Maintains the table ``name`` with the spans ``build_spans`` derives from session requests.

    The first refresh processes the whole log. Later refreshes recompute only the sessions that
    appear in new log files and replace their stored spans.
    """

    def __init__(
        self,
        name: str,
        build_spans: Callable[[DataFrame], DataFrame],
        read_table: TableReader,
        warehouse: Warehouse,
    ) -> None:
        self._table = warehouse.table(name)
        self._derive = build_spans
        self._read = read_table
        self._files: set[str] = set()

    def current(self, extra_stale_sessions: DataFrame | None = None) -> DataFrame:
        """Refresh and return all spans, also recomputing those of ``extra_stale_sessions``."""
        requests = self._read("user_requests")
        files = set(requests.inputFiles())
        if not self._files or not self._files <= files:
            self._table.replace(self._derive(requests))
        else:
            stale_dfs = [] if extra_stale_sessions is None else [extra_stale_sessions]
            if new_files := sorted(files - self._files):
                reader = requests.sparkSession.read.schema(requests.schema)
                stale_dfs.append(reader.parquet(*map(unquote, new_files)))
            if stale_dfs:
                self._redo(
                    union_all(stale_dfs).select("session_id").distinct(), requests
                )
        self._files = files
        return self._table.read().filter(F.col("since").isNotNull())

    def _redo(self, stale_sessions: DataFrame, requests: DataFrame) -> None:
        with cached(stale_sessions):
            spans = self._derive(
                requests.join(stale_sessions, "session_id", "left_semi")
            )
            # ID-only rows act as tombstones for sessions that no longer have any spans.
            self._table.upsert(union_all([spans, stale_sessions]))


class Subscriptions:
    """Tracks the time spans during which each session is subscribed to each room."""

    def __init__(self, read_table: TableReader, warehouse: Warehouse) -> None:
        self._read, self._room_files = read_table, set()
        self._spans = SessionSpans(
            "followings",
            lambda df: sessions.build_subscription_spans(df, read_table("rooms")),
            read_table,
            warehouse,
        )

    def spans(self) -> DataFrame:
        """Return the current subscription spans. Room changes only affect building subscribers."""
        room_files = set(self._read("rooms").inputFiles())
        stale_sessions = None
        if room_files != self._room_files:
            stale_sessions = self._read("user_requests").filter(
                "request_type = 'subscribe.building'"
            )
        spans, self._room_files = self._spans.current(stale_sessions), room_files
        return spans


def build_admin_connection_spans(
    read_table: TableReader, warehouse: Warehouse
) -> SessionSpans:
    """Return a ``SessionSpans`` that tracks when each session is connected as an admin."""
    return SessionSpans(
        "admin_connections", sessions.admin_connections, read_table, warehouse
    )
