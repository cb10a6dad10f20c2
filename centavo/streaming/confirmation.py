"""Confirm feed lines by matching them to landed files that contain the same transaction.

Feed lines and landings that can still be matched are stored in hourly partitions by arrival time,
and expire one partition at a time. A batch looks up waiting lines only for ids that landed in it.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.distributed.lookup import lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import MIN, add_running_aggregates
from centavo.operators.parsing import split_csv_lines, split_feed_lines
from centavo.schemas import LONG, TIMESTAMP_NTZ, STRING, struct
from centavo.sources.store import Patch, Snapshot, Table
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    Changes,
    start_batch_commits,
)

_LINE_COLUMNS = {"msg_id": LONG, "id": STRING, "received_at": TIMESTAMP_NTZ}
_LANDING_COLUMNS = {"id": STRING, "file_id": LONG, "landed_at": TIMESTAMP_NTZ}
_MATCH_SCHEMA = struct(**_LINE_COLUMNS | _LANDING_COLUMNS)

# A confirmed line remains in this table until its hourly partition expires.
WAITING_LINES = Table(
    "waiting_lines", struct(**_LINE_COLUMNS, hour=STRING), section="hour"
)
RECENT_LANDINGS = Table(
    "recent_landings", struct(**_LANDING_COLUMNS, hour=STRING), section="hour"
)
OPEN_MATCHES = Table("open_matches", _MATCH_SCHEMA)
CONFIRMED_LINES = Table("confirmed_lines", _MATCH_SCHEMA, appended=True)
OVERDUE_LINES = Table("overdue_lines", struct(**_LINE_COLUMNS), appended=True)

_HOUR = timedelta(hours=1)


def start_confirmation(
    feed_lines: DataFrame,
    landed_lines: DataFrame,
    folder: str,
    every: str | None = DEFAULT_INTERVAL,
    within_hours: int = 72,
    grace_hours: int = 24,
) -> StreamingQuery:
    """Confirm each feed line whose id lands in a file at most `within_hours` after its arrival.

    The earliest matching file is used, with ties broken by the smallest `file_id`. Only non-zero,
    digit-only ids are matched. Because a tied file could still replace it, a match stays in
    `OPEN_MATCHES` until a later file lands, and then moves to `CONFIRMED_LINES`.

    An unconfirmed line is appended to `OVERDUE_LINES` once a file lands after its deadline or, if
    the file stream is idle, once the feed is `grace_hours` past the deadline. A file that landed
    on time but is processed late still confirms the line. Use `confirmed_lines` and
    `overdue_lines` to read the current status.

    Each stream must be ordered by its own event time, but either may be ahead of the other.
    """
    feed_df = split_feed_lines(feed_lines).select(*_LINE_COLUMNS)
    landings_df = split_csv_lines(landed_lines.filter(F.col("line_no") != 1)).select(
        *_LANDING_COLUMNS
    )
    valid_id = F.when(F.col("id").rlike(r"\A0*+[1-9][0-9]*+\z"), F.col("id"))
    hour = F.substring_index(
        F.coalesce("received_at", "landed_at").cast(STRING), ":", 1
    )
    events_df = feed_df.unionByName(landings_df, allowMissingColumns=True)
    step = _ConfirmationStep(within_hours * _HOUR, grace_hours * _HOUR).step
    return start_batch_commits(
        events_df.withColumns({"id": valid_id, "hour": hour}), folder, step, every
    )


def confirmed_lines(snapshot: Snapshot) -> DataFrame:
    """Return all matches, both finalized and open."""
    return snapshot.read(CONFIRMED_LINES).union(snapshot.read(OPEN_MATCHES))


def overdue_lines(snapshot: Snapshot) -> DataFrame:
    """Return the lines that were marked overdue and are still unconfirmed."""
    return snapshot.read(OVERDUE_LINES).join(
        confirmed_lines(snapshot), "msg_id", "anti"
    )


@dataclass(frozen=True)
class _Side:
    """One input stream's rows with a valid id in a batch, and their hourly partitions.

    `was` and `now` hold the stream's maximum event time before and after the batch.
    """

    rows: DataFrame
    hours: list[str]
    was: datetime
    now: datetime

    @classmethod
    def of(cls, batch: Batch, time_column: str) -> "_Side":
        df = batch.rows.dropna(subset=time_column)
        hours = F.collect_set(F.when(F.col("id").isNotNull(), F.col("hour")))
        batch_max, hours = df.agg(F.max(time_column).cast(STRING), hours).first()
        previous_max = batch.before.notes.get(time_column, str(datetime.min))
        batch.notes[time_column] = current_max = max(
            previous_max, batch_max or previous_max
        )
        return cls(
            df.dropna(subset="id"),
            hours,
            *map(datetime.fromisoformat, (previous_max, current_max)),
        )


@dataclass(frozen=True)
class _ConfirmationStep:
    within: timedelta
    grace: timedelta

    def step(self, batch: Batch) -> Changes:
        # Materialize first to avoid parsing the whole batch again on each use.
        batch.rows, snapshot = materialize(batch.rows), batch.before
        feed = _Side.of(batch, "received_at")
        files = _Side.of(batch, "landed_at")
        changes = {}
        unmatched_df = feed.rows
        matched_df = OPEN_MATCHES.empty(snapshot.spark)

        if (
            files.hours
            or files.now > files.was
            or (feed.hours and files.was >= feed.was)
        ):
            lines = materialize(
                _with_next_landing(self._contenders(snapshot, feed, files))
            )
            is_on_time = F.col("landed_at") <= F.col("received_at") + self.within
            matched_df = lines.filter(is_on_time)
            unmatched_df = lines.filter(~is_on_time.eqNullSafe(True))
            is_final = F.col("landed_at") < _timestamp_lit(files.now)
            changes[CONFIRMED_LINES] = matched_df.filter(is_final)
            changes[OPEN_MATCHES] = matched_df.filter(~is_final)
            unmatched_df = unmatched_df.dropna(
                subset="hour"
            )  # Rows with a null hour are already stored.

        start = self._due(feed.was, files.was)
        end = self._due(feed.now, files.now)
        if _hours_between(
            [*snapshot.sections_of(WAITING_LINES), *feed.hours], datetime.min, end
        ):
            hours = _hours_between(snapshot.sections_of(WAITING_LINES), start, end)
            waiting_df = _get_unconfirmed_lines(
                snapshot.read(WAITING_LINES, hours), snapshot, start
            )
            lines = waiting_df.join(matched_df, "msg_id", "anti").union(
                unmatched_df.select(*_LINE_COLUMNS)
            )
            changes[OVERDUE_LINES] = lines.filter(
                F.col("received_at") < _timestamp_lit(end)
            )

        line_cutoff = _saturating_subtract(files.now, self.within)
        return changes | {
            WAITING_LINES: _append_and_expire(
                line_cutoff, WAITING_LINES, snapshot, unmatched_df, feed.hours
            ),
            RECENT_LANDINGS: _append_and_expire(
                feed.now, RECENT_LANDINGS, snapshot, files.rows, files.hours
            ),
        }

    def _contenders(self, snapshot: Snapshot, feed: _Side, files: _Side) -> DataFrame:
        """Union the batch's rows with the stored lines and landings they may match or supersede."""
        open_matches_df = snapshot.read(OPEN_MATCHES)
        candidate_dfs = [
            open_matches_df.select(*_LINE_COLUMNS),
            open_matches_df.select(*_LANDING_COLUMNS),
        ]
        if feed.hours:
            candidate_dfs.append(snapshot.read(RECENT_LANDINGS).drop("hour"))
        if files.hours and snapshot.sections_of(WAITING_LINES):
            landed_ids_df = files.rows.select("id").distinct()
            waiting_df = lookup(
                snapshot.read(WAITING_LINES), landed_ids_df, ["id"], "semi"
            )
            candidate_dfs.append(
                _get_unconfirmed_lines(
                    waiting_df, snapshot, _saturating_subtract(files.was, self.within)
                )
            )
        events_df = feed.rows.union(files.rows)
        for candidate_df in candidate_dfs:
            events_df = events_df.unionByName(candidate_df, allowMissingColumns=True)
        return materialize(events_df)

    def _due(self, max_feed_time: datetime, max_file_time: datetime) -> datetime:
        """Return the `received_at` cutoff before which unconfirmed lines are overdue."""
        return _saturating_subtract(
            max(max_file_time, _saturating_subtract(max_feed_time, self.grace)),
            self.within,
        )


def _get_unconfirmed_lines(
    waiting_df: DataFrame, snapshot: Snapshot, since: datetime
) -> DataFrame:
    """Return the unmatched waiting lines received at or after `since`."""
    is_recent = F.col("received_at") >= _timestamp_lit(since)
    matched_df = confirmed_lines(snapshot).filter(is_recent)
    return (
        waiting_df.filter(is_recent)
        .join(matched_df, "msg_id", "anti")
        .select(*_LINE_COLUMNS)
    )


def _append_and_expire(
    cutoff: datetime, table: Table, snapshot: Snapshot, df: DataFrame, hours: list[str]
) -> Patch:
    """Build a patch that appends `df` to its `hours` and expires partitions ending by `cutoff`."""
    stored_hours = snapshot.sections_of(table)
    expired_hours = stored_hours - set(
        _hours_between(stored_hours, cutoff, datetime.max)
    )
    if hours := _hours_between(hours, cutoff, datetime.max):
        return Patch(df.filter(F.col("hour") >= min(hours)), hours, expired_hours)
    return Patch(retired=expired_hours)


def _hours_between(
    hours: list[str] | set[str], start: datetime, end: datetime
) -> list[str]:
    """Return the hours that overlap the half-open interval `[start, end)`."""
    start_hour = start.replace(minute=0, second=0, microsecond=0)
    return [
        hour
        for hour in hours
        if start < end and start_hour <= datetime.fromisoformat(hour) < end
    ]


def _saturating_subtract(timestamp: datetime, delta: timedelta) -> datetime:
    return max(timestamp, datetime.min + delta) - delta


def _timestamp_lit(timestamp: datetime) -> Column:
    return F.lit(str(timestamp)).cast(TIMESTAMP_NTZ)


def _with_next_landing(events_df: DataFrame) -> DataFrame:
    """Return each feed line with the first landing of its id at or after its arrival.

    A stream-stream join would produce a Cartesian product for each repeated id. Instead, both
    sides are sorted together, latest first, and each line takes the running minimum landing.
    """
    is_landing = F.col("landed_at").isNotNull()
    reverse_time_key = F.lit("2000-01-01").cast(TIMESTAMP_NTZ) - F.coalesce(
        "received_at", "landed_at"
    )
    landing = F.when(is_landing, F.struct("landed_at", "file_id"))
    return (
        add_running_aggregates(
            events_df, ["id"], [reverse_time_key], {"next": landing}, MIN
        )
        .filter(~is_landing)
        .select(*_LINE_COLUMNS, "hour", "next.*")
    )
