"""Table change detection with persisted state and a journal of triggered job requests."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import create_local_df
from forecourt.operators.fingerprint import (
    Fingerprint,
    WatchState,
    check_for_change,
    compute_fingerprints_as_of,
)
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table

_CHECK_SCHEMA = (
    "checked_at timestamp, row_count long, fingerprint string, statistics string, "
    "decision string, reasons array<string>, last_trigger_at timestamp"
)


class ChangeDetector:
    """Detect table changes and record the resulting job requests in a journal.

    Check results and detector state are committed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        numeric: Sequence[str],
        arrival_col: str,
    ):
        self._spark = spark
        self._watched = columns, numeric, arrival_col
        self.checks = Table(spark, f"{folder}/checks")
        self.requests = Journal(spark, f"{folder}/requests")

    def _resume(self) -> tuple[datetime | None, WatchState]:
        """Load the last check's timestamp and the state committed with it."""
        metadata = self.checks.metadata()
        if not metadata:
            return None, WatchState()
        checked_at = datetime.fromisoformat(metadata["checked_at"])
        if metadata["fingerprint"] is None:
            return checked_at, WatchState()
        triggered_at = datetime.fromisoformat(metadata["last_trigger_at"])
        return checked_at, WatchState(
            Fingerprint(*metadata["fingerprint"]), triggered_at
        )

    def _request(
        self, requested_at: datetime, reasons: Sequence[str], row_count: int
    ) -> None:
        """Record a job request idempotently.

        An earlier run may have recorded the request and stopped before committing its state.
        """
        latest = self.requests.latest()
        if (
            latest is None
            or datetime.fromisoformat(latest["requested_at"]) < requested_at
        ):
            self.requests.append(
                {
                    "requested_at": requested_at,
                    "reasons": reasons,
                    "row_count": row_count,
                }
            )

    def check(
        self,
        df: DataFrame,
        check_times: Sequence[datetime],
        force: bool = False,
        defer: bool = False,
    ) -> DataFrame:
        """Run pending checks and return all results in the range of ``check_times``.

        ``check_times`` must be in ascending order. ``force`` makes the last check trigger
        unconditionally. With ``defer``, a change detected during the cooldown triggers at the
        first check after the cooldown ends.
        """
        checked_at, state = self._resume()
        pending = [ts for ts in check_times if checked_at is None or ts > checked_at]
        if force and not pending:
            raise ValueError(
                f"a forced check must be later than the last one, at {checked_at}"
            )
        check_rows = []
        for ts, fingerprint in zip(
            pending,
            compute_fingerprints_as_of(df, *self._watched, pending),
            strict=True,
        ):
            is_forced = force and ts == pending[-1]
            result = check_for_change(
                state, fingerprint, ts, force=is_forced, defer=defer
            )
            state = result.state
            check_rows.append(
                (
                    ts,
                    *fingerprint,
                    result.decision,
                    result.reasons,
                    state.last_trigger_at,
                )
            )
            if result.triggered:
                self._request(ts, result.reasons, fingerprint.row_count)
        if check_rows:
            new_checks_df = create_local_df(self._spark, check_rows, _CHECK_SCHEMA)
            self.checks.append(
                new_checks_df, metadata={"checked_at": pending[-1], **asdict(state)}
            )
        checks_df = self.checks.read().filter(
            F.col("checked_at").between(check_times[0], check_times[-1])
        )
        return checks_df.drop("statistics", "reasons")
