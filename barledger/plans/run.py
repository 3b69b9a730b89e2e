"""Run identity and configuration."""

import hashlib
import json
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

from barledger.operators.planning import OVERLAP_DAYS

# Time of day used for the clock of a run that loads a whole delivery.
DELIVERY_RUN_TIME = time(23, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """Settings that make a run reproducible. No bar or watermark depends on the wall clock.

    ``clock`` is the logical timestamp of every row written; its UTC date ends every load window.
    ``refresh`` selects the latest files instead of reusing cached ones. ``full_history`` ignores
    the watermarks and reloads everything. ``provider`` restricts the run to that provider's
    series, ``symbols`` to those symbols, and ``only_failed`` to series whose last load failed.
    ``only_listed`` indicates that the job supplies an explicit list of series. A ``timed`` run
    records its wall-clock start and end in both run logs; other runs use ``clock`` for both times.
    """

    run_id: str
    clock: datetime
    overlap_days: int = OVERLAP_DAYS
    refresh: bool = True
    full_history: bool = False
    provider: str | None = None
    symbols: tuple[str, ...] = ()
    only_failed: bool = False
    only_listed: bool = False
    timed: bool = False

    def __post_init__(self):
        if self.clock.tzinfo is None:
            raise ValueError("the clock of a run needs a time zone")
        if self.overlap_days < 0:
            raise ValueError("a negative overlap would skip bars")

    @classmethod
    def at(
        cls, clock: datetime, job: str = "eod", environment: str = "dev", **settings
    ) -> "Run":
        """Create a run with a time-sortable id, such as ``20240628T230000Z_eod_dev``.

        A run restricted to a subset of series gets a scope hash suffix to keep its id distinct.
        """
        run = cls(
            f"{clock.astimezone(UTC):%Y%m%dT%H%M%SZ}_{job}_{environment}",
            clock,
            **settings,
        )
        return replace(run, run_id=run.run_id + run.scope_suffix)

    @classmethod
    def of_delivery(cls, day: date, **settings) -> "Run":
        """Create the run for a delivery date. The same delivery always gets the same id."""
        return cls.at(datetime.combine(day, DELIVERY_RUN_TIME), **settings)

    @property
    def today(self) -> date:
        return self.clock.astimezone(UTC).date()

    @property
    def is_narrow(self) -> bool:
        """Whether the run is restricted to a subset of series and must write only their rows."""
        return bool(
            self.provider or self.symbols or self.only_failed or self.only_listed
        )

    @property
    def scope(self) -> str:
        """The settings that define what the run loads, as JSON. Each run id has only one scope."""
        field_names = ["provider", "only_failed", "only_listed", "full_history"]
        symbols = {"symbols": sorted(set(self.symbols))}
        return json.dumps({name: getattr(self, name) for name in field_names} | symbols)

    @property
    def scope_suffix(self) -> str:
        return (
            f"_{hashlib.sha256(self.scope.encode()).hexdigest()[:8]}"
            if self.is_narrow
            else ""
        )

    def now(self) -> datetime:
        """Return the log timestamp: current time in whole seconds if ``timed``, else ``clock``."""
        return datetime.now(UTC).replace(microsecond=0) if self.timed else self.clock

    @property
    def opening(self) -> str:
        """The label of the writes that open the run's log rows."""
        return f"{self.run_id}-open"

    @property
    def closing(self) -> str:
        """The label of the writes that close the run's log rows."""
        return f"{self.run_id}-close"
