"""Track the retention cutoff so later jobs neither restore expired rows nor lose their aggregates."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column

from skyledger.functions import times
from skyledger.operators import filters
from skyledger.sources.warehouse import Warehouse

_HORIZON_KEY = "retention_horizon"


@dataclass(frozen=True)
class Horizon:
    """Retention cutoff: readings at least `years` calendar years old at `as_of` have expired."""

    as_of: datetime
    years: int

    @classmethod
    def of(cls, store: Warehouse) -> "Horizon | None":
        """Return the warehouse's retention horizon, or None if retention has never run."""
        metadata = store.marks.get(_HORIZON_KEY)
        return (
            cls(datetime.fromisoformat(metadata["as_of"]), metadata["years"])
            if metadata
            else None
        )

    def record(self, store: Warehouse) -> None:
        """Save this horizon to `store`, unless it already has a later cutoff."""
        latest = max(filter(None, [self, Horizon.of(store)]), key=Horizon._reach)
        store.marks[_HORIZON_KEY] = {
            "as_of": latest.as_of.isoformat(),
            "years": latest.years,
        }

    def retains(self) -> Column:
        """Return a predicate matching readings within the retention period."""
        return filters.is_retained(self.as_of, self.years)

    def last_date(self) -> date:
        """Return the last UTC date for which some or all readings may have expired."""
        as_of_date = times.utc(self.as_of).date()
        year = as_of_date.year - self.years
        if as_of_date.month == 2 and (as_of_date + times.DAY).month == 3:
            return date(year, 3, 1) - times.DAY
        return as_of_date.replace(year=year)

    def _reach(self) -> tuple:
        return self.last_date(), times.utc(self.as_of).time()
