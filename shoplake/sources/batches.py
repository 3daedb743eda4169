"""Batches of raw rows, defined by ingestion time range."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from math import inf

from pyspark.sql.functions import col

from shoplake.functions.times import epoch_micros, timestamp_literal
from shoplake.sources.raw import RawTables


@dataclass(frozen=True)
class Batch:
    """The rows with ``stored_at`` in the range ``[since, until)``. None leaves that end unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    @property
    def name(self) -> str:
        """The batch identifier used in directory and marker file names."""
        return "-to-".join(
            "open" if bound is None else str(epoch_micros(bound))
            for bound in (self.since, self.until)
        )

    def partly_repeats(self, other_name: str) -> bool:
        """Return whether ``other_name`` is the :attr:`name` of a different batch that overlaps this one."""
        (since, until), (other_since, other_until) = _parse_batch_range(
            self.name
        ), _parse_batch_range(other_name)
        return other_name != self.name and max(since, other_since) < min(
            until, other_until
        )

    def of(self, raw: RawTables) -> RawTables:
        """Filter the raw tables to this batch's time range."""
        if self.since is not None:
            raw = raw.where(col("stored_at") >= timestamp_literal(self.since))
        if self.until is not None:
            raw = raw.where(col("stored_at") < timestamp_literal(self.until))
        return raw


def _parse_batch_range(name: str) -> tuple[float, float]:
    since, until = name.split("-to-")
    return -inf if since == "open" else int(since), (
        inf if until == "open" else int(until)
    )


def split_into_batches(boundaries: Sequence[datetime]) -> list[Batch]:
    """Return batches split at ``boundaries`` that together cover every row exactly once."""
    return [
        Batch(since, until)
        for since, until in pairwise([None, *sorted(boundaries), None])
    ]


def get_as_of_and_current_tables(
    raw: RawTables, as_of: datetime
) -> tuple[RawTables, RawTables]:
    """Return the raw tables as they were at ``as_of``, followed by the current tables."""
    return Batch(until=as_of).of(raw), raw
