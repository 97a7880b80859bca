"""The result that a job reports for each target table or day."""

from typing import NamedTuple


class JobOutcome(NamedTuple):
    """The row counts of a ``target`` before and after a job, and whether the job wrote it."""

    target: str
    written: bool
    rows_before: int
    rows_after: int

    @property
    def state(self) -> str:
        return "written" if self.written else "skipped"

    @property
    def emptied(self) -> bool:
        """Whether the target lost all its rows. This does not fail the run, but is rarely intended."""
        return self.rows_before > 0 and self.rows_after == 0

    def __str__(self) -> str:
        warning = " (EMPTIED)" if self.emptied else ""
        return f"{self.target}: {self.state}, {self.rows_before} rows before, {self.rows_after} after{warning}"
