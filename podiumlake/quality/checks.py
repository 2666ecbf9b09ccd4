"""The types of data-quality check that can be declared on a table.

Checks are declarative. :mod:`podiumlake.quality.evaluation` runs them in batches, and
:mod:`podiumlake.quality.suite` defines the warehouse's checks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from podiumlake.functions.columns import quote_identifiers, quote_literals

ERROR, WARN, PASS = "error", "warn", "pass"

_UNLIMITED_OCCURRENCES = 2**63 - 1


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class holding a check's identifying fields and severity (error or warning)."""

    kind: str
    table: str
    columns: tuple[str, ...] = ()
    parent: str | None = None
    severity: str = ERROR


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Each row for which the SQL condition ``fails_when`` is true is a failure."""

    fails_when: str


@dataclass(frozen=True, kw_only=True)
class SameRowCount(Check):
    """A row count mismatch between the table and its ``parent`` is a single failure."""

    kind: str = "row_count"


@dataclass(frozen=True)
class KeySource:
    """An input to a key check: the non-null keys in ``columns`` of the rows that match ``where``.

    Each row adds ``occurrences`` to its key's count and allows that count to be at most ``permitted``.
    """

    table: str
    columns: tuple[str, ...]
    occurrences: int
    permitted: int
    where: str = "true"


@dataclass(frozen=True, kw_only=True)
class KeyCheck(Check, ABC):
    """A check that limits key occurrences; a key fails if its count exceeds the highest ``permitted`` of its rows."""

    @abstractmethod
    def mentions(self) -> list[KeySource]:
        """Return the key sources used to evaluate this check."""


@dataclass(frozen=True, kw_only=True)
class Unique(KeyCheck):
    """Each duplicated combination of non-null values is a failure."""

    kind: str = "unique"

    def mentions(self) -> list[KeySource]:
        return [KeySource(self.table, self.columns, occurrences=1, permitted=1)]


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(KeyCheck):
    """Each distinct non-null value outside ``allowed`` is a failure."""

    kind: str = "accepted_values"
    allowed: tuple[str | int, ...]

    @property
    def unlisted(self) -> str:
        """The SQL predicate matching rows whose value is not in ``allowed``."""
        return f"string({quote_identifiers(*self.columns)}) not in ({quote_literals(*map(str, self.allowed))})"

    def mentions(self) -> list[KeySource]:
        return [
            KeySource(
                self.table,
                self.columns,
                occurrences=1,
                permitted=0,
                where=self.unlisted,
            )
        ]


@dataclass(frozen=True, kw_only=True)
class Relationship(KeyCheck):
    """Each row whose non-null foreign key has no matching ``parent_key`` in the ``parent`` table is a failure."""

    kind: str = "relationships"
    parent_key: str

    def mentions(self) -> list[KeySource]:
        return [
            KeySource(self.table, self.columns, occurrences=1, permitted=0),
            KeySource(
                self.parent,
                (self.parent_key,),
                occurrences=0,
                permitted=_UNLIMITED_OCCURRENCES,
            ),
        ]
