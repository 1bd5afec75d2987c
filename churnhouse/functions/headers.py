"""Matching of delivered headers to warehouse columns.

Two rules apply. The alias rule trims, lowercases and deletes spaces, then tries a column's candidates in order of
priority. The snake-case rule trims, lowercases and turns spaces into underscores, so `Phone Service` is
`phone_service` but `PhoneService` is unknown. Under both, the last of several equal headers wins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    concat,
    get,
    lit,
    replace,
    reverse,
    size,
    transform,
)

from churnhouse.functions.text import fold_case


@dataclass(frozen=True)
class SourceLayout:
    """The columns to look for in one kind of source.

    Attributes:
        aliases: Columns found by the alias rule, each with its normalised candidates by priority.
        known: Columns found by the snake-case rule.
        defaults: Values for columns that no header feeds. Others become null.
    """

    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    known: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """All target columns."""
        return (*self.aliases, *self.known)

    def match(self, headers: Sequence[str]) -> dict[str, int | None]:
        """Find each column's position, counted from 1, in one list of headers."""
        found = []
        for space, candidate_lists in self._rules():
            places = {
                header.strip().lower().replace(" ", space): place
                for place, header in enumerate(headers, 1)
            }
            found += [
                next(filter(None, map(places.get, names)), None)
                for names in candidate_lists
            ]
        return dict(zip(self.columns, found, strict=True))

    @cached_property
    def positions(self) -> Column:
        """What `match` finds, for the array column `headers`, as an array in the order of `columns`."""
        return concat(*(_find_header_positions(*rule) for rule in self._rules())).cast(
            "array<int>"
        )

    def _rules(self) -> list[tuple[str, list[list[str]]]]:
        """Return, for each rule in use, what a space becomes and the candidates of each of its columns."""
        rules = [
            ("", [list(names) for names in self.aliases.values()]),
            ("_", [[name] for name in self.known]),
        ]
        return [
            (space, candidate_lists)
            for space, candidate_lists in rules
            if candidate_lists
        ]


def _find_header_positions(space: str, candidate_lists: list[list[str]]) -> Column:
    def find_all(backwards: Column) -> Column:
        def first_present(names: Column) -> Column:
            from_end = array_remove(
                transform(names, lambda name: array_position(backwards, name)), 0
            )
            return size(backwards) + 1 - get(from_end, 0)

        return transform(lit(candidate_lists), first_present)

    normalised = transform(
        "headers", lambda header: replace(fold_case(header), lit(" "), lit(space))
    )
    # Passing the headers as a lambda's argument normalises them once, rather than once for every candidate.
    return transform(array(reverse(normalised)), find_all)[0]
