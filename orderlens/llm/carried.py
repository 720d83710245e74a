"""Taking a table's other columns through an operator unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Carried:
    """The columns ``names`` of a table, under names that clash with none.

    ``read`` has the columns that the operator reads itself, by the names it gives
    them. These are not taken along a second time.
    """

    def __init__(self, table: DataFrame, names: Sequence[str], read: Mapping[str, str] | None = None):
        self.names = {f"carried_{i}": name for i, name in enumerate(names)}
        self.schema = "".join(f", {new} {table.schema[old].dataType.simpleString()}" for new, old in self.names.items())
        own = {old: new for new, old in (read or {}).items()}
        self.places = {new: own.get(old, new) for new, old in self.names.items()}

    @property
    def columns(self) -> list[Column]:
        return [F.col(f"`{old}`").alias(new) for new, old in self.names.items() if self.places[new] == new]

    def of(self, block) -> dict:
        return {name: block.column(place) for name, place in self.places.items()}
