"""Binary search in a small sorted table embedded in the query plan as a literal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SortedTable:
    """A lookup table of bounded size, sorted ascending, that is searched per input row without a join."""

    json: str
    size: int
    schema: StructType

    @classmethod
    def fetch(cls, df: DataFrame, max_rows: int) -> SortedTable | None:
        """Collect ``df`` to the driver, or return None if it has more than ``max_rows`` rows."""
        sorted_rows = F.sort_array(F.collect_list(F.struct(*df.columns)))
        json, size = (
            df.limit(max_rows + 1)
            .agg(F.to_json(sorted_rows, _JSON_OPTIONS), F.count("*"))
            .first()
        )
        return cls(json, size, df.schema) if size <= max_rows else None

    def count_up_to(self, value: Column) -> Column:
        """Count the rows less than or equal to ``value``, a struct of this table's columns."""
        rows = self.array()
        strides = [
            1 << power for power in reversed(range(max(self.size.bit_length(), 1)))
        ]

        def advance(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(rows, offset + stride - 1) <= value, offset + stride
            ).otherwise(offset)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def first_above(self, value: Column) -> Column:
        """Return the smallest row greater than ``value``, or null if there is none."""
        return F.get(self.array(), self.count_up_to(value))

    def array(self) -> Column:
        """Return all rows as a constant array of structs."""
        return F.from_json(F.lit(self.json), ArrayType(self.schema), _JSON_OPTIONS)
