"""Max and sum measures, which can be partially aggregated and merged later."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerfold.functions.sql import quote_name, quote_text


@dataclass(frozen=True)
class Measure:
    """A max or sum aggregate of ``source``, a SQL expression evaluated per fact row.

    A measure is null until it has a non-null input. Reports fill nulls with zero only as the final step, because a
    zero in a partial aggregate would override a negative maximum merged in later.
    """

    name: str
    kind: Literal["max", "sum"]
    source: str

    def __post_init__(self) -> None:
        if self.kind not in ("max", "sum"):
            raise ValueError(f"a measure is a 'max' or a 'sum', not {self.kind!r}")

    def where(self, condition: str, name: str) -> "Measure":
        """Return a renamed copy of this measure that aggregates only rows matching a SQL condition."""
        return Measure(name, self.kind, f"CASE WHEN {condition} THEN {self.source} END")

    def of_rows(self) -> Column:
        """Return the expression that aggregates fact rows."""
        return expr(f"{self.kind}({self.source}) AS {quote_name(self.name)}")

    def of_parts(self) -> Column:
        """Return the expression that merges partial aggregates of this measure."""
        return expr(f"{self.kind}({quote_name(self.name)}) AS {quote_name(self.name)}")


ROW_COUNT = Measure("row_count", "sum", "1")
MAX_RATING = Measure("max_rating", "max", "rating")
MAX_VALUE = Measure("max_value", "max", "value")
SUM_VALUE = Measure("sum_value", "sum", "value")


def status_sum(status: str) -> Measure:
    """Build a measure that sums the value of invoices whose status is exactly ``status``."""
    return SUM_VALUE.where(f"status = {quote_text(status)}", f"sum_{status.lower()}")


# Statuses summed in the report: accounts receivable/payable (ARAP) and accrued (ACCR).
REPORTED_STATUSES = ("ARAP", "ACCR")
IS_REPORTED = f"status IN ({', '.join(map(quote_text, REPORTED_STATUSES))})"

SUM_ARAP, SUM_ACCR = STATUS_SUMS = tuple(
    status_sum(status) for status in REPORTED_STATUSES
)
AMOUNT = SUM_VALUE.where(IS_REPORTED, "amount")
REPORT_MEASURES = (MAX_RATING, *STATUS_SUMS)
