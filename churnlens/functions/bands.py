"""Banding of numeric columns into labelled ranges, and the band definitions in use.

A band list is ``cuts`` and ``labels`` with one more label than cuts. The first cut the value
satisfies picks the label; a value above every cut, or null, gets the last label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    cuts: tuple
    labels: tuple
    inclusive: bool  # True: value <= cut; False: value < cut

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("a band list needs one more label than cuts")

    def column(self, c: str | Column) -> Column:
        return band(c, self.cuts, self.labels, self.inclusive)

    def order(self, c: str | Column) -> Column:
        """Position of a label in this band list (1-based), for sorting by band."""
        return F.array_position(F.array(*[F.lit(x) for x in self.labels]), c)


def band(c: str | Column, cuts: Sequence, labels: Sequence[str], inclusive: bool = True) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for cut, label in zip(cuts, labels):
        cond = (c <= F.lit(cut)) if inclusive else (c < F.lit(cut))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


# Analysis bands of monthly price (value < cut) and tenure in months (value <= cut). The
# labels use the en dash U+2013.
PRICE_BANDS = Bands((30, 60, 90), ("<30", "30–59", "60–89", "90+"), inclusive=False)
TENURE_BANDS = Bands(
    (1, 5, 11, 23, 47),
    ("0–1", "2–5", "6–11", "12–23", "24–47", "48+"),
    inclusive=True,
)

# Bands of the amount billed so far (value < cut).
TOTAL_BANDS = Bands((500, 1500, 4000), ("<500", "500–1499", "1500–3999", "4000+"), inclusive=False)

# Price tiers of the tier views and of the tier uplift report (value <= cut).
PRICE_TIERS = Bands((40, 80), ("low_price", "medium_price", "high_price"), inclusive=True)
PRICE_TIER_NAMES = ("Low Price", "Medium Price", "High Price")


def tenure_tiers(low_cut: int = 15, medium_cut: int = 35) -> Bands:
    """Low, medium and high tenure tiers; the stored view cuts at 15 and 35 months."""
    return Bands((low_cut, medium_cut), ("low_tenure", "medium_tenure", "high_tenure"), True)


TENURE_TIER_NAMES = ("Low Tenure", "Medium Tenure", "High Tenure")

# Dashboard bands (value <= cut), labelled as the dashboard shows them.
DASHBOARD_TENURE = Bands(
    (12, 24, 48),
    ("Até 12 meses", "13 a 24 meses", "25 a 48 meses", "Acima de 48 meses"),
    inclusive=True,
)
DASHBOARD_PRICE = Bands((40, 80), ("Low Price", "Medium Price", "High Price"), inclusive=True)
