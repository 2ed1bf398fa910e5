"""Category matching that ignores letter case and accents but not spaces.

Exports and change records spell the same category in several ways (``yes``, ``Yés``,
``FIBER OPTIC``). Two values are the same category when they are equal under the
``UNICODE_CI_AI`` collation; leading or trailing spaces still make a value different.

Every expression first checks for an exact canonical spelling, which almost all rows have,
so the collation comparison only runs for the rare variant spellings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import schema

COLLATION = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: str | Column, value: str, domain: Iterable[str] | None = None) -> Column:
    """True when ``c`` equals ``value`` ignoring case and accents (null stays null).

    ``domain`` lists the canonical spellings of the column; a value equal to one of them
    is decided without the collation.
    """
    c = _col(c)
    exact = list(domain) if domain is not None else [value]
    fuzzy = (F.collate(c, COLLATION) == F.lit(value))
    return F.when(c.isin(exact), c == F.lit(value)).otherwise(fuzzy)


def flag(c: str | Column, value: str = "Yes", domain: Iterable[str] | None = None) -> Column:
    """1 when ``c`` matches ``value`` ignoring case and accents, else 0 (null gives 0)."""
    return F.when(matches(c, value, domain), F.lit(1)).otherwise(F.lit(0)).cast("int")


def canonical(c: str | Column, values: Iterable[str]) -> Column:
    """The canonical spelling that ``c`` matches, or ``c`` unchanged when none does."""
    c = _col(c)
    values = list(values)
    expr = F.when(c.isin(values), c)
    for v in values:
        expr = expr.when(F.collate(c, COLLATION) == F.lit(v), F.lit(v))
    return expr.otherwise(c)


def domain_of(column: str, domains: Mapping[str, list[str]] | None = None) -> list[str]:
    domains = domains if domains is not None else schema.CATEGORY_DOMAINS
    return list(domains.get(column, []))


def normalize(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    domains: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Rewrite the given categorical columns of ``df`` to their canonical spelling.

    Columns absent from ``df`` or without a domain are left alone; all other columns pass
    through in place. The result is idempotent.
    """
    domains = domains if domains is not None else schema.CATEGORY_DOMAINS
    wanted = list(columns) if columns is not None else schema.CATEGORICAL_COLUMNS
    present = set(df.columns)
    updates = {
        c: canonical(c, domains[c])
        for c in wanted
        if c in present and domains.get(c) and dict(df.dtypes)[c] == "string"
    }
    return df.withColumns(updates) if updates else df


def domains_from_table(known_values: DataFrame) -> dict[str, list[str]]:
    """Read the canonical-value catalogue into a dict, ordered by ``position``.

    The catalogue holds a few values per column and does not grow with the data.
    """
    kv = known_values.select("column_name", "value", "position").dropDuplicates(
        ["column_name", "value"]
    )
    rows = kv.collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["position"], r["value"]))
    return {k: [v for _, v in sorted(vals)] for k, vals in out.items()}
