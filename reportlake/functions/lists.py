"""Filter-list rules for the portal's comma-separated species and basin lists.

A list is split on commas, its items are trimmed and blank items dropped.
The sentinel ``all_records`` (as the whole trimmed value), NULL or blank
means "no filter".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportlake.functions.cells import _col

ALL_RECORDS = "all_records"


def parse_list(text: str | None) -> list[str] | None:
    """Driver-side list parsing of a scalar parameter; None means no filter."""
    if text is None or text.strip() in ("", ALL_RECORDS):
        return None
    items = [item.strip() for item in text.split(",") if item.strip()]
    return items or None


def parse_int_list(text: str | None) -> list[int] | None:
    """Like :func:`parse_list`, keeping only the items that are integers."""
    items = parse_list(text)
    if items is None:
        return None
    out = []
    for item in items:
        try:
            out.append(int(item))
        except ValueError:
            continue
    return out


def list_items(c: Column | str) -> Column:
    """The trimmed, non-blank items of a comma-separated list column."""
    items = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def normalize_list(c: Column | str) -> Column:
    """Items rejoined with ',' in their order, case kept; NULL, blank, no
    items or exactly the sentinel give the sentinel."""
    items = list_items(c)
    joined = F.array_join(items, ",")
    return F.when((F.size(items) == 0) | (joined == ALL_RECORDS), F.lit(ALL_RECORDS)).otherwise(
        joined
    )


def is_unfiltered(c: Column | str) -> Column:
    """True when a list column means "no filter"."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | (t == ALL_RECORDS) | (F.size(list_items(c)) == 0)


def int_items(c: Column | str) -> Column:
    """The integer items of a list column; other items are ignored."""
    ints = F.transform(
        list_items(c), lambda x: F.when(x.rlike(r"^[+-]?[0-9]+\z"), x.try_cast("int"))
    )
    return F.filter(ints, lambda x: x.isNotNull())
