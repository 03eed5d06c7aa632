"""Grade codes of the Common Education Data Standards (CEDS)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import col_of, strip

# Raw grade text (after stripping and upper-casing) -> CEDS grade code.
# Anything not listed, null included, is UG.  The codes themselves are not all
# inputs (KG, PK, PR, IT, PS), so applying the map twice changes the result.
CEDS_GRADES = {
    "INFANT/TODDLER": "IT",
    "PRESCHOOL": "PR",
    "PRE-K": "PK",
    "PREKINDERGARTEN": "PK",
    "TK": "TK",
    "TRANSITIONAL KINDERGARTEN": "TK",
    "KINDERGARTEN": "KG",
    "K": "KG",
    "EL": "KG",
    "KF": "KG",
    "1": "01", "2": "02", "3": "03", "4": "04", "5": "05",
    "6": "06", "7": "07", "8": "08", "9": "09",
    "01": "01", "02": "02", "03": "03", "04": "04", "05": "05",
    "06": "06", "07": "07", "08": "08", "09": "09",
    "10": "10", "11": "11", "12": "12", "13": "13",
    "POSTSECONDARY": "PS",
    "UGRADED": "UG",
    "UNGRADED": "UG",
    "UG": "UG",
    "OTHER": "Other",
}

UNGRADED = "UG"

# Grades rostered by homeroom rather than by subject section.
HOMEROOM_GRADES = ("IT", "PR", "PK", "TK", "KG", "01", "02", "03", "04", "05", "06", "07")


def _grade_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(CEDS_GRADES.items())])


def grade_to_ceds(c: Column | str) -> Column:
    """Standard grade code of a raw grade; null and unknown text give UG."""
    key = F.upper(strip(col_of(c)))
    return F.coalesce(F.try_element_at(_grade_map(), key), F.lit(UNGRADED))


def is_homeroom_grade(code: Column, grades=HOMEROOM_GRADES) -> Column:
    """True when a CEDS code is rostered by homeroom.  Never null."""
    return F.coalesce(code.isin(*grades), F.lit(False))
