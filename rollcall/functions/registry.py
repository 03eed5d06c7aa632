"""Named transforms that a field map can apply to a column.

Callers may register their own ``Column -> Column`` functions.  A transform
must not fail on data (ANSI casts raise), so use ``try_cast`` and friends.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column

from rollcall.functions.grades import grade_to_ceds
from rollcall.functions.rules import map_role, truncate_name

Transform = Callable[[Column], Column]

TRANSFORMS: dict[str, Transform] = {
    "grade_to_ceds": grade_to_ceds,
    "map_role": map_role,
    "truncate_name": truncate_name,
}


def register_transform(name: str, fn: Transform) -> None:
    TRANSFORMS[name] = fn


def get_transform(name: str) -> Transform | None:
    return TRANSFORMS.get(name)
