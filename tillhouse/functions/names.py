"""Helpers for column names that contain spaces or punctuation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``Ship-To City`` to ``ship_to_city``."""
    return re.sub(r"\W+", "_", name).strip("_").lower()
