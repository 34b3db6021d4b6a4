"""Small synthetic input tables and hand-calculated expected job outputs."""

from typing import NamedTuple


class Example(NamedTuple):
    """Expected job output after filtering by ``where`` and selecting the space-separated ``columns``."""

    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build row dicts for the space-separated ``columns`` plus ``constants``; omitted columns are treated as null."""
    return [dict(zip(columns.split(), row, strict=True), **constants) for row in rows]
