"""Plain SQL statements of what the queries return, in DuckDB's dialect.

A query's statement is ``sql/<name>.sql`` in the query's own package. It is written for clarity, not
for scale, and the tests compare the two. A line ``-- uses: a, b`` puts the shared definitions
``a.sql`` and ``b.sql`` of this package in front of it, and ``ISO_TEXT(column, 'zone')`` stands for
an instant's ISO text in that zone.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_ISO_TEXT_TEMPLATE = r"""replace(strftime(timezone(\2, \1), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || [
    printf('%s%02d:%02d', if(minutes < 0, '-', '+'), abs(minutes) // 60, abs(minutes) % 60)
    FOR minutes IN [(epoch_us(timezone(\2, \1)) - epoch_us(\1)) // 60000000]
][1]"""


def get_query_sql(query: Callable) -> str | None:
    """The self-contained statement for a query function, or ``None`` if SQL cannot state it."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_definitions(sql: str) -> str:
    """``sql`` with the shared definitions that it uses."""
    if shared := ",\n".join(_parse_definitions(sql).values()):
        sql = f"WITH RECURSIVE\n{shared}\nSELECT * FROM (\n{sql})"
    return re.sub(r"ISO_TEXT\((\w+), ('[^']+')\)", _ISO_TEXT_TEMPLATE, sql)


def _parse_definitions(sql: str) -> dict[str, str]:
    found = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            text = (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
            found |= {**_parse_definitions(text), name: text.rstrip()}
    return found
