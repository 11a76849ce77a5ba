"""Reference implementations of each query in plain DuckDB SQL, not optimized for scale.

The tests compare query results against these statements. In a SQL file, `{{name}}` expands to the
named statement as a subquery, and `{{time column}}` parses a string column as a timestamp.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent

_PLACEHOLDER = re.compile(r"\{\{(time )?(\w+)\}\}")
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_TIME_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def statement(name: str, folder: Path = FOLDER) -> str:
    """Load `<name>.sql` and expand its placeholders."""
    return _PLACEHOLDER.sub(
        _expand_placeholder, (folder / f"{name}.sql").read_text(encoding="utf-8")
    )


def _expand_placeholder(placeholder: re.Match[str]) -> str:
    is_timestamp, name = placeholder.groups()
    if not is_timestamp:
        return f"(\n{statement(name)})"
    format_check = rf"regexp_full_match({name}, '\d{{4}}-\d\d-\d\d([ T]{_TIME_OF_DAY_PATTERN}{_TIME_ZONE_PATTERN}?)?')"
    without_timezone = f"regexp_replace({name}, '{_TIME_ZONE_PATTERN}$', '')"
    return f"TRY_CAST(CASE WHEN {format_check} AND {name} >= '0001' THEN {without_timezone} END AS TIMESTAMP)"
