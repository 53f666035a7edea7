"""Loads the ``.sql`` specifications stored alongside the jobs.

Each defines the expected output of the job of the same name in plain DuckDB SQL, assuming a UTC session and omitting
the job's optimizations for scale. The tests validate the jobs against them. ``{{name}}`` expands to the contents of
``name.sql``, and ``{{name argument}}`` also substitutes the argument for ``$1``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


@cache
def spec_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_spec(name: str, argument: str = "") -> str:
    """Load the named SQL spec, substituting ``argument`` and recursively expanding includes."""
    template = spec_files()[name].read_text(encoding="utf-8").replace("$1", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_sql_spec(*match.groups())})", template
    )
