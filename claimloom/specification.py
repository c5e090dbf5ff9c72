"""Reference SQL queries that specify the output of each job.

Each ``sql/<name>.sql`` file next to a job defines its expected rows in DuckDB's dialect, without
regard for scale. The tests compare the jobs against these queries. A file can depend on the results
of other files by declaring them in a line ``-- reads: first, second``. To run another file over
modified inputs, it can inline that file's full query with ``:statement_of(name)``.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_READS_PATTERN = re.compile(r"^-- reads: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r":statement_of\((\w+)\)")

# The Unicode whitespace code points substituted for the :white_space placeholder in queries.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def list_specification_names(extra_files: Iterable[Path] = ()) -> set[str]:
    """Return the names of all available specifications."""
    return set(_files(extra_files))


def load_specification(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a self-contained query for ``name`` over views named after the source tables."""
    files = _files(extra_files)
    queries: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = re.findall(
            r"\w+", " ".join(_READS_PATTERN.findall(queries[current]))
        )
        pending.extend(dep for dep in dependencies[current] if dep not in queries)

    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    statement = _INCLUDE_PATTERN.sub(
        lambda match: load_specification(match[1], files.values()), statement
    )
    whitespace_expr = " || ".join(
        f"chr({code_point})" for code_point in _WHITESPACE_CODE_POINTS
    )
    return statement.replace(":white_space", whitespace_expr)


def _files(extra_files: Iterable[Path]) -> dict[str, Path]:
    return {path.stem: path for path in (*_SQL_DIR.glob("*/sql/*.sql"), *extra_files)}
