"""SQL statements (DuckDB dialect, raw tables as views under their own names) that
state the result of a query independently of its DataFrame implementation. Each file
``<query>.sql`` in this folder is the statement for the query of that name; the tests
compare every query with its statement. One that begins with ``-- with silver`` or
``-- with fact`` continues the WITH clause in ``shared``, which defines these tables."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """{query name: SQL text} for every statement shipped with the package."""
    folder = resources.files(__package__)
    read = lambda *path: folder.joinpath(*path).read_text(encoding="utf-8").rstrip("\n")
    silver = read("shared", "silver.sql")
    shared = {"-- with silver": silver, "-- with fact": f"{silver},\n{read('shared', 'fact.sql')}"}
    found = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            first, _, rest = read(entry.name).partition("\n")
            found[entry.name.removesuffix(".sql")] = f"{shared[first]}\n{rest}" if first in shared else f"{first}\n{rest}"
    return found
