"""DuckDB statements that state what a query returns, one ``.sql`` file per
query, run over the lake tables registered as views under their names.

A statement may start with ``-- include: other`` lines naming shared
fragments (files ``_other.sql``) that define common table expressions; the
fragments are joined into one ``WITH`` clause in front of the statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"^--\s*include:\s*(\S+)\s*$", re.M)


def _fragment(name: str, seen: list[str]) -> None:
    if name in seen:
        return
    body = (_DIR / f"_{name}.sql").read_text()
    for dep in _INCLUDE.findall(body):
        _fragment(dep, seen)
    seen.append(name)


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = (_DIR / f"{name}.sql").read_text()
    seen: list[str] = []
    for dep in _INCLUDE.findall(body):
        _fragment(dep, seen)
    main = _REQUIRES.sub("", _INCLUDE.sub("", body)).strip().rstrip(";")
    if not seen:
        return main
    ctes = []
    for dep in seen:
        text = _REQUIRES.sub("", _INCLUDE.sub("", (_DIR / f"_{dep}.sql").read_text())).strip().rstrip(",")
        ctes.append(text)
    if main.lower().startswith("with "):
        main = main[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + main
    return "WITH " + ",\n".join(ctes) + "\n" + main


_REQUIRES = re.compile(r"^--\s*requires:\s*(\S+)\s*$", re.M)


def required_columns(name: str) -> set[str]:
    """Extra columns a statement needs beyond the stored tables (``-- requires:``).

    Row positions, for example, are not visible through a plain view; tests
    expose them, plain views do not.
    """
    needed = set()
    for text in [(_DIR / f"{name}.sql").read_text()] + [
            (_DIR / f"_{dep}.sql").read_text() for dep in _deps(name)]:
        needed |= set(_REQUIRES.findall(text))
    return needed


def _deps(name: str) -> list[str]:
    seen: list[str] = []
    for dep in _INCLUDE.findall((_DIR / f"{name}.sql").read_text()):
        _fragment(dep, seen)
    return seen


def all_statements() -> dict[str, str]:
    """Every query that has a statement, by name."""
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("[!_]*.sql"))}


def oracle_statements() -> dict[str, str]:
    """Statements that run over the stored tables alone."""
    return {name: sql for name, sql in all_statements().items() if not required_columns(name)}
