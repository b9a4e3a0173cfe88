"""Reference SQL of the queries, for checking the Spark plans against an
independent engine (DuckDB) over the same raw tables.

``sql/model.sql`` defines every model table as a common table expression over
the raw tables ``messages``, ``campaigns``, ``shop_events``,
``first_purchases`` and ``friends``. Each ``sql/<query>.sql`` is a statement
over those names. A statement may begin with a ``-- uses: a, b`` line to read
the results of other queries by name; ``reference_sql`` defines those, and
the model tables, in front of it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _parse(name: str, text: str | None = None) -> tuple[list[str], str]:
    """(queries it uses, statement without leading comment lines)."""
    uses: list[str] = []
    lines = (text if text is not None else _read(name)).strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        head = lines.pop(0).strip()[2:].strip()
        if head.startswith("uses:"):
            uses += [u.strip() for u in head[5:].split(",") if u.strip()]
    return uses, "\n".join(lines).strip()


def _dependencies(uses: list[str], seen: list[str]) -> list[str]:
    for dep in uses:
        if dep not in seen:
            _dependencies(_parse(dep)[0], seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The complete reference statement of query ``name``."""
    return compose(_read(name))


def compose(text: str) -> str:
    """A complete statement from a statement over the model tables and named queries."""
    uses, body = _parse("", text)
    ctes = [_read("model").strip().rstrip(",")]
    for dep in _dependencies(uses, []):
        ctes.append(f"{dep} AS (\n{_parse(dep)[1]}\n)")
    recursive = body[:14].upper().startswith("WITH RECURSIVE")
    prefix = "WITH RECURSIVE " if recursive else "WITH "
    head = ",\n".join(ctes)
    if body[:4].upper() == "WITH":
        rest = body[14:] if recursive else body[4:]
        return f"{prefix}{head},\n{rest.lstrip()}"
    return f"{prefix}{head}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "model"}
