"""SQL stating what each job returns, used to test them against an independent engine.

Each ``<name>.sql`` beside the job modules states in plain SQL (DuckDB
dialect, over the tables registered as views under their names) what the job
of that name returns.  A file may build on other files: its first line then
reads ``-- uses: a, b`` and the texts of ``a`` and ``b`` are added as common
table expressions, in that order.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have expected SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def expected_sql(name: str) -> str | None:
    """The complete SQL text for job ``name``, or None when it has none."""
    if not (HERE / f"{name}.sql").exists():
        return None
    deps = _closure(name, [])
    body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
