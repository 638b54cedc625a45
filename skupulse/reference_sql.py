"""Reference SQL for checking the Spark jobs against DuckDB.

Each ``.sql`` file beside a module states, in plain SQL over the raw
tables (``invoice_lines``, ``admin_codes``, ``price_bands``), what one
report returns. A file may read derived views such as ``transactions`` or
``sku_activity``; its second line lists them (``-- uses: a, b``). This
module prefixes the views a file needs as ``WITH`` clauses, in dependency
order, so every result is one self-contained statement.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_PACKAGES = ("skupulse.operators", "skupulse.plans", "skupulse.streaming")
BASE_TABLES = frozenset({"invoice_lines", "admin_codes", "price_bands"})


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return found


def _uses(text: str) -> list[str]:
    for line in text.splitlines()[:3]:
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines()
                     if not line.startswith("--")).strip().rstrip(";")


def names() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The full statement for report ``name``."""
    files = _files()
    order: list[str] = []

    def visit(view: str, path: tuple[str, ...]) -> None:
        if view in BASE_TABLES or view in order:
            return
        if view in path:
            raise ValueError(f"cycle in reference SQL: {' -> '.join(path + (view,))}")
        for dep in _uses(files[view]):
            visit(dep, path + (view,))
        order.append(view)

    for dep in _uses(files[name]):
        visit(dep, (name,))
    body = _body(files[name])
    if not order:
        return body
    ctes = ",\n".join(f"{view} AS (\n{_body(files[view])}\n)" for view in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
