"""Plain-SQL statements of what the reports return, for checking them on DuckDB.

Each report that SQL can state has a ``<name>.sql`` file beside its code.
A file is one SELECT over the sales tables (as views of those names) and over
other statements named in a ``-- needs:`` header line; ``statement(name)``
inlines those as common table expressions, in dependency order. A
``-- with: a=b`` header line makes the statement ``b`` stand in for ``a``
throughout, which is how a rule-set variant reuses the whole chain. Steps are
written for November and December 2024; a ``-- month: 2025-01-01, 2025-01-31``
header line has them all report that month instead.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in PACKAGE.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def _parse(name: str) -> tuple[list[str], dict[str, str], str]:
    text = _index()[name].read_text()
    needs: list[str] = []
    subst: dict[str, str] = {}
    body = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            needs += [n.strip() for n in stripped[len("-- needs:"):].split(",") if n.strip()]
        elif stripped.startswith("-- month:"):
            subst |= dict(zip(("2024-11-01", "2024-12-31"), stripped[len("-- month:"):].replace(" ", "").split(",")))
        elif stripped.startswith("-- with:"):
            for pair in stripped[len("-- with:"):].split(","):
                if "=" in pair:
                    a, b = pair.split("=", 1)
                    subst[a.strip()] = b.strip()
        else:
            body.append(line)
    return needs, subst, "\n".join(body).strip().rstrip(";")


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, with every needed step inlined."""
    _, top_subst, _ = _parse(name)
    order: list[str] = []
    seen: set[str] = set()

    def visit(step: str) -> None:
        if step in seen:
            return
        seen.add(step)
        source = top_subst.get(step, step)
        needs, _, _ = _parse(source)
        for dep in needs:
            visit(dep)
        order.append(step)

    needs, _, body = _parse(name)
    code = [ln for ln in body.splitlines() if ln.strip() and not ln.strip().startswith("--")]
    if code and code[0].lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    for dep in needs:
        visit(dep)
    if not order:
        return body
    ctes = []
    for step in order:
        _, _, step_body = _parse(top_subst.get(step, step))
        ctes.append(f"{step} AS (\n{step_body}\n)")
    whole = "WITH " + ",\n".join(ctes) + "\n" + body
    for day in ("2024-11-01", "2024-12-31"):
        whole = whole.replace(day, top_subst.get(day, day))
    return whole
