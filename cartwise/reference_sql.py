"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain-SQL statement of their result (``<name>.sql`` next to
the module that computes it).  The SQL reads the input tables as views named
``bill_lines``, ``legacy_bill_lines`` and ``card_clusters`` and is written
for DuckDB; the test suite runs it on small tables and compares.  A file may
name other statements it builds on in a first line ``-- uses: a, b``; they
are prepended as common table expressions by ``compose``.  A statement
whose header has a line starting ``-- small inputs only`` states the result
plainly but too expensively for full tables; ``composed`` leaves it out and
tests run it on built inputs through ``body``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, str]:
    """All reference statements as written, keyed by what they compute."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def compose(name: str) -> str:
    """A self-contained statement: dependencies become CTEs, in order."""
    texts = available()
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _uses(texts[n]):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return texts[name]
    ctes = ",\n".join(f"{d} AS (\n{_body(texts[d])}\n)" for d in deps)
    body = _body(texts[name])
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def body(name: str) -> str:
    """The statement alone; the statements it uses must exist as views."""
    return _body(available()[name])


def small_inputs_only(name: str) -> bool:
    header = []
    for line in available()[name].strip().splitlines():
        if not line.lstrip().startswith("--"):
            break
        header.append(line.strip())
    return any(h.startswith("-- small inputs only") for h in header)


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def composed() -> dict[str, str]:
    """Self-contained statements of every job that full tables can afford."""
    return {n: compose(n) for n in available() if not small_inputs_only(n)}
