"""Reference SQL (DuckDB dialect) stating what several queries return, used as tests.

Each ``<query>.sql`` file reads the feed tables as views named
``customer_feed``, ``order_feed``, ``line_feed``, ``master_feed`` and ``delete_feed``. Shared
common table expressions live in ``fragments/``: ``admitted.sql`` (accepted
files and the three staged views) is always included, and a query names
the others it needs on a ``-- needs:`` line.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = resources.files(__name__)
# Fragment order: later fragments may use earlier ones.
FRAGMENT_ORDER = [
    "admitted",
    "lnk_order_customer",
    "sat_order_core",
    "sat_line_measures",
    "customer_versions",
    "line_versions",
    "customer_history",
    "sales_fact",
    "record_status",
]


def _fragment(name: str) -> str:
    return (_PACKAGE / "fragments" / f"{name}.sql").read_text().strip()


def compose(text: str) -> str:
    """Full SQL for a query file: fragments it needs as CTEs, then its body."""
    needs: list[str] = []
    body_lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            needs += [n.strip() for n in stripped[len("-- needs:") :].split(",") if n.strip()]
        elif not stripped.startswith("--"):
            body_lines.append(line)
    body = "\n".join(body_lines).strip()
    wanted = ["admitted"] + [n for n in FRAGMENT_ORDER if n in needs]
    ctes = ",\n".join(_fragment(n) for n in wanted)
    if body[:5].upper() == "WITH ":
        return f"WITH RECURSIVE {ctes},\n{body[5:]}"
    return f"WITH RECURSIVE {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """All reference SQL texts, keyed by query name."""
    out = {}
    for entry in _PACKAGE.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = compose(entry.read_text())
    return dict(sorted(out.items()))
