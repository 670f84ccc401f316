"""Reference SQL that states what some jobs return, for checking them.

Each ``.sql`` file beside a job's module is named for the job it states and
reads the landed tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in ("tickbar.operators", "tickbar.sources", "tickbar.plans"):
        for item in resources.files(pkg).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
