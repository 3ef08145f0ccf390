"""DuckDB statements that state what the reports return, as a cross-check.

Each ``sql/<report>.sql`` file answers one report over the tables registered
as views under their own names.  Fragments whose names start with ``_`` are
shared common table expressions, spliced in where a statement names them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = {
    "occurrences": "_category_occurrences",
    "clicks": "_clicks",
    "remarks": "_remarks",
    "ad_clicks": "_ad_clicks",
    "actions": "_actions",
    "fraud": "_fraud",
}


def _read(stem: str) -> str:
    return (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The complete statement for report ``name``, fragments spliced in."""
    text = _read(name)
    for key, stem in _FRAGMENTS.items():
        token = "{" + key + "}"
        if token in text:
            text = text.replace(token, _strip_comments(_read(stem)).strip())
    return text


def names() -> list[str]:
    """Every report with a statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
