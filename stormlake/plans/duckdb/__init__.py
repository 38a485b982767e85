"""DuckDB SQL that states what several queries return, over the raw-zone
tables registered as views under their names. Used to check the Spark jobs;
``{{name}}`` inside a file includes ``name.sql`` as a subquery."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: statement(m.group(1)), body).strip().rstrip(";")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
