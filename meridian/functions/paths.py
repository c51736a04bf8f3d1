"""Path expressions over repository-relative paths such as ``./proj/a/b.py``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _segments(path: Column) -> Column:
    # Drop a leading "./" and split what is left on "/".
    return F.split(F.regexp_replace(path, r"^\./", ""), "/")


def rebase(col: Column | str, root: str) -> Column:
    """Move a relative path under ``root``: only a leading ``./`` is removed,
    inner ``./`` and spaces stay, and ``.`` maps to the root itself."""
    c = _col(col)
    rel = F.regexp_replace(c, r"^\./", "")
    return F.when(c == F.lit("."), F.lit(root)).otherwise(F.concat(F.lit(root + "/"), rel))


def project(col: Column | str) -> Column:
    """The first path segment after the leading ``./``."""
    return F.element_at(_segments(_col(col)), 1)


def file_name(col: Column | str) -> Column:
    """The last path segment."""
    return F.element_at(_segments(_col(col)), -1)


def folder(col: Column | str) -> Column:
    """Segments between the project and the file name, joined by ``/``; ``''``
    when the file sits directly in the project folder."""
    segs = _segments(_col(col))
    n = F.size(segs)
    return F.when(n <= 2, F.lit("")).otherwise(F.array_join(F.slice(segs, 2, n - 2), "/"))


def suffix(col: Column | str) -> Column:
    """Text after the last ``.`` of the file name, case kept; null when the
    name has no ``.`` or ends with one."""
    name = file_name(col)
    ext = F.regexp_extract(name, r"\.([^.]+)$", 1)
    return F.when(ext == F.lit(""), F.lit(None).cast("string")).otherwise(ext)


# Notebook languages by file suffix, as the workspace import labels them.
NOTEBOOK_LANGUAGES = {".sql": "SQL", ".scala": "SCALA", ".py": "PYTHON", ".r": "R"}


def classify_suffix(col: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Label a path by its suffix. Matching is case-sensitive and needs the
    dot, so ``.SQL`` and ``x.jar`` give null, as does any other suffix."""
    c = _col(col)
    out = F.lit(None).cast("string")
    for ending, label in reversed(list((labels or NOTEBOOK_LANGUAGES).items())):
        out = F.when(c.endswith(ending), F.lit(label)).otherwise(out)
    return out
