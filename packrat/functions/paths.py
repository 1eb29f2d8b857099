"""Path expressions: landing folder, hidden-name rules, date folders, POSIX rewrite.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File jobs skip every name starting with one of these characters.
HIDDEN_PREFIXES = "_."
# Suffix of a file still being uploaded (written as ``x._COPYING_``).
COPYING_SUFFIX = "._COPYING_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_dir(path) -> Column:
    """The folder of a landing path: the segment right after ``/landing/``."""
    d = F.regexp_extract(_col(path), r"/landing/([^/]+)", 1)
    return F.when(d != "", d)


def landing_rest(path) -> Column:
    """The text of a landing path below ``/landing/<folder>/``."""
    return F.regexp_extract(_col(path), r"(?s)/landing/[^/]+/(.*)$", 1)


def hidden_reason(rel) -> Column:
    """Why a file is skipped, judged on its path relative to a folder.

    ``hidden_folder`` when a folder segment starts with ``_`` or ``.``; else
    ``hidden_name`` when the name does; else ``copying`` for an unfinished
    upload; else null (the file is visible). Exact characters, no trimming.
    """
    rel = _col(rel)
    return (F.when(rel.rlike(r"(^|/)[_.][^/]*/"), F.lit("hidden_folder"))
            .when(rel.rlike(r"(^|/)[_.][^/]*$"), F.lit("hidden_name"))
            .when(rel.endswith(COPYING_SUFFIX), F.lit("copying")))


def landing_hidden_reason(path) -> Column:
    """``hidden_reason`` applied below ``/landing/<folder>/``."""
    return hidden_reason(landing_rest(path))


def is_visible(path) -> Column:
    """True when a landing path would be read by a pack."""
    return landing_hidden_reason(path).isNull()


def file_name(path) -> Column:
    """The text after the last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_extension(path) -> Column:
    """Lower-cased text after the name's last ``.``; empty when the name has none."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


# First date folder below a folder: three segments yyyy/mm/dd, or one dt=yyyy-mm-dd.
_DATE_FOLDER = r"^((?:[^/]*/)*?(?:(\d{4})/(\d{2})/(\d{2})|dt=(\d{4})-(\d{2})-(\d{2})))/"


def date_folder_prefix(rel) -> Column:
    """Relative path of the first date folder (``2026/10/01`` or ``dt=2026-10-01``), or null."""
    p = F.regexp_extract(_col(rel), _DATE_FOLDER, 1)
    return F.when(p != "", p)


def date_folder_date(rel) -> Column:
    """Date of the first date folder of a relative path, or null when it has none."""
    rel = _col(rel)
    y = F.coalesce(F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 2), F.lit("")),
                   F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 5), F.lit("")))
    m = F.coalesce(F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 3), F.lit("")),
                   F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 6), F.lit("")))
    d = F.coalesce(F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 4), F.lit("")),
                   F.nullif(F.regexp_extract(rel, _DATE_FOLDER, 7), F.lit("")))
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def posix_path(value) -> Column:
    """Rewrite a Windows-style value into POSIX form, left to right.

    The 1st, 3rd, 5th ... ``%`` becomes ``$`` and the 2nd, 4th ... is dropped
    (``%VAR%`` -> ``$VAR``); ``;`` becomes ``:`` and ``\\`` becomes ``/``.
    Everything else is kept. Null stays null.
    """
    dollars = F.regexp_replace(_col(value), r"%([^%]*)%?", r"\$$1")
    return F.translate(dollars, ";\\", ":/")
