"""Text rules of the forms: Unicode trimming, blank tests, login keys, cut-offs.

Spark's own ``trim`` removes only the space character; form input here is
trimmed of every Unicode white-space character (tabs, no-break spaces, ...),
so these helpers use Java regular expressions with the UNICODE_CHARACTER_CLASS
flag ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def rtrim_unicode(c: Column | str) -> Column:
    """Remove trailing Unicode white space only."""
    return F.regexp_replace(col_of(c), r"(?U)\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty and all-white-space text."""
    c = col_of(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def is_empty(c: Column | str) -> Column:
    """True for null and empty text."""
    c = col_of(c)
    return c.isNull() | (F.length(c) == 0)


def cut(c: Column | str, n: int) -> Column:
    """First n characters (code points)."""
    return F.substring(col_of(c), 1, n)


def login_key(c: Column | str) -> Column:
    """Key under which two logins are the same account name.

    Lower-cased with trailing white space removed; leading spaces are kept, as
    the database compares them.
    """
    return rtrim_unicode(F.lower(col_of(c)))


def form_login_key(c: Column | str) -> Column:
    """Key of a login typed into a form: trimmed, cut to 50, then keyed.

    Null when the trimmed text is empty, so blank input never matches.
    """
    typed = cut(utrim(c), 50)
    return F.when(F.length(typed) > 0, login_key(typed))


def is_admin_role(c: Column | str) -> Column:
    """Only Admin, in any letter case and without trimming, is special."""
    return F.coalesce(F.lower(col_of(c)) == F.lit("admin"), F.lit(False))
