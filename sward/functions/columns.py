"""Column expressions shared by the jobs: seeded draws, dates, keys.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def uniform(seed, *keys) -> Column:
    """A repeatable uniform draw in (0, 1) for a row, from a seed and its key.

    ``rand(seed)`` depends on how rows fall into partitions, so a re-run or a
    lost executor could redraw differently. Hashing the seed with the row's
    key gives the same number wherever the row lands: the first 13 hex
    digits of ``md5(seed ':' key ...)`` read as an integer h, then
    (h + 0.5) / 2^52.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce(_c(k).cast("string"), F.lit("\u0000null")))
    digest = F.md5(F.concat(*parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_52)


def standard_normal(seed, *keys) -> Column:
    """A repeatable N(0, 1) draw per row, by Box-Muller on two hashed uniforms."""
    u1 = uniform(f"{seed}/bm1", *keys)
    u2 = uniform(f"{seed}/bm2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def clip(col, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; a null stays null (``greatest`` would turn it into lo)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


DATE_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$"


def lenient_date(col) -> Column:
    """Parse ``yyyy-M-d`` or ``yyyy/M/d`` text, one- or two-digit month and day.

    Each row is judged alone: impossible days, other layouts, junk and null
    give null. The separators must agree.
    """
    c = _c(col)
    ok = c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") | c.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$")
    y = F.regexp_extract(c, DATE_PATTERN, 1)
    m = F.regexp_extract(c, DATE_PATTERN, 2)
    d = F.regexp_extract(c, DATE_PATTERN, 3)
    built = F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    return F.when(ok, built)


def date_parts(col, prefix: str = "") -> dict[str, Column]:
    """Year, month, day and day of year of a lenient date as nullable ints."""
    d = lenient_date(col)
    return {
        f"{prefix}year": F.year(d).cast("int"),
        f"{prefix}month": F.month(d).cast("int"),
        f"{prefix}day": F.dayofmonth(d).cast("int"),
        f"{prefix}dayofyear": F.dayofyear(d).cast("int"),
    }


def file_stem(path_col) -> Column:
    """Last path segment without its final ``.suffix``."""
    name = F.substring_index(_c(path_col), "/", -1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def expected_sample_id(path_col, target_col) -> Column:
    """The sample id a measurement should carry: ``<stem>__<target_name>``."""
    return F.concat(file_stem(path_col), F.lit("__"), _c(target_col))


def usable_vector(col, length) -> Column:
    """True for a non-null vector of the given length holding no NaN and no null."""
    c = _c(col)
    return (c.isNotNull() & (F.size(c) == F.lit(length)) &
            ~F.exists(c, lambda x: x.isNull() | F.isnan(x)))
