"""Text cleansing and code standardisation, as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"

#: Marital status codes of the CRM customer feed.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
#: Gender codes of the CRM customer feed.
CRM_GENDER = {"F": "Female", "M": "Male"}
#: Gender codes and words of the ERP demographics feed.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
#: Product line codes of the CRM product feed.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Sports", "T": "Touring"}
#: Country codes of the ERP location feed; other values pass through.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Removes CR and LF characters, then leading and trailing spaces."""
    return F.trim(F.translate(_col(c), "\r\n", ""))


def standardize_code(c: str | Column, mapping: Mapping[str, str], default: str = NA) -> Column:
    """Maps the cleaned, upper-cased code through ``mapping``; NULL and unknown get ``default``."""
    key = F.upper(clean_text(c))
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, label) if expr is None else expr.when(key == code, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def standardize_country(c: str | Column, mapping: Mapping[str, str] = COUNTRY_CODES) -> Column:
    """Known codes become names, blank or NULL becomes N/A, anything else passes through cleaned."""
    cleaned = clean_text(c)
    key = F.upper(cleaned)
    expr = F.when(cleaned.isNull() | (cleaned == ""), NA)
    for code, label in mapping.items():
        expr = expr.when(key == code, label)
    return expr.otherwise(cleaned)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix``, compared without regard to case."""
    col = _col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(col, 1, n)) == prefix.upper(), F.substr(col, F.lit(n + 1))
    ).otherwise(col)


def category_of(key: str | Column, width: int = 5) -> Column:
    """First ``width`` characters of a product key, with dashes turned into underscores."""
    return F.replace(F.substring(_col(key), 1, width), F.lit("-"), F.lit("_"))


def number_of(key: str | Column, start: int = 7) -> Column:
    """A product key from its ``start``-th character on (1-based)."""
    return F.substr(_col(key), F.lit(start))


def concat_nullable_as_empty(parts: Sequence[str | Column], sep: str = " ") -> Column:
    """Joins parts with ``sep``, each NULL part counting as empty (the separator stays)."""
    cols = [F.coalesce(_col(p), F.lit("")) for p in parts]
    return F.concat_ws(sep, *cols)


def concat_null_propagating(parts: Sequence[str | Column], sep: str = " ") -> Column:
    """Joins parts with ``sep``; NULL when any part is NULL."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(_col(p))
    return F.concat(*out)


def prefer_source(master: str | Column, fallback: str | Column, missing: str = NA) -> Column:
    """The master value unless it is NULL or ``missing``; else the fallback; else ``missing``."""
    return F.coalesce(F.nullif(_col(master), F.lit(missing)), _col(fallback), F.lit(missing))
