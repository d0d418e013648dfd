"""Text rules of the source systems, as native column expressions.

The source systems compare codes ignoring case and trailing spaces, and
treat a value made only of spaces as blank.  Spark's own comparison does
neither, so every rule below normalises explicitly; stored values are never
rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CR = "\r"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code as the source systems compare it: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(col(c)))


def code_equal(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces (null stays null)."""
    return code(c) == value.rstrip(" ").upper()


def code_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing spaces."""
    return code(c).isin([v.rstrip(" ").upper() for v in values])


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """``c`` starts with one of ``prefixes``, ignoring case."""
    upper = F.upper(col(c))
    return reduce(lambda a, b: a | b, [upper.startswith(p.upper()) for p in prefixes])


def is_blank(c: str | Column) -> Column:
    """Null, empty or only spaces; never null itself."""
    return F.rtrim(F.coalesce(col(c), F.lit(""))) == ""


def nonblank(c: str | Column) -> Column:
    """Not null and not only spaces."""
    return ~is_blank(c)


def all_nonblank(*cols: str | Column) -> Column:
    """Every column is non-blank."""
    return reduce(lambda a, b: a & b, [nonblank(c) for c in cols])


def or_blank(c: str | Column) -> Column:
    """``ISNULL(c, '')``."""
    return F.coalesce(col(c), F.lit(""))


def zip_plus4(zip_code: str | Column, zip4: str | Column) -> Column:
    """Full ZIP text: the ZIP as given when the suffix is blank,
    ``rtrim(zip)-zip4`` when both are present, else ``''``."""
    z, s = col(zip_code), col(zip4)
    return (F.when(is_blank(s), z)
            .when(nonblank(z), F.concat(F.rtrim(z), F.lit("-"), s))
            .otherwise(F.lit("")))


def address_block(line1: str | Column, line2: str | Column, city: str | Column,
                  state: str | Column, zip_code: str | Column, zip4: str | Column,
                  sep: str = CR) -> Column:
    """The mailing block ``line1[CR line2][CR city][, state] zip[-zip4]``.

    Blank parts are left out; only the city, and the ZIP when it has a
    suffix, are trimmed on the right.  With a blank suffix the ZIP is written
    as given, so a null ZIP makes the whole block null.
    """
    l1, l2, c, st, z, s = (col(x) for x in (line1, line2, city, state, zip_code, zip4))
    zip_part = (F.when(is_blank(s), F.concat(F.lit(" "), z))
                .when(nonblank(z), F.concat(F.lit(" "), F.rtrim(z), F.lit("-"), s))
                .otherwise(F.lit("")))
    return F.concat(
        F.when(nonblank(l1), l1).otherwise(F.lit("")),
        F.when(nonblank(l2), F.concat(F.lit(sep), l2)).otherwise(F.lit("")),
        F.when(nonblank(c), F.concat(F.lit(sep), F.rtrim(c))).otherwise(F.lit("")),
        F.when(nonblank(st), F.concat(F.lit(", "), st)).otherwise(F.lit("")),
        zip_part,
    )


def whole_number(c: Column, kind: str) -> Column:
    """The text as ``kind`` when it is a whole number, else null."""
    number = c.try_cast("decimal(38,10)")
    # the cast rounds, so a fraction beyond its ten places is looked for in the text
    whole = (number == F.floor(number)) & ~c.rlike(r"^[^.eE]*[.][0-9]{10}[0-9]*[1-9]")
    return F.when(whole, number.try_cast(kind))


def fixed_decimal(c: str | Column, scale: int = 2) -> Column:
    """A number as text with exactly ``scale`` decimals, no separators or padding."""
    return col(c).cast(f"decimal(38,{scale})").cast("string")


def decode_key(c: str | Column) -> Column:
    """Percent-decode an object key with ``+`` as space. A ``%`` without two hex digits
    stays, and bytes that aren't UTF-8 become U+FFFD."""
    return F.try_url_decode(F.regexp_replace(col(c), "%(?![0-9A-Fa-f]{2})", "%25"))


def base_name(c: str | Column) -> Column:
    """The part after the last ``/``."""
    return F.substring_index(col(c), "/", -1)


def stem(c: str | Column) -> Column:
    """A file name up to its first dot: the file's identity."""
    return F.substring_index(col(c), ".", 1)


def normalise_symbol(c: str | Column) -> Column:
    """Ticker symbol with surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def _u_escape(code_point: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(code_point)), 4, "0"))


def json_string(c: str | Column) -> Column:
    """A JSON string literal of ``c`` with every character outside printable
    ASCII escaped (``\\u00e9``; surrogate pairs beyond the basic plane), the
    form the source system's status records use."""
    short = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t",
             "\b": "\\b", "\f": "\\f"}

    def escape(ch: Column) -> Column:
        cp = F.ascii(ch)
        out = F.when(F.lit(False), F.lit(None))
        for raw, escaped in short.items():
            out = out.when(ch == raw, F.lit(escaped))
        above = cp - 0x10000
        pair = F.concat(_u_escape(F.lit(0xD800) + F.shiftright(above, 10)),
                        _u_escape(F.lit(0xDC00) + above.bitwiseAND(0x3FF)))
        return (out.when((cp < 32) | ((cp > 126) & (cp <= 0xFFFF)), _u_escape(cp))
                .when(cp > 0xFFFF, pair).otherwise(ch))

    chars = F.regexp_extract_all(col(c), F.lit("(?s)."), 0)
    return F.concat(F.lit('"'), F.array_join(F.transform(chars, escape), ""), F.lit('"'))
