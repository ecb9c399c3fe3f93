"""Column expressions for edge-list and metric text.

Tokens are maximal runs of characters other than ASCII space, tab, LF, CR and FF.
Only the first two tokens of a line matter, so they are cut with anchored patterns
instead of splitting the whole line (comment lines can be thousands of characters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five ASCII white-space characters that separate tokens: space, tab, LF, CR, FF.
_SPACE = r"[ \t\n\r\f]"
_TOKEN = r"[^ \t\n\r\f]"
FIRST_TOKEN = rf"^{_SPACE}*({_TOKEN}+)"
SECOND_TOKEN = rf"^{_SPACE}*{_TOKEN}+{_SPACE}+({_TOKEN}+)"
# An optional minus sign and ASCII digits only; \z so no line terminator may follow.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Prefixes that mark a comment line.
COMMENT_PREFIXES = ("#", "%")


def first_token(line: Column) -> Column:
    return F.regexp_extract(line, FIRST_TOKEN, 1)


def second_token(line: Column) -> Column:
    return F.regexp_extract(line, SECOND_TOKEN, 1)


def is_signed_digits(token: Column) -> Column:
    return token.rlike(SIGNED_DIGITS)


def to_id(token: Column) -> Column:
    """The token as a signed 64-bit id, or NULL when it is not one."""
    return F.when(is_signed_digits(token), token.try_cast("bigint"))


def is_comment_token(token: Column, prefixes=COMMENT_PREFIXES) -> Column:
    test = F.lit(False)
    for prefix in prefixes:
        test = test | token.startswith(prefix)
    return test


def line_parts(line: Column, prefixes=COMMENT_PREFIXES) -> list[Column]:
    """Columns kind, src, dst, reason for one edge-list line.

    kind is 'blank', 'comment', 'edge' or 'malformed'; src and dst are set for edge
    lines; reason is set for malformed lines ('one_token', 'out_of_range' or
    'not_integer').
    """
    return token_parts(first_token(line), second_token(line), prefixes)


def token_parts(t1: Column, t2: Column, prefixes=COMMENT_PREFIXES) -> list[Column]:
    """``line_parts`` from the first two tokens of a line ('' where absent)."""
    src = to_id(t1)
    dst = to_id(t2)
    both_digits = is_signed_digits(t1) & is_signed_digits(t2)
    kind = (F.when(t1 == "", "blank")
            .when(is_comment_token(t1, prefixes), "comment")
            .when(src.isNotNull() & dst.isNotNull(), "edge")
            .otherwise("malformed"))
    reason = (F.when(kind != "malformed", F.lit(None).cast("string"))
              .when(t2 == "", "one_token")
              .when(both_digits, "out_of_range")
              .otherwise("not_integer"))
    return [kind.alias("kind"),
            F.when(kind == "edge", src).alias("src"),
            F.when(kind == "edge", dst).alias("dst"),
            reason.alias("reason")]


# A decimal number with an optional fraction, such as 7 or 7.0 or -3.25.
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def metric_parts(line: Column) -> list[Column]:
    """Columns vertex, value, reason for one stored metric line ``vertex<TAB>value``.

    Trailing spaces and CRs are removed first; the rest must split on tab into exactly
    two fields, a signed 64-bit integer and a decimal number.
    """
    trimmed = F.regexp_replace(line, r"[ \r]+\z", "")
    fields = F.split(trimmed, "\t", -1)
    n = F.size(fields)
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    vertex = to_id(f1)
    value = F.when(f2.rlike(DECIMAL_NUMBER), f2.try_cast("double"))
    reason = (F.when(trimmed == "", "empty")
              .when(n == 1, "one_field")
              .when(n > 2, "too_many_fields")
              .when(vertex.isNull(), "bad_vertex")
              .when(value.isNull(), "bad_value"))
    ok = reason.isNull()
    return [F.when(ok, vertex).alias("vertex"),
            F.when(ok, value).alias("value"),
            reason.alias("reason")]
