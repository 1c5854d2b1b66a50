"""Column expressions for the text edge-list grammars.

Strict grammar (the job's own loader): ``[sign]digits SPACE [sign]digits``, then either
nothing or one space followed by any text.  Both integers must fit in a signed 64-bit
long; leading zeros and a ``+`` sign are allowed.  Anything else -- tabs, doubled or
leading spaces, carriage returns, decimals, comments -- is not an edge.

Lenient grammar (the larger declared dataset mixes dialects): blank-or-``#`` lines are
comments; otherwise the line is trimmed and split on runs of spaces or tabs, and the
first two fields must be signed 64-bit integers.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage
codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict line pattern. ``\z`` (not ``$``) so a trailing carriage return does not match,
# and ``[\s\S]`` so the optional third field may hold any character.
STRICT_EDGE_PATTERN = r"^[+-]?[0-9]+ [+-]?[0-9]+( [\s\S]*)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"

# Reason labels for rejected lines, in the order they are tested.
REASON_EMPTY = "empty"
REASON_COMMENT = "comment"
REASON_LEADING_SPACE = "leading white space"
REASON_LONE_FIELD = "missing second field"
REASON_BAD_SEPARATOR = "bad separator"
REASON_NOT_INTEGER = "not an integer"
REASON_BAD_TRAILER = "bad text after second field"
REASON_OUT_OF_RANGE = "out of range"
REASON_NULL = "null line"


def _to_long(text: Column) -> Column:
    """Decimal text to BIGINT; NULL when it does not fit in 64 bits."""
    return text.try_cast("long")


def _strict_field(value: Column, i: int) -> Column:
    # On a line of the right shape the first two space-separated fields are the integers;
    # a plain split and cast is much cheaper than a second regular expression.
    return _to_long(F.get(F.split(value, " ", 3), i))


def strict_src(value: Column) -> Column:
    """First integer of a line that has the strict shape (check the shape first)."""
    return _strict_field(value, 0)


def strict_dst(value: Column) -> Column:
    """Second integer of a line that has the strict shape (check the shape first)."""
    return _strict_field(value, 1)


def strict_is_edge(value: Column) -> Column:
    """TRUE when the line is an edge under the strict grammar (never NULL)."""
    shaped = value.rlike(STRICT_EDGE_PATTERN)
    return F.coalesce(
        F.when(shaped, strict_src(value).isNotNull() & strict_dst(value).isNotNull()),
        F.lit(False),
    )


def strict_reason(value: Column) -> Column:
    """Short label of the first problem of a line, NULL for a valid edge line."""
    first = F.regexp_extract(value, r"^([^ \t]*)", 1)
    after_first = F.substring(value, F.length(first) + 1, 1 << 30)
    second = F.regexp_extract(after_first, r"^ ([^ \t]*)", 1)
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(value == "", F.lit(REASON_EMPTY))
        .when(value.startswith("#"), F.lit(REASON_COMMENT))
        .when(value.rlike(r"^\s"), F.lit(REASON_LEADING_SPACE))
        .when(~value.rlike(r"[ \t]"), F.lit(REASON_LONE_FIELD))
        .when(after_first.rlike(r"^(\t|  )"), F.lit(REASON_BAD_SEPARATOR))
        .when(second == "", F.lit(REASON_LONE_FIELD))
        .when(~first.rlike(_INTEGER) | ~second.rlike(_INTEGER), F.lit(REASON_NOT_INTEGER))
        .when(~value.rlike(STRICT_EDGE_PATTERN), F.lit(REASON_BAD_TRAILER))
        .when(_to_long(first).isNull() | _to_long(second).isNull(), F.lit(REASON_OUT_OF_RANGE))
    )


# Lenient (any-dialect) grammar.

def lenient_is_comment(value: Column) -> Column:
    return (value == "") | value.rlike(r"^\s*#")


def _lenient_fields(value: Column) -> Column:
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.split(trimmed, r"[ \t]+")


def lenient_src(value: Column) -> Column:
    f = F.get(_lenient_fields(value), 0)
    return F.when(f.rlike(_INTEGER), _to_long(f))


def lenient_dst(value: Column) -> Column:
    f = F.get(_lenient_fields(value), 1)
    return F.when(f.rlike(_INTEGER), _to_long(f))


def lenient_reason(value: Column) -> Column:
    """Label for a non-comment line that is not an edge; NULL for edges and comments."""
    fields = _lenient_fields(value)
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(lenient_is_comment(value), F.lit(None))
        .when(F.coalesce(f1, F.lit("")) == "", F.lit(REASON_LONE_FIELD))
        .when(~f0.rlike(_INTEGER) | ~f1.rlike(_INTEGER), F.lit(REASON_NOT_INTEGER))
        .when(_to_long(f0).isNull() | _to_long(f1).isNull(), F.lit(REASON_OUT_OF_RANGE))
    )
