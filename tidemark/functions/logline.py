"""Access-log line grammars as column expressions.

A line is ``IP IDENT USER [DATE_TIME] "METHOD ENDPOINT PROTOCOL" STATUS SIZE``.
Two grammars are offered:

* ``strict`` -- the zone offset must be negative ('-hhmm') and the size must be
  digits; nothing may precede or follow the pattern;
* ``common`` -- also takes '+hhmm' offsets and a '-' size (which becomes null).

Parsing costs two regular-expression passes per line whatever the number of
fields: an anchored match decides acceptance, then one rewrite moves the only
field that can hold white space (the date-time) to the end so that a bounded
split on single spaces yields all nine fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = [
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]

# Whole-line patterns (Java regex; \z anchors at the very end of the text).
STRICT_LINE = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s+-\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)\z'
)
COMMON_LINE = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s+[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)\z'
)
GRAMMARS = {"strict": STRICT_LINE, "common": COMMON_LINE}
# A strict record at the start of a line that goes on after it.
STRICT_PREFIX = STRICT_LINE[: -len(r"\z")] + r"\s"

# Field order after the rewrite: the eight space-free fields, then the date-time.
_REORDERED = "$1 $2 $3 $5 $6 $7 $8 $9 $4"


def grammar_pattern(grammar: str) -> str:
    try:
        return GRAMMARS[grammar]
    except KeyError:
        raise ValueError(f"unknown grammar {grammar!r}; use one of {sorted(GRAMMARS)}") from None


def line_matches(line: Column, grammar: str = "strict") -> Column:
    """True when the whole line follows the grammar (false for null lines)."""
    return F.coalesce(line.rlike(grammar_pattern(grammar)), F.lit(False))


def line_parts(line: Column, grammar: str = "strict") -> Column:
    """The nine texts of a line that ``line_matches``, the date-time last; meaningless otherwise."""
    return F.split(F.regexp_replace(line, grammar_pattern(grammar), _REORDERED), " ", 9)


def parsed_fields(line: Column, grammar: str = "strict") -> list[Column]:
    """The nine typed fields of a line that ``line_matches``; meaningless otherwise."""
    return typed_fields(line_parts(line, grammar))


def typed_fields(parts: Column) -> list[Column]:
    """The nine typed fields of ``line_parts``; all null where that is null."""
    size = parts.getItem(7)
    return [
        parts.getItem(0).alias("ip_address"),
        parts.getItem(1).alias("client_identd"),
        parts.getItem(2).alias("user_id"),
        parts.getItem(8).alias("date_time"),
        parts.getItem(3).alias("method"),
        parts.getItem(4).alias("endpoint"),
        parts.getItem(5).alias("protocol"),
        parts.getItem(6).cast("int").alias("response_code"),
        F.when(size != F.lit("-"), size.try_cast("bigint")).alias("content_size"),
    ]


def reject_reason(line: Column) -> Column:
    """Why a line fails the strict grammar: 'empty', 'zone offset' (a '+hhmm' zone),
    'dash size', 'trailing fields' (a valid record followed by more text) or
    'malformed'; null when the line is accepted."""
    common = F.regexp_extract(line, COMMON_LINE, 4)
    return (
        F.when(line_matches(line, "strict"), F.lit(None).cast("string"))
        .when(line == F.lit(""), F.lit("empty"))
        .when(line_matches(line, "common") & common.rlike(r"\+\d{4}$"), F.lit("zone offset"))
        .when(line_matches(line, "common"), F.lit("dash size"))
        .when(F.coalesce(line.rlike(STRICT_PREFIX), F.lit(False)), F.lit("trailing fields"))
        .otherwise(F.lit("malformed"))
    )


def request_instant(date_time: Column) -> Column:
    """The instant of 'dd/Mon/yyyy:HH:mm:ss ±hhmm', shifted by its own offset; null
    when it is not a valid calendar time."""
    normalized = F.regexp_replace(date_time, r"\s+", " ")
    return F.try_to_timestamp(normalized, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
