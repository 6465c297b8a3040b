"""Click-event JSON: decoding message values and encoding events.

A valid value is one JSON object holding ``uid`` (a non-empty string),
``event_time`` (epoch ms as a whole number that fits a timestamp, written as a
number or a string),
``os_type`` (a string) and ``click_count`` (a whole number written as 7, 7.0
or "7").  Other fields are ignored.

Values are parsed once into Spark's VARIANT type, whose per-field type tags
tell a string from a number exactly (a plain ``from_json`` into string fields
cannot), and every check runs inside the JVM.  Decoding is staged: the
document is parsed in one projection, its four fields are extracted in the
next, and types and values are derived from those, so no expression is
evaluated twice per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import whole_double, whole_number
from tidemark.functions.text import utf8_text

CLICK_FIELDS = ["uid", "event_time", "os_type", "click_count"]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
#: Event times, in ms, that a timestamp in microseconds can hold.
_LAST_EVENT_TIME = (2**63 - 1) // 1000


def _whole(field: Column, kind: Column) -> Column:
    """BIGINT value of a variant holding a whole number as a JSON number or a numeric
    string; null for anything else (fractions, booleans, objects, overflow)."""
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint"))
        .when(
            kind.startswith("DECIMAL") | (kind == F.lit("STRING")),
            whole_number(F.try_variant_get(field, "$", "string")),
        )
        .when(kind.isin(*_FLOAT_TYPES), whole_double(F.try_variant_get(field, "$", "double")))
    )


def _string(field: Column, kind: Column) -> Column:
    return F.when(kind == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


def with_decoded_click(df: DataFrame, value: str = "value", name: str = "_click") -> DataFrame:
    """Add ``name``: a struct (uid, event_time, os_type, click_count, ok, reason)
    decoded from the message bytes in ``value``.  ``ok`` is false for null values,
    broken JSON, non-objects and missing or mistyped fields; ``reason`` names the
    first rule a rejected message breaks (null when it is valid)."""
    keep = [F.col(c) for c in df.columns]
    # The parser ignores what follows the first value, so the text is wrapped in a list with an end mark.  The mark is
    # the text's own digest, which no sender can put into the text.
    marked = df.select(*keep, F.sha2(F.col(value), 256).alias("_mark"))
    listed = marked.select(*keep, "_mark", F.try_parse_json(F.concat(F.lit("["), utf8_text(F.col(value)), F.lit(',"'), "_mark", F.lit('"]'))).alias("_list"))
    alone = (F.try_variant_get("_list", "$[1]", "string") == F.col("_mark")) & F.try_variant_get("_list", "$[2]", "variant").isNull()
    parsed = listed.select(*keep, F.when(alone, F.try_variant_get("_list", "$[0]", "variant")).alias("_doc"))
    fields = parsed.select(
        *keep,
        F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        *[F.try_variant_get("_doc", f"$.{f}", "variant").alias(f"_v_{f}") for f in CLICK_FIELDS],
    )
    typed = fields.select(
        *keep,
        "_is_object",
        *[F.col(f"_v_{f}") for f in CLICK_FIELDS],
        *[F.schema_of_variant(f"_v_{f}").alias(f"_t_{f}") for f in CLICK_FIELDS],
    )
    uid = _string(F.col("_v_uid"), F.col("_t_uid"))
    event_time = _whole(F.col("_v_event_time"), F.col("_t_event_time"))
    os_type = _string(F.col("_v_os_type"), F.col("_t_os_type"))
    click_count = _whole(F.col("_v_click_count"), F.col("_t_click_count"))
    values = typed.select(
        *keep,
        "_is_object",
        uid.alias("_uid"),
        event_time.alias("_event_time"),
        os_type.alias("_os_type"),
        click_count.alias("_click_count"),
    )
    reason = (
        F.when(F.col(value).isNull(), F.lit("null value"))
        .when(~F.col("_is_object"), F.lit("not a JSON object"))
        .when(~F.coalesce(F.col("_uid") != F.lit(""), F.lit(False)), F.lit("bad uid"))
        .when(~F.coalesce(F.col("_event_time").between(-_LAST_EVENT_TIME, _LAST_EVENT_TIME), F.lit(False)), F.lit("bad event_time"))
        .when(F.col("_os_type").isNull(), F.lit("bad os_type"))
        .when(F.col("_click_count").isNull(), F.lit("bad click_count"))
    )
    return values.select(
        *keep,
        F.struct(
            F.col("_uid").alias("uid"),
            F.col("_event_time").alias("event_time"),
            F.col("_os_type").alias("os_type"),
            F.col("_click_count").alias("click_count"),
            reason.isNull().alias("ok"),
            reason.alias("reason"),
        ).alias(name),
    )


def encoded_click(uid: Column, event_time: Column, os_type: Column, click_count: Column) -> Column:
    """UTF-8 JSON bytes of one event: event_time as a digit string, click_count a number."""
    body = F.struct(
        uid.alias("uid"),
        event_time.cast("string").alias("event_time"),
        os_type.alias("os_type"),
        click_count.cast("bigint").alias("click_count"),
    )
    return F.to_json(body).cast("binary")
