"""Decoding of topic message values: UTF-8 text and behaviour JSON objects.

A behaviour message is valid when its value is UTF-8 text holding exactly one
JSON object (JSON white space around it is allowed) with non-null ``id`` and
``behavior`` and a ``ts`` that is a JSON integer or a string of decimal digits
with an optional sign.  ``id`` and ``behavior`` keep their decoded text; a bare
number keeps its JSON text.  Unknown fields are ignored.

Everything runs as built-in expressions in one JSON parse per message.  Spark's
JSON reader stops after the first complete value and ignores what follows, so
the value is wrapped as ``[<value>, <end marker object>]`` and parsed as an
array of structs: a valid message gives exactly two elements, the second being
the marker.  Trailing text, a second object or an early ``]`` all break that
shape.  Scalars are read as strings and checked, never coerced by the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_FIELD = "__keyfold_end__"
_END_OBJECT = '{"' + END_FIELD + '":true}'
_WRAPPED_SCHEMA = (
    f"array<struct<id:string,behavior:string,ts:string,{END_FIELD}:boolean>>"
)
# Strict JSON: no single quotes, no NaN/Infinity, no comments or bare names.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
# JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Bare numbers whose text the JSON reader would change, such as 1.50, 1e2 and -0.
_CHANGED_NUMBER = r":[ \t\r\n]*(?:-0|-?[0-9]+[.eE])"
# What is no number or lies in a string, from the end of the last match on, and then a whole number value.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*[,}\]])"
)
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def utf8_text(value: Column) -> Column:
    """Binary value as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def with_number_texts(text: Column) -> Column:
    """JSON text with its bare numbers as strings where the reader would not keep them as written."""
    return F.when(text.rlike(_CHANGED_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


def decode_behavior(df: DataFrame, value: str = "value", out: str = "_msg") -> DataFrame:
    """Adds struct ``out`` = ``(id, behavior, ts, reason)`` for binary behaviour messages.

    ``reason`` is NULL for a valid message and a short text otherwise; the
    other fields are only filled for valid messages.  The JSON parse happens
    once per message, in a one-row generator: filters on the decoded fields
    cannot be pushed below it, so neither a filter nor any branch of the checks
    re-parses the text.
    """
    raw = F.col(value)
    text = raw.cast("string")
    parsed_df = df.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.is_valid_utf8(text).alias("_kf_utf8"),
                    text.rlike(_OBJECT_START).alias("_kf_start"),
                    F.from_json(
                        F.concat(F.lit("["), with_number_texts(text), F.lit("," + _END_OBJECT + "]")), _WRAPPED_SCHEMA, _JSON_OPTIONS
                    ).alias("_kf_parsed"),
                )
            )
        ),
    )
    parsed = F.col("_kf_parsed")
    fields_df = parsed_df.withColumns(
        {
            "_kf_rec": F.get(parsed, 0),
            "_kf_tail": F.get(parsed, 1).getField(END_FIELD),
            "_kf_n": F.size(parsed),
        }
    )
    rec = F.col("_kf_rec")
    ts_text = rec.getField("ts")
    ts_value = F.when(ts_text.rlike(_INTEGER_TEXT), ts_text.try_cast("bigint"))
    reason = (
        F.when(raw.isNull(), F.lit("null value"))
        .when(F.length(raw) == 0, F.lit("empty value"))
        .when(~F.col("_kf_utf8"), F.lit("invalid utf-8"))
        .when(parsed.isNull(), F.lit("malformed json"))
        .when(
            (F.col("_kf_n") != 2)
            | ~F.col("_kf_start")
            | rec.isNull()
            | ~F.coalesce(F.col("_kf_tail"), F.lit(False))
            | rec.getField(END_FIELD).isNotNull(),
            F.lit("not a single json object"),
        )
        .when(rec.getField("id").isNull(), F.lit("missing or null id"))
        .when(rec.getField("behavior").isNull(), F.lit("missing or null behavior"))
        .when(ts_text.isNull(), F.lit("missing or null ts"))
        .when(ts_value.isNull(), F.lit("ts is not an integer"))
    )
    with_reason = fields_df.withColumn("_kf_reason", reason)
    ok = F.col("_kf_reason").isNull()
    msg = F.struct(
        F.when(ok, rec.getField("id")).alias("id"),
        F.when(ok, rec.getField("behavior")).alias("behavior"),
        F.when(ok, ts_value).alias("ts"),
        F.col("_kf_reason").alias("reason"),
    )
    return with_reason.withColumn(out, msg).drop(
        "_kf_utf8", "_kf_start", "_kf_parsed", "_kf_rec", "_kf_tail", "_kf_n", "_kf_reason"
    )
