"""Classify and parse landed JSON lines with Spark's variant type.

A line is

``malformed``
    when it is not exactly one JSON object (JSON white space around it is
    allowed, a byte-order mark is not), or when ``reviewText`` is present, not
    null and not a string;
``incomplete``
    otherwise, when the label or the text is missing, null or empty;
``kept``
    otherwise.

``try_parse_json`` parses the first JSON value of a line and ignores anything
after it, so a second check looks at the bracket structure of the line: with
escapes and string literals blanked out, the remaining brackets must close
exactly once, at the end. That check runs over the few bracket characters of a
line only. A repeated key takes its last value, which needs the session setting
``spark.sql.variant.allowDuplicateKeys``; :func:`enable_duplicate_keys` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEPT, INCOMPLETE, MALFORMED = "kept", "incomplete", "malformed"

_ESCAPE = r"\\."
_STRING = r'"[^"]*"'
_NOT_BRACKET = r"[^\[\]{}]"
_TRAILING_JSON_SPACE = r"[ \t\r\n]+$"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key take its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object and nothing else."""
    blanked = F.regexp_replace(F.regexp_replace(value, _ESCAPE, "_"), _STRING, '""')
    brackets = F.regexp_replace(blanked, _NOT_BRACKET, "")
    ends_with_brace = F.regexp_replace(blanked, _TRAILING_JSON_SPACE, "").endswith("}")
    return (
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT")
        & ends_with_brace
        & _closes_once_at_end(brackets)
    )


def _closes_once_at_end(brackets: Column) -> Column:
    def step(acc: Column, ch: Column) -> Column:
        delta = F.when(ch.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
        depth = acc["depth"] + delta
        return F.struct(depth.alias("depth"), (acc["zeros"] + F.when(depth == 0, 1).otherwise(0)).alias("zeros"))

    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("zeros"))
    return F.aggregate(F.split(brackets, ""), init, step, lambda acc: (acc["depth"] == 0) & (acc["zeros"] == 1))


def _field(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _number_as_written(value: Column, number: Column, name: str) -> Column:
    """The spelling of a numeric field, so that 7 and 7.0 stay two labels; null for other types.

    Of several numbers behind the name, such as in nested objects, the last one
    with the parsed value counts.
    """
    space = r"[ \t\r\n]*"
    spellings = F.regexp_extract_all(value, F.lit(rf'"\Q{name}\E"{space}:{space}(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    parsed = F.try_variant_get(number, "$", "double")
    return F.try_element_at(F.filter(spellings, lambda s: s.try_cast("double") == parsed), F.lit(-1))


def line_fields(
    value: Column,
    parsed: Column,
    label_field: str = "category",
    text_field: str = "reviewText",
) -> Column:
    """A struct ``status, category, review_text`` for one landed line.

    ``parsed`` is ``try_parse_json(value)``, computed once by the caller.
    ``category`` is the label as given for a JSON string, or the JSON text of
    any other non-null value (7 gives "7"). ``review_text`` is the string text.
    Both are null when missing or JSON null, and for malformed lines.
    """
    label_v = _field(parsed, label_field)
    text_v = _field(parsed, text_field)
    label_type, text_type = _type_of(label_v), _type_of(text_v)

    text_ok = text_v.isNull() | (text_type == "VOID") | (text_type == "STRING")
    well_formed = single_object(value, parsed) & text_ok

    label = (
        F.when(label_v.isNull() | (label_type == "VOID"), F.lit(None).cast("string"))
        .when(label_type == "STRING", F.try_variant_get(label_v, "$", "string"))
        .otherwise(F.coalesce(_number_as_written(value, label_v, label_field), F.to_json(label_v)))
    )
    text = F.when(text_type == "STRING", F.try_variant_get(text_v, "$", "string"))
    complete = label.isNotNull() & (label != "") & text.isNotNull() & (text != "")
    status = F.when(~well_formed, F.lit(MALFORMED)).when(complete, F.lit(KEPT)).otherwise(F.lit(INCOMPLETE))
    return F.struct(
        status.alias("status"),
        F.when(well_formed, label).alias("category"),
        F.when(well_formed, text).alias("review_text"),
    )
