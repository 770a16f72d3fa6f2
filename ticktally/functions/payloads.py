"""Payload tests and the click-event schema, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 string fields of a click event, in the order the feed writes them.
CLICK_EVENT_FIELDS = [
    "pageCount", "ipCityId", "loginKey", "openid", "ip", "ipCountryId",
    "sessionId", "label", "uuid", "brVersion", "loginCount", "ipProvinceId",
    "platCode", "ipCountyid", "productCode", "browser", "fromPage", "chnCode",
    "action", "visitDate", "category", "value",
]

# schema_of_variant lists object fields sorted by name.
CLICK_EVENT_VARIANT_SCHEMA = "OBJECT<" + ", ".join(
    f"{name}: STRING" for name in sorted(CLICK_EVENT_FIELDS)) + ">"

# One JSON object with only JSON white space around it.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def utf8(col: Column | str) -> Column:
    """Decode binary (a Kafka key or value) as UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def present(col: Column | str) -> Column:
    """True for a non-NULL string with at least one character.

    Whitespace-only strings are present: they are real keys.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def blank(col: Column | str) -> Column:
    """Non-empty and made only of Unicode white space (U+3000 included)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) > 0) & c.rlike(r"(?U)^\s+$")


def json_object(col: Column | str) -> Column:
    """The payload parsed as a JSON object (a VARIANT), or NULL when it is not exactly one.

    The parsers stop after the first value.  Text after it is found by wrapping the payload: as
    the only element of an array and as the only field of an object, it must leave both whole.
    """
    c = F.col(col) if isinstance(col, str) else col
    v = F.try_parse_json(c)
    shaped = c.rlike(_OBJECT_SHAPE)
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1))
    return F.when(shaped & alone & F.schema_of_variant(v).startswith("OBJECT<"), v)


def click_event_reason(col: Column | str) -> Column:
    """First failing check of a payload against the click-event schema, or 'ok'."""
    c = F.col(col) if isinstance(col, str) else col
    obj = json_object(c)
    return (F.when(c.isNull(), "null_value")
            .when(F.length(c) == 0, "empty")
            .when(blank(c), "blank")
            .when(obj.isNull(), "not_json")
            .when(F.schema_of_variant(obj) != F.lit(CLICK_EVENT_VARIANT_SCHEMA), "bad_fields")
            .otherwise("ok"))


def json_string_field(obj: Column, name: str) -> Column:
    """A field of a parsed object when it holds a JSON string, else NULL."""
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(obj, f"$.{name}", "string"))
