"""Typed access to fields of JSON text.

Device payloads are untrusted, so a field is taken only when its JSON type is
right: a quoted number is not a number, and a number is not a string. The text
is parsed once into a VARIANT, and each field's JSON type is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_KINDS = ("BIGINT", "DOUBLE")

#: Marks the end of a payload; no payload holds it.
END = "end-of-payload-7b1f3c"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one JSON object, with white space around
    it at most, else NULL. Of repeated keys the last counts (see
    ``session.use_utc``).

    The parser stops at the end of the first value. So the text is parsed as
    the first of two array elements; only if nothing else stands behind the
    object is the second one ``END``."""
    wrapped = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]'))))
    alone = F.transform(wrapped, lambda w: F.when(F.try_variant_get(w, "$[1]", "string") == F.lit(END),
                                                  F.try_variant_get(w, "$[0]", "variant")))
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), alone[0])


def field(doc: Column, name: str) -> Column:
    """The field as a VARIANT: NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(doc: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' (JSON null), 'OBJECT<...>' or 'ARRAY<...>'; NULL when
    the field is absent."""
    return F.schema_of_variant(field(doc, name))


def type_name(value: Column) -> Column:
    """JSON's own name for the type of a VARIANT value."""
    k = F.schema_of_variant(value)
    return (F.when(k == "STRING", "string").when(k == "BOOLEAN", "boolean").when(k == "VOID", "null")
            .when(k.startswith("OBJECT"), "object").when(k.startswith("ARRAY"), "array").otherwise("number"))


def is_present(doc: Column, name: str) -> Column:
    return field(doc, name).isNotNull()


def is_json_null(doc: Column, name: str) -> Column:
    return kind(doc, name) == F.lit("VOID")


def is_number(doc: Column, name: str) -> Column:
    k = kind(doc, name)
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def as_string(doc: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(kind(doc, name) == F.lit("STRING"),
                  F.try_variant_get(doc, f"$.{name}", "string"))


def as_double(doc: Column, name: str) -> Column:
    """The field when it is a JSON number, as a double, else NULL."""
    return F.when(is_number(doc, name), F.try_variant_get(doc, f"$.{name}", "double"))


def as_int(doc: Column, name: str) -> Column:
    """The field when it is a JSON integer within INT range, else NULL."""
    return F.when(kind(doc, name) == F.lit("BIGINT"),
                  F.try_variant_get(doc, f"$.{name}", "int"))


def as_text(doc: Column, name: str) -> Column:
    """The field as text whatever its type (JSON text for objects and arrays);
    NULL when absent or JSON null."""
    return F.try_variant_get(doc, f"$.{name}", "string")


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.where(condition).select(*columns)`` with each input row evaluated
    once. ``columns`` must be aliased.

    When condition and columns are functions of a parsed document, a plain
    filter is pushed below the projection with the parse inlined into the
    condition once per use. Emitting the kept row from a generator (a
    one-element array when the condition holds, none otherwise) keeps the
    filter above the parse, so each payload is parsed once."""
    kept = F.array_compact(F.array(F.when(condition, F.struct(*columns))))
    return df.select(F.inline(kept))
