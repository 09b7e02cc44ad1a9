"""JSON payload access through Spark's VARIANT type.

Payloads arrive as JSON text.  They are parsed once with ``try_parse_json`` (malformed
text gives null instead of failing the job) and fields are read with ``variant_get``.
The type of a field is read with ``schema_of_variant`` so that, for example, a numeric
``content`` can be told apart from a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(c: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return "$." + ".".join(f"['{p}']" if not p.isidentifier() else p for p in name.split(".")) if name else "$"


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT (null when absent)."""
    return F.try_variant_get(v, _path(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """Type name of a field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID; null when absent."""
    return F.schema_of_variant(field(v, name))


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def text_field(v: Column, name: str) -> Column:
    """The field rendered as text: strings as themselves, scalars as their JSON text, objects and arrays as JSON."""
    f = field(v, name)
    t = F.schema_of_variant(f)
    return F.when(t == "STRING", F.variant_get(f, "$", "string")).when(
        (t != "VOID") & t.isNotNull(), F.to_json(f)
    )


def int_field(v: Column, name: str) -> Column:
    """The field when it is a JSON integer (no fraction, no exponent), else null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "BIGINT", F.variant_get(f, "$", "bigint"))


def bool_field(v: Column, name: str) -> Column:
    """The field when it is a JSON boolean, else null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "BOOLEAN", F.variant_get(f, "$", "boolean"))


def json_field(v: Column, name: str) -> Column:
    """The field re-serialised as JSON text (objects, arrays and scalars); null when absent or JSON null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) != "VOID", F.to_json(f))


def object_json(c: Column) -> Column:
    """JSON text of ``c`` when it parses to an object, else null."""
    v = parse(c)
    return F.when(is_object(v), F.to_json(v))


def nonempty_object(c: Column) -> Column:
    """True when ``c`` is JSON text of an object with at least one key."""
    v = parse(c)
    return is_object(v) & (F.schema_of_variant(v) != "OBJECT<>")


def scalar_at(text: Column, key: str) -> Column:
    """Text of the string, number or boolean at ``key`` of a JSON object; dots in the key descend.

    Null when ``text`` is no JSON object, lacks the key, or holds null, an object or an array there.
    """
    path = "$" + "".join(f"['{part}']" for part in key.split("."))
    v = parse(text)
    found = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(found)
    plain = is_object(v) & (t != "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    written = F.coalesce(F.get_json_object(text, path), F.to_json(found))
    return F.when(plain, F.when(t == "STRING", F.variant_get(found, "$", "string")).otherwise(written))
