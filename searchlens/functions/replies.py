"""Column expressions for parsing LLM replies, which are expected to be JSON but are often malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.text import strip_whitespace


def parse_json_object(reply: Column | str) -> Column:
    """Parse a reply as a variant, returning null unless it is exactly one strictly valid JSON object.

    Spark's parser stops after the first value and ignores the rest. To detect trailing text, the reply is wrapped in a
    JSON array with its own hash as a sentinel, which must be parsed back as the second element.
    """
    text = strip_whitespace(reply)
    sentinel = F.xxhash64(reply)
    parsed = F.try_variant_get(
        F.try_parse_json(F.format_string("[%s,%d]", text, sentinel)),
        "$",
        "array<variant>",
    )
    validated = F.filter(
        F.array(parsed),
        lambda values: F.try_variant_get(F.get(values, 1), "$", "bigint") == sentinel,
    )
    return F.when(text.startswith("{"), F.get(F.flatten(validated), 0))


def get_string_field(json_object: Column | str, key: str) -> Column:
    """Extract a field from a parsed JSON object, returning null unless it is a string."""
    value = F.try_variant_get(json_object, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _as_integer(element: Column) -> Column:
    """Cast a variant to bigint, or return null if it cannot be converted.

    Numbers are truncated, booleans become 1 or 0, and strings must be digits with an optional sign.
    """
    is_castable = (F.schema_of_variant(element) != "STRING") | element.cast(
        "string"
    ).rlike(r"\A *[+-]?[0-9]+ *\z")
    return F.when(is_castable, F.try_variant_get(element, "$", "bigint"))


def get_integer_list(json_object: Column | str, key: str) -> Column:
    """Extract an array field as integers, with null for invalid elements. Return null if the field is not an array."""
    return F.transform(
        F.try_variant_get(json_object, f"$.{key}", "array<variant>"), _as_integer
    )


def filter_valid_indices(indices: Column | str, pool_size: Column) -> Column:
    """Return the distinct absolute values between 1 and ``pool_size``, preserving their order."""
    in_range = F.filter(
        indices, lambda index: index.between(-pool_size, pool_size) & (index != 0)
    )
    return F.array_distinct(
        F.transform(in_range, lambda index: F.abs(index).cast("int"))
    )
