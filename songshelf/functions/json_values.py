"""Column expressions for reading semi-structured JSON with Spark's VARIANT type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, bind, mapped
from songshelf.session import apply_required_settings

_JSON_WHITESPACE = " \t\r\n"
_END_SENTINEL = "end of text"
_JSON_TYPE_BY_FIRST_CHAR = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_object(text: ColumnOrName) -> Column:
    """Parse text as a VARIANT, returning null unless the entire text is a single JSON object.

    Spark stops parsing after the first value, so it would accept a response with an error page appended.
    Wrapping the text in an array, followed by a sentinel, detects trailing content.
    """
    apply_required_settings(SparkSession.active())
    opens_object = F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith("{")
    wrapped = F.when(
        opens_object,
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            value_at(pair, "$[1]") == _END_SENTINEL, value_at(pair, "$[0]", "variant")
        ),
    )


def value_at(document: ColumnOrName, path: str, data_type: str = "string") -> Column:
    """Extract the value at ``path`` as ``data_type``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(document, path, data_type)


def has_key(document: ColumnOrName, path: str) -> Column:
    """Return true if ``path`` exists, even if its value is JSON null."""
    return value_at(document, path, "variant").isNotNull()


def is_object(document: ColumnOrName, path: str) -> Column:
    """Return true if the value at ``path`` is an object, without copying its members."""
    return value_at(document, path, "struct<unused: boolean>").isNotNull()


def array_length(document: ColumnOrName, path: str) -> Column:
    """Return the length of the array at ``path``, or null if there is no array."""
    return F.array_size(value_at(document, path, "array<boolean>")).cast("bigint")


def members(document: ColumnOrName) -> Column:
    """Convert a JSON object to a map of keys to VARIANT values. Return null for non-objects."""
    return value_at(document, "$", "map<string, variant>")


def key_count(document: ColumnOrName) -> Column:
    """Return the number of keys in a JSON object, or 0 for non-objects."""
    keys = F.map_keys(value_at(document, "$", "map<string, boolean>"))
    return F.coalesce(F.array_size(keys), F.lit(0)).cast("bigint")


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: array, boolean, null, number, object or string."""
    return F.coalesce(
        mapped(F.left(F.to_json(value), F.lit(1)), _JSON_TYPE_BY_FIRST_CHAR),
        F.lit("number"),
    )
