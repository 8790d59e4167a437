"""Parse a JSON object against a schema, discarding only its invalid values.

Parsing takes three steps, each stored in a column for the next: ``parse_with_sentinel``,
``reparse_with_coercion`` and ``validate_sentinel``. For duplicate keys, the last value is kept.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark stops parsing after the first JSON value. Wrapping the input in an array that ends with a
# sentinel makes trailing content an error. The key is random, so input cannot forge the sentinel.
_SENTINEL_KEY = "k" + secrets.token_hex(8)

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'

# Numbers that Spark reformats when reading them as strings, and the formats it produces.
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
_REFORMATTED_NUMBER = r'^"?-?(?:0|\d++\.\d++(?:E-?\d++)?|Infinity)"?\z'


def may_be_reformatted_number(value: Column) -> Column:
    """Check whether a parsed string may be a number that Spark reformatted, e.g. 1.50 to 1.5."""
    return (
        (F.octet_length(value) < 32) & (value < "J") & value.rlike(_REFORMATTED_NUMBER)
    )


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse JSON against ``schema`` with a sentinel appended. Parsing stops at a type mismatch."""
    element_schema = _with_raw_arrays(schema).add(_SENTINEL_KEY, BooleanType())
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("unparsed", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return F.from_json(
        wrapped,
        wrapper_schema,
        _STANDARD_JSON | {"columnNameOfCorruptRecord": "unparsed"},
    )


def reparse_with_coercion(
    parsed: Column,
    text: Column,
    schema: StructType,
    reparse_if: Callable[[Column], Column],
) -> Column:
    """Coerce and reparse the few records that failed or whose object matches ``reparse_if``."""
    needs_reparse = parsed["unparsed"].isNotNull() | reparse_if(
        F.get(parsed[_SENTINEL_KEY], 0)
    )
    return F.when(
        needs_reparse, parse_with_sentinel(_coerce_to_schema(text, schema), schema)
    ).otherwise(parsed)


def validate_sentinel(parsed: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one well-formed object.

    Its array fields must be read with ``get_object_array``.
    """
    values = parsed[_SENTINEL_KEY]
    is_valid = (
        parsed["unparsed"].isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[_SENTINEL_KEY]
    )
    return F.when(is_valid, F.get(values, 0))


def get_object_array(parent: Column, name: str, schema: str) -> Column:
    """Return array ``name`` from a struct in a validated object. Non-object elements are null."""

    def parse_element(raw: Column) -> Column:
        return F.from_json(F.when(raw.startswith("{"), raw), schema)

    return F.coalesce(
        parent[name], F.transform(parent[name + _SENTINEL_KEY], parse_element)
    )


def _with_raw_arrays(schema: StructType) -> StructType:
    """Add a sibling field for each array that holds its elements, of any type, as raw JSON."""
    extended_schema = StructType()
    for field in schema:
        dtype = field.dataType
        extended_schema.add(
            field.name,
            _with_raw_arrays(dtype) if isinstance(dtype, StructType) else dtype,
        )
        if isinstance(dtype, ArrayType):
            extended_schema.add(field.name + _SENTINEL_KEY, ArrayType(StringType()))
    return extended_schema


def _coerce_to_schema(text: Column, schema: StructType) -> Column:
    """Rewrite JSON to remove type mismatches. The result is well-formed only if ``text`` is."""
    object_keys, array_keys = (
        _json_key_pattern(_field_names_of_type(schema, dtype))
        for dtype in (StructType, ArrayType)
    )
    rewrites = {
        # Quote numbers to preserve their original formatting.
        rf'(\w"\s*+:\s*+)({_INEXACT_NUMBER})(?=\s*+[,}}])': '$1"$2"',
        # Where an object or array is expected, move a value of another type to an ignored key.
        rf'"{object_keys}"\s*+:(?!\s*+\{{)|"{array_keys}"\s*+:(?!\s*+\[)': '$0null,"":',
        # Redirect arrays to their raw JSON fields.
        rf'"{array_keys}(?="\s*+:)': f"$0{_SENTINEL_KEY}",
        # Strip leading braces from strings in arrays so they are not mistaken for objects.
        rf'([\[,]\s*+")(?:\{{|\\u007[bB])++({_REST_OF_STRING})(?!\s*+:)|("{_REST_OF_STRING})': (
            "$1$2$3"
        ),
    }
    for pattern, replacement in rewrites.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _field_names_of_type(schema: StructType, dtype: type) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, dtype):
            yield field.name
        if isinstance(field.dataType, StructType):
            yield from _field_names_of_type(field.dataType, dtype)


def _json_key_pattern(names: Iterable[str]) -> str:
    """Build a regex matching the given JSON keys, allowing any character to be Unicode-escaped."""
    patterns = (
        "".join(rf"(?:[{c}]|\\u(?i:{ord(c):04x}))" for c in name) for name in names
    )
    return f"(?:{'|'.join(patterns)})"
