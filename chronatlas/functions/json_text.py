"""Strict JSON parsing and deterministic JSON serialization."""

from collections.abc import Iterable

from chronatlas.functions.binding import let

_STRICT_JSON_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'unreadable')"""


def quote(value: str) -> str:
    """Serialize a scalar, including null, as JSON. Slashes and non-ASCII text are not escaped."""
    return f"btrim(to_json(array({value})), '[]')"


def members(columns: Iterable[str], separator: str = ", ") -> str:
    """Serialize ``columns`` as ``"column": value`` pairs, including nulls."""
    pairs = ", ".join(
        f"""concat('"{column}": ', {quote(column)})""" for column in columns
    )
    return f"concat_ws('{separator}', {pairs})"


def digest(*values: str) -> str:
    """Compute a null-safe SHA-256 hash of ``values``."""
    fields = ", ".join(f"'{index}', {value}" for index, value in enumerate(values))
    return f"unhex(sha2(to_json(named_struct({fields})), 256))"


def parse_members(text: str, field_names: Iterable[str]) -> str:
    """Parse the named fields of a JSON object into a struct of variants. Assumes valid JSON."""
    return (
        f"from_json({text}, '{_variant_schema(field_names)}', {_STRICT_JSON_OPTIONS})"
    )


def parse_object(text: str, field_names: Iterable[str]) -> str:
    """Parse like ``parse_members``, but return null unless ``text`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel, which is the second element only if there is none.
    """
    wrapped = (
        f"""concat('{{"items":[', {text}, ',{{"marker":', crc32({text}), '}}]}}')"""
    )
    schema = (
        f"items array<{_variant_schema([*field_names, 'marker'])}>, unreadable string"
    )
    is_single_object = f"""
        parsed.unreadable IS NULL AND size(parsed.items) = 2
        AND try_cast(get(parsed.items, 1).marker AS bigint) = crc32({text})"""
    parsed = f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return let("parsed", parsed, f"IF({is_single_object}, parsed.items[0], NULL)")


def string_value(variant: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    # Strings are the only JSON values that can be cast to binary.
    return f"string(try_cast({variant} AS binary))"


def integer_value(variant: str) -> str:
    """Return a variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return (
        f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )


def _variant_schema(field_names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"
