"""Strict, lossless parsing of the top-level members of a JSON object.

``from_json`` alone can't distinguish an absent member from a null or ``5`` from ``"5"``, passes
numbers through a double, and ignores trailing text. A regex therefore quotes ambiguous values and
prefixes them with a marker before parsing, which encodes each value as a *token*:

===================================  ===========================================
JSON value                           Token
===================================  ===========================================
absent                               SQL null
number, ``true``, ``false``, null    ``#`` followed by the raw literal
object, array                        text that starts with ``{`` or ``[``
string that could look like those    ``#:`` followed by its content
any other string                     its content
===================================  ===========================================
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.schemas import to_ddl

# Fields that parse_json_object appends to the requested ones, for is_json_object to check.
VALIDATION_FIELDS = ("_seal", "_malformed")

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_AMBIGUOUS_VALUE = rf'(?:(:){_WHITESPACE}"(?=[#{{\[\\])({_STRING_CONTENT})"|:{_WHITESPACE}({_UNQUOTED_VALUE}))'
# A quote after a letter or digit can only close a string, so a colon after it is a separator.
_AFTER_PLAIN_NAME = rf'"(?<=\w"){_WHITESPACE}{_AMBIGUOUS_VALUE}'
# For arbitrary keys, \G anchors each match to the previous one, skipping the strings in between.
_AFTER_ANY_NAME = rf'\G((?:[^":]++|"{_STRING_CONTENT}"|:(?={_WHITESPACE}(?:[{{\[]|"[^#{{\[\\])))*+){_AMBIGUOUS_VALUE}'
# The parser rejects numbers of over 1,000 digits, so long ones are quoted at any nesting depth.
_LONG_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|(?![-+.\deE]{{900}})[-+.\deE]++)*+)'
    rf"({_UNQUOTED_VALUE})(?={_WHITESPACE}[,\]}}])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": VALIDATION_FIELDS[1],
}


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct of tokens, keeping the last value of a duplicate key.

    Field names must be identifiers. Tokens are only valid where :func:`is_json_object` is true. A
    sentinel member holding a hash of the text is appended before parsing: the parser only reaches
    it if the object has no trailing content.
    """
    nonempty = F.regexp_replace(text, rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}", '{"":0}')
    is_normalized = text.startswith('{"') & text.endswith("}")
    normalized = F.when(is_normalized, text).otherwise(
        F.btrim(nonempty, F.lit(" \t\r\n"))
    )
    unclosed = F.substr(
        normalized.cast("binary"), F.lit(1), F.octet_length(normalized) - 1
    ).cast("string")
    with_sentinel = F.concat(
        unclosed, F.lit(f',"{VALIDATION_FIELDS[0]}":"'), _fingerprint(text), F.lit('"}')
    )
    marked_json = F.regexp_replace(
        F.when(normalized.endswith("}"), with_sentinel),
        _AFTER_PLAIN_NAME,
        '":"#$1$2$3"',
    )
    schema = to_ddl(dict.fromkeys([*field_names, *VALIDATION_FIELDS], "string"))
    return F.from_json(
        _quote_long_numbers(marked_json, text), schema, _STRICT_JSON_OPTIONS
    )


def is_json_object(text: Column, sentinel: Column, corrupt_record: Column) -> Column:
    """Return true if the validation fields show that ``text`` is exactly one strict JSON object."""
    return sentinel.eqNullSafe(_fingerprint(text)) & corrupt_record.isNull()


def is_object(text: Column) -> Column:
    """Return true if the text is exactly one strict JSON object."""
    parsed_once = F.array(parse_json_object(text, []))
    return F.exists(
        parsed_once,
        lambda parsed: is_json_object(text, *(parsed[n] for n in VALIDATION_FIELDS)),
    )


def is_json_value(text: Column) -> Column:
    """Return true if the text is exactly one strict JSON value of any type.

    Only a single value is valid both as a member's value and as the content of an array.
    """
    as_member = F.concat(F.lit('{"":'), text, F.lit("}"))
    as_element = F.concat(F.lit('{"":['), text, F.lit("]}"))
    return F.forall(F.array(as_member, as_element), is_object)


def parse_members(text: Column) -> Column:
    """Parse a strict JSON object into ``(key, value)`` pairs with unique keys and token values."""
    marked_json = F.regexp_replace(text, _AFTER_ANY_NAME, '$1:"#$2$3$4"')
    parsable_json = _quote_long_numbers(marked_json, text)
    members = F.map_entries(F.from_json(parsable_json, "map<string,string>"))
    return F.transform(F.array(members), _deduplicate_members)[0]


def get_token_text(token: Column) -> Column:
    """Return a string's content or any other value's JSON text; null if absent or JSON null."""
    return (
        F.when(~token.startswith("#"), token)
        .when(token.startswith("#:"), F.substr(token, F.lit(3)))
        .when(token != "#null", F.substr(token, F.lit(2)))
    )


def strip_marker(token: Column) -> Column:
    """Strip the ``#`` marker; null if unmarked. The result is numeric only for a JSON number."""
    return F.when(token.startswith("#"), F.substr(token, F.lit(2)))


def is_missing(token: Column) -> Column:
    """Return true for an absent member, a JSON null or an empty string."""
    return token.isNull() | token.isin("#null", "")


def is_nested(token: Column) -> Column:
    """Return true for an object or an array."""
    return token.startswith("{") | token.startswith("[")


def get_json_type(token: Column) -> Column:
    """Return the JSON type of a token. The member must be present."""
    return (
        F.when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.startswith("#:") | ~token.startswith("#"), "string")
        .when(token == "#null", "null")
        .when(token.isin("#true", "#false"), "boolean")
        .otherwise("number")
    )


def _quote_long_numbers(marked_json: Column, text: Column) -> Column:
    may_have_long_number = (F.octet_length(text) > 1000) & text.rlike(r"\d{300}")
    return F.when(
        may_have_long_number, F.regexp_replace(marked_json, _LONG_NUMBER, '$1"#$2"')
    ).otherwise(marked_json)


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _deduplicate_members(members: Column) -> Column:
    keys = members["key"]
    key_count = F.size(keys)

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), member["key"]) == key_count - index

    return F.when(F.size(F.array_distinct(keys)) == key_count, members).otherwise(
        F.filter(members, is_last_occurrence)
    )
