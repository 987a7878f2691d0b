"""JSON message decoding and encoding.

Topic values are UTF-8 JSON.  Decoding uses ``from_json`` with a fixed schema:
unknown keys are ignored, a string field keeps a JSON string as it is and any
other JSON value as its JSON text, a type mismatch nulls only that field, and
a null, empty, malformed or non-object value decodes to all nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tootlens.schemas import COMPACT, PROCESSED, RICH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value) -> Column:
    """Message bytes as text."""
    return _col(value).cast("string")


# A message is read inside a wrapper object.  It is one complete JSON value exactly when
# the wrapper then has its own two keys and no others, and the last one can be read.
_END = "end of message"
OBJECT_START = r"^[ \t\r\n]*\{"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapper(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit(f',"{_END}":1}}'))


def _alone(text: Column) -> Column:
    """True when nothing but one value fits between the wrapper's keys."""
    own_keys = F.json_object_keys(_wrapper(text)) == F.array(F.lit("value"), F.lit(_END))
    return F.is_valid_utf8(text) & own_keys


def is_json(text) -> Column:
    """True when the text is valid UTF-8 holding exactly one JSON value."""
    text = _col(text)
    return F.coalesce(_alone(text) & (F.from_json(_wrapper(text), f"`{_END}` int", _JSON_OPTIONS)[_END] == 1), F.lit(False))


def decode(text, schema, strict: bool = False) -> Column:
    """Struct of ``schema``'s fields parsed from JSON text (null when undecodable).

    The text is parsed once; select the struct first and its fields in a next
    step, so that it stays once.  With ``strict`` a malformed record fails the query instead.
    """
    text = _col(text)
    if strict:
        return F.from_json(text, schema, {"mode": "FAILFAST"})
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(_wrapper(text), f"value {fields.simpleString()}, `{_END}` int", _JSON_OPTIONS)
    complete = F.filter(F.array(parsed), lambda p: p[_END] == 1)
    return F.when(_alone(text), F.get(complete, F.lit(0))["value"])


def decode_compact(text) -> Column:
    """Compact record fields of JSON text."""
    return decode(text, COMPACT)


def decode_processed(text) -> Column:
    """Processed-topic fields (compact fields plus hashtag) of JSON text."""
    return decode(text, PROCESSED)


def decode_rich(text) -> Column:
    """Rich record fields of JSON text."""
    return decode(text, RICH)


def object_keys(text) -> Column:
    """Top-level keys of a JSON object, or null when the text is not an object."""
    text = _col(text)
    return F.when(is_object(text), F.json_object_keys(text))


def has_keys(text, *keys: str) -> Column:
    """True when the text is a JSON object holding every key (a null value counts)."""
    ks = object_keys(text)
    cond = ks.isNotNull()
    for k in keys:
        cond = cond & F.array_contains(ks, k)
    return F.coalesce(cond, F.lit(False))


def is_object(text) -> Column:
    """True when the text is valid UTF-8 holding one JSON object."""
    text = _col(text)
    return text.rlike(OBJECT_START) & is_json(text)


def undecodable_reason(value) -> Column:
    """Why a message value is not a JSON object, or null when it is one.

    'null' for a null value, 'empty' for zero bytes or JSON white space only,
    'malformed' for text that is not valid UTF-8 JSON (including a complete
    value followed by other characters), 'not_object' for valid JSON that is
    not an object (null, an array, a string, a number).
    """
    text = value_text(value)
    return (
        F.when(_col(value).isNull(), F.lit("null"))
        .when(text.rlike(r"^[ \t\r\n]*$"), F.lit("empty"))
        .when(~is_json(text), F.lit("malformed"))
        .when(~text.rlike(OBJECT_START), F.lit("not_object"))
    )


def message_shape(value) -> Column:
    """Record shape of a message: 'rich' (object with content_text), 'compact'
    (object with hashtags and no content_text), 'other' object, or 'undecodable'."""
    text = value_text(value)
    ks = object_keys(text)
    return (
        F.when(ks.isNull(), F.lit("undecodable"))
        .when(F.array_contains(ks, "content_text"), F.lit("rich"))
        .when(F.array_contains(ks, "hashtags"), F.lit("compact"))
        .otherwise(F.lit("other"))
    )


def encode(*cols, keep_nulls: bool = False, ascii_only: bool = False) -> Column:
    """JSON object of the given columns, keys in the given order.

    By default a null field is left out (the processed topic's convention);
    ``keep_nulls`` writes it as null, and ``ascii_only`` escapes non-ASCII
    characters as ``\\uXXXX``.
    """
    options = {}
    if keep_nulls:
        options["ignoreNullFields"] = "false"
    if ascii_only:
        options["writeNonAsciiCharacterAsCodePoint"] = "true"
    return F.to_json(F.struct(*cols), options)
