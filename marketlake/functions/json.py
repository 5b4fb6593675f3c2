"""JSON column functions built from Spark's own expressions.

Payloads arrive as bytes from a topic. These helpers decide whether a payload is
strict JSON (RFC 8259) with an object at the top level, and pull typed fields out
of the parsed VARIANT without leaving the JVM.

Spark's ``try_parse_json`` stops after the first JSON value and ignores what
follows it, so a strict check also has to prove that nothing but white space
comes after that value. That is done on a *residue* of the text: string literals
are replaced by a placeholder, then innermost ``{...}`` and ``[...]`` groups are
collapsed until one token is left. A single JSON value always collapses to
exactly one token; any trailing content leaves more (white space between two
tokens keeps them apart).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space is exactly space, tab, line feed and carriage return.
JSON_WS = "[ \\t\\n\\r]"

# A JSON string literal, written with possessive loops so that long strings
# do not recurse in the regex engine.
_STRING_LITERAL = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
# A single top-level token once groups and strings are collapsed.
_SCALAR_TOKEN = "^(?:S|G|-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)\\z"
# An innermost object or array: brackets with no bracket inside.
_INNERMOST_GROUP = "\\{[^{}\\[\\]]*+\\}|\\[[^{}\\[\\]]*+\\]"

# Reader options that make from_json reject everything RFC 8259 rejects,
# except repeated field names. Used only to tell repeated names apart.
_STRICT_READER = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
}

# Kinds of payload, as returned by payload_kind.
EMPTY = "empty"
OBJECT = "object"
REPEATED_NAME = "repeated_name"
NOT_OBJECT = "not_object"
NOT_JSON = "not_json"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payload_text(value: Column) -> Column:
    """Bytes of a record value as UTF-8 text; null stays null."""
    return value.cast("string")


def _single_value(text: Column) -> Column:
    """True when the text, already known to start with one valid JSON value,
    holds nothing else but white space."""
    residue = F.regexp_replace(text, _STRING_LITERAL, "S")
    residue = F.regexp_replace(residue, "^" + JSON_WS + "+|" + JSON_WS + "+$", "")
    # Each pass collapses at least one group, so the number of opening
    # brackets bounds the passes needed.
    openings = F.length(residue) - F.length(F.regexp_replace(residue, "[\\[{]", ""))
    collapsed = F.aggregate(
        F.sequence(F.lit(0), openings),
        residue,
        lambda acc, _: F.when(
            acc.rlike("[\\[{]"), F.regexp_replace(acc, _INNERMOST_GROUP, "G")
        ).otherwise(acc),
    )
    # One token is left: a collapsed string (S) or group (G), or a bare scalar.
    return collapsed.rlike(_SCALAR_TOKEN)


def _strict_reader_accepts(text: Column) -> Column:
    parsed = F.from_json(text, "_probe STRING, _corrupt STRING", _STRICT_READER)
    return parsed.isNotNull() & parsed["_corrupt"].isNull()


def parse_variant(text: Column) -> Column:
    """The first JSON value of the text as a VARIANT, or null if it does not parse."""
    return F.try_parse_json(text)


# A number put after a payload to find where it ends.
_END_MARK = "271828182845904523"


def with_end_mark(text: Column) -> Column:
    """The text and a mark after it as a JSON array, parsed; see :func:`sole_value`."""
    return parse_variant(F.concat(F.lit("["), text, F.lit(f",{_END_MARK}]")))


def sole_value(text: Column, marked: Column) -> Column:
    """The JSON value of a text that holds nothing else, as a VARIANT, given the text
    :func:`with_end_mark`; null for other texts.

    The array's second element is the mark only if one value comes before it. A text
    that has the mark's digits itself could pretend that, so it gives null as well.
    """
    ends = F.to_json(field(marked, "$[1]")) == _END_MARK
    return F.when(ends & ~F.contains(text, F.lit(_END_MARK)), field(marked, "$[0]"))


def starts_object(text: Column) -> Column:
    return text.rlike("^" + JSON_WS + "*\\{")


def payload_kind(text: Column, parsed: Column | None = None) -> Column:
    """Classify a payload as one of: empty, object, repeated_name, not_object, not_json.

    ``object`` is strict JSON with an object at the top level and no repeated
    field name. ``repeated_name`` is otherwise valid JSON in which a field name
    repeats. ``not_object`` is valid JSON whose top level is not an object.
    """
    v = parse_variant(text) if parsed is None else parsed
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(EMPTY))
        .when(
            v.isNull(),
            F.when(
                _strict_reader_accepts(text) & _single_value(text), F.lit(REPEATED_NAME)
            ).otherwise(F.lit(NOT_JSON)),
        )
        .when(~_single_value(text), F.lit(NOT_JSON))
        .when(starts_object(text), F.lit(OBJECT))
        .otherwise(F.lit(NOT_OBJECT))
    )


def field(v: Column, path: str) -> Column:
    """The sub-value at a JSON path as a VARIANT; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(sub: Column) -> Column:
    """Type name of a VARIANT value (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ...)."""
    return F.schema_of_variant(sub)


def is_number_type(sub_type: Column) -> Column:
    """Whether a VARIANT type name (see :func:`json_type`) is a JSON number."""
    return sub_type.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | sub_type.startswith("DECIMAL")


def json_integer(sub: Column) -> Column:
    """A JSON integer literal as BIGINT; null for any other JSON value or out of range."""
    return F.when(json_type(sub).isin(*_INT_TYPES), F.try_variant_get(sub, "$", "bigint"))


def json_string(sub: Column) -> Column:
    """A JSON string as text; null for any other JSON value."""
    return F.when(json_type(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def number_as_written(text: Column, sub: Column, key: str) -> Column:
    """Text of a JSON number as it was written in the payload.

    VARIANT keeps numbers as values (``1.50`` becomes ``1.5``), so the original
    digits are looked up in the payload after the field's key: the first number
    written for that key that denotes the same value is used (several tickers
    may carry the key), else the value's own text. Values are compared as exact
    decimals first; those too large or too precise for one, as doubles.
    """
    pattern = (
        '"' + key + '"' + JSON_WS + "*:" + JSON_WS
        + "*(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    )
    written = F.regexp_extract_all(text, F.lit(pattern), 1)

    def first_equal(kind: str) -> Column:
        value = F.try_variant_get(sub, "$", "string").try_cast(kind)
        return F.get(F.filter(written, lambda raw: raw.try_cast(kind) == value), 0)

    return F.coalesce(first_equal("decimal(38,18)"), first_equal("double"), F.try_variant_get(sub, "$", "string"))


def text_of(text: Column, sub: Column, sub_type: Column, key: str) -> Column:
    """A JSON value's text given the value and its type name: a JSON string
    unchanged, a JSON number as written, null for JSON null or an absent field,
    and the compact JSON text of anything else."""
    return (
        F.when(sub.isNull() | (sub_type == "VOID"), F.lit(None).cast("string"))
        .when(sub_type == "STRING", F.try_variant_get(sub, "$", "string"))
        .when(is_number_type(sub_type), number_as_written(text, sub, key))
        .otherwise(F.to_json(sub))
    )


def field_text(text: Column, v: Column, path: str, key: str) -> Column:
    """:func:`text_of` for the field at ``path`` of ``v``."""
    sub = field(v, path)
    return text_of(text, sub, json_type(sub), key)


def with_field_texts(df, text: str, fields, keep=()):
    """Add the texts of several fields in three projections: the sub-values,
    then their type names, then the texts. Each sub-value and type is computed
    once per row, where a single expression would repeat them in every branch.

    ``fields`` holds ``(name, variant_column, path, key)``; the result has the
    ``keep`` columns, ``text`` and one column per name.
    """
    keep = list(keep)
    subs = df.select(
        *keep, text, *[F.try_variant_get(F.col(c), p, "variant").alias(f"_s_{n}") for n, c, p, _ in fields]
    )
    typed = subs.select(
        *keep, text,
        *[F.col(f"_s_{n}") for n, _, _, _ in fields],
        *[json_type(F.col(f"_s_{n}")).alias(f"_t_{n}") for n, _, _, _ in fields],
    )
    return typed.select(
        *keep, text,
        *[text_of(F.col(text), F.col(f"_s_{n}"), F.col(f"_t_{n}"), k).alias(n) for n, _, _, k in fields],
    )


# Decimal notation accepted for ticker numbers: sign, digits, fraction, exponent.
_DECIMAL_TEXT = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"


def decimal_18(num_text: Column) -> Column:
    """Text in decimal notation as DECIMAL(38,18), rounded half up; null otherwise
    (empty or other text, or more than 20 integer digits)."""
    return F.when(num_text.rlike(_DECIMAL_TEXT), num_text.try_cast("decimal(38,18)"))


# An ISO-8601 instant with a zone: date, 'T', time, optional fraction, Z or offset.
_ISO_INSTANT = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(?:\\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})\\z"
)


def iso_instant(ts_text: Column) -> Column:
    """ISO-8601 instant text as TIMESTAMP, fraction truncated to microseconds."""
    # The cast reads nine fractional digits at most.
    short = F.regexp_replace(ts_text, "(\\.[0-9]{9})[0-9]+", "$1")
    return F.when(ts_text.rlike(_ISO_INSTANT), short.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
