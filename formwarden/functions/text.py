"""Text, time and JSON-value helpers used across operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 calendar date, optionally followed by a time of day and a zone.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

# Keys of a pass-through body that carry metadata rather than answers.
PASSTHROUGH_METADATA_KEYS = ("responder", "submitDate", "responseId")

# Marks the end of a JSON text; no text can contain it by intention.
_END = uuid.uuid4().hex

# A number outside the strings of a JSON text, after everything that stands before it.
_JSON_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'

# A value that starts like a number which may read differently once parsed: 3.50, 1e3, -0 or very long.
CHANGING_NUMBER = r":\s*-?([0-9]+[.eE]|0|[0-9]{18})"

# Python's str.strip() white space, as a regex usable by Spark.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO 8601 text as a UTC timestamp; anything else gives null.

    The shape is checked first because Spark's parser also accepts words such
    as 'yesterday' or a bare year, which are not ISO date-times.
    """
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(F.regexp_replace(text, ",", ".")))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO 8601 text with an explicit UTC offset, e.g. 2026-12-01T00:00:00+00:00."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.regexp_replace(full, r"\.000000([+-])", "$1")


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def variant_text(v: Column, kind: Column | None = None) -> Column:
    """A JSON value as answer text: null -> '', text as is, true/false -> 'True'/'False',
    integers as written, arrays and objects as compact JSON. kind: its schema_of_variant, where that is known."""
    t = F.schema_of_variant(v) if kind is None else kind
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(""))
        .when(t == "STRING", v.cast("string"))
        .when(t == "BOOLEAN", F.when(v.cast("boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v))
        .otherwise(v.cast("string"))
    )


def parse_whole_json(body: Column) -> Column:
    """The one JSON value that a body consists of; null when it is malformed or followed by more text."""
    return whole_value(enclosed_json(body))


def enclosed_json(body: Column) -> Column:
    """The first step of parse_whole_json, for callers that keep it, so that Spark doesn't parse once for each use.

    The parser stops after the first value, so the body is read as the first of two items."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))


def whole_value(items: Column) -> Column:
    """The second step of parse_whole_json."""
    return F.when(F.try_variant_get(items, "$[1]", "string") == _END, F.try_variant_get(items, "$[0]", "variant"))


def quote_numbers(body: Column) -> Column:
    """A JSON text with every number turned into a string of the same characters."""
    return F.regexp_replace(body, _JSON_NUMBER, '$1"$2"')


def loses_digits(v: Column, kind: Column | None = None) -> Column:
    """True for a JSON number that may read differently once parsed, such as 3.50, 1e3 or -0.

    kind: its schema_of_variant, where that is known."""
    t = F.schema_of_variant(v) if kind is None else kind
    number = t.isin("FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return number | ((t == "BIGINT") & (F.try_variant_get(v, "$", "bigint") == 0))


def object_entries(value: Column) -> Column:
    """Entries of a map read from a JSON object, each key once with its last value."""
    return F.map_entries(F.map_from_entries(F.map_entries(value)))


def is_text(v: Column) -> Column:
    """True when a variant holds a JSON string."""
    return F.schema_of_variant(v) == "STRING"


def slug(name: Column) -> Column:
    """Table name from a display name: lower-cased, trimmed, runs outside a-z0-9 become '_',
    leading and trailing '_' removed, 'unnamed_form' when nothing is left."""
    s = F.regexp_replace(strip_unicode(F.lower(name)), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("unnamed_form")).otherwise(s)


def url_form_id(url: Column) -> Column:
    """Form id carried by a form link.

    The first 'id' query value that is not blank, with '+' read as a space and
    percent escapes decoded (kept as written when they do not decode); else the
    token after '/r/' in the path; else null.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    params = F.split(query, "&")
    ids = F.transform(F.filter(params, lambda p: p.startswith("id=")), lambda p: F.substring(p, 4, 1 << 30))
    decoded = F.transform(ids, lambda x: F.coalesce(F.try_url_decode(x), F.regexp_replace(x, r"\+", " ")))
    first = F.get(F.filter(decoded, lambda x: strip_unicode(x) != ""), 0)
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    token = F.regexp_extract(path, r"/r/([A-Za-z0-9_-]+)", 1)
    return F.when(first.isNotNull(), first).when(token != "", token)


def json_text(v: Column) -> Column:
    """A JSON value as stored text: text as is, null as null, anything else as its JSON text."""
    t = F.schema_of_variant(v)
    return F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string")).when(
        t == "STRING", v.cast("string")
    ).otherwise(F.to_json(v))
