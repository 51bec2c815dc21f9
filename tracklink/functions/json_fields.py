"""Top-level fields of JSON response bodies.

Marketplace answers are stored as raw JSON text.  A body counts as a JSON
object only when it parses and its top level is an object; anything else
(HTML, ``null``, arrays, broken text) has no fields.

Spark's JSON parser rewrites numbers and nested values (``1.50`` becomes
``1.5``).  So it decides what a body holds and decodes the strings, while a
pattern finds the text of each top-level value as it was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTING = 64


def _value_pattern(levels: int) -> str:
    """A JSON value with up to ``levels`` arrays or objects inside one another."""
    inside = rf'[^"\[\]{{}}]++|{_STRING}'
    nested = rf"[\[{{](?:{inside})*+[\]}}]"
    for _ in range(levels - 1):
        nested = rf"[\[{{](?:{inside}|{nested})*+[\]}}]"
    return rf"{_STRING}|{nested}|[^\s,\[\]{{}}\"]++"


# Each match starts where the last one ended, so no key inside a nested value is taken for a field.
_FIELD = rf"(?s)\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+({_value_pattern(_NESTING)})\s*+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole(body: Column) -> Column:
    """``map<string,string>`` of the body, null unless it is one JSON object with nothing after it.

    Spark stops reading at the end of the first value.  So the body is set
    inside an object, whose last field is only reached if the body ends there.
    """
    framed = F.concat(F.lit('{"body":'), body, F.lit(',"end":1}'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(framed, "body map<string,string>, end int", options)
    return _with(read, lambda r: F.when(r["end"] == 1, r["body"]))


def object_fields(body: Column) -> Column:
    """The top-level fields as an array of ``(key, value, json)``, null for other bodies.

    ``value`` is the text of a string, null for JSON null, and the JSON text as
    written for anything else.  ``json`` is the JSON text of every value; its
    first character tells the type.  The last value of a repeated key counts.
    A body with values nested deeper than 64 levels has its values as Spark
    writes them.
    """
    def named(entries: Column, written: Column) -> Column:
        found = F.size(written) == F.size(entries)

        def field(entry: Column, i: Column) -> Column:
            rewritten = F.when(entry["value"].isNull(), F.lit("null")).otherwise(entry["value"])
            text = F.when(found, F.get(written, i)).otherwise(rewritten)
            value = F.when(text.rlike(r"^[-0-9\[{]") & found, text).otherwise(entry["value"])
            return F.struct(entry["key"].alias("key"), value.alias("value"), text.alias("json"))

        return F.transform(entries, field)

    def last_of_each_key(fields: Column) -> Column:
        keys = F.transform(fields, lambda f: f["key"])
        last = F.filter(fields, lambda f, i: F.array_position(F.reverse(keys), f["key"]) == F.size(keys) - i)
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), fields).otherwise(last)

    read = F.struct(F.map_entries(_whole(body)).alias("entries"), F.regexp_extract_all(body, F.lit(_FIELD), F.lit(1)).alias("written"))
    return _with(_with(read, lambda r: named(r["entries"], r["written"])), last_of_each_key)


def _as_map(fields: Column) -> Column:
    return F.map_from_entries(F.transform(fields, lambda f: F.struct(f["key"], f["value"])))


def is_json_object(body: Column) -> Column:
    """True when the whole body is one JSON object."""
    return _whole(body).isNotNull()


def fields_map(body: Column) -> Column:
    """``map<string,string>`` of the top-level keys of a JSON object body.

    Strings map to their text; numbers, booleans, arrays and objects to their
    JSON text as written; JSON null to null.  The last value of a repeated key
    counts.  Other bodies give an empty map.
    """
    return F.coalesce(_with(object_fields(body), _as_map), F.create_map().cast("map<string,string>"))


def process_id(body: Column) -> Column:
    """The top-level ``processStatusId`` as text when it is a non-empty string or a number."""
    def usable(fields: Column) -> Column:
        return F.filter(
            fields, lambda f: (f["key"] == "processStatusId") & (f["value"] != "") & f["json"].rlike('^["0-9-]')
        )

    return F.get(usable(object_fields(body)), F.lit(0))["value"]


def text_field(body: Column, key: str) -> Column:
    """A top-level field as text (JSON text for non-strings), null when missing or JSON null."""
    return fields_map(body).getItem(key)
