"""JSON objects in texts: health bodies and topic messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

from pingscope.schemas import HEALTH_DEFAULT, HEALTH_KEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work(value)``, with ``value`` computed once however often ``work`` uses it."""
    return F.get(F.transform(F.array(value), work), F.lit(0))


def sole_object(text: Column | str, fields: str) -> Column:
    """The text's JSON object read as type ``fields``; null unless the text is one object in valid UTF-8.

    Spark's JSON reader stops after the first value.  With a second one behind
    it, it has to read the text to its end (unless the text itself goes on with
    a second object and a closing bracket).
    """
    found = F.from_json(F.concat(F.lit("["), _c(text), F.lit(",{}]")), f"array<{fields}>")
    return F.when(F.is_valid_utf8(_c(text)), once(found, lambda a: F.when(F.size(a) == 2, F.get(a, F.lit(0)))))


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (``{}`` included).

    Arrays, scalars, HTML, empty and null text are not objects, nor is an
    object with anything after its closing brace.
    """
    return sole_object(text, "map<string,string>").isNotNull()


def field_or_default(fields: Column | str, key: str = HEALTH_KEY, default: str = HEALTH_DEFAULT) -> Column:
    """One entry of a map, the default when its key is absent, null when there is no map."""
    m = _c(fields)
    return F.when(m.isNotNull(), F.when(F.map_contains_key(m, key), F.element_at(m, F.lit(key))).otherwise(F.lit(default)))


def health_field(body: Column | str, key: str = HEALTH_KEY, default: str = HEALTH_DEFAULT) -> Column:
    """One top-level key of a JSON-object body, with a default when absent.

    The key is matched exactly (case-sensitive).  A JSON string gives its
    text, a JSON null gives null, any other value gives its JSON text.  A
    body that is not a JSON object gives null.
    """
    return once(sole_object(body, "map<string,string>"), lambda m: field_or_default(m, key, default))
