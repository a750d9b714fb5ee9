"""JSON text to typed columns, with fit rules and rescue of values that do not fit.

A JSON object is parsed once into ``map<string, variant>``; each column is then
taken from the map by exact key.  The variant keeps the JSON type of every value,
so the fit rules can be stated precisely:

* JSON null fits every column and gives NULL;
* ``double`` takes any JSON number, and the strings ``NaN``, ``Infinity`` and
  ``-Infinity`` when asked to;
* ``bigint`` takes integer literals only (``7``, not ``7.0`` or ``"7"``);
* ``boolean`` takes ``true`` and ``false``;
* ``string`` takes strings and, when asked to, numbers as written.

A value that does not fit becomes NULL and is kept, with every key the schema
does not know, in a rescue column holding a JSON object.  Text that is not a JSON
object gives NULL columns and ``{"_corrupt_record": <text>}``.

The expressions are built as SQL text and handed to Spark in one piece per
column: a wide schema then costs one call instead of hundreds, and the work
runs inside the JVM with no Python per row.  Functions ending in ``_sql`` take
and return SQL text; the others return Columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_TYPE = "map<string,variant>"
ARRAY_TYPE = "array<variant>"
CORRUPT_KEY = "_corrupt_record"
# Strings that a double column accepts in place of a number.
NON_FINITE = ("NaN", "Infinity", "-Infinity")
# Only double quotes and finite numbers are JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A SQL identifier, backtick-quoted."""
    return "`" + name.replace("`", "``") + "`"


def _single_value(text: Column) -> Column:
    """The text if nothing follows its first JSON value, else NULL.

    ``from_json`` ignores what follows.  Nothing does if the first closing brace is the last
    character; otherwise the text must count as exactly one element of an array, which text
    that closes the array early cannot do both with and without another element after it.
    """
    flat = F.instr(text, "}") == F.length(F.rtrim(text))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(flat | (alone & followed), text)


def parse_object(text: Column) -> Column:
    """JSON object text as ``map<string, variant>``; NULL unless the whole text is one object."""
    return F.from_json(_single_value(text), OBJECT_TYPE, _STRICT)


def parse_text_object(text: Column) -> Column:
    """JSON object text as ``map<string, string>``: strings unquoted, numbers and
    booleans as their JSON text, nested values as JSON text, null as NULL."""
    return F.from_json(_single_value(text), "map<string,string>", _STRICT)


def parse_array(text: Column) -> Column:
    """JSON array text as ``array<variant>``; NULL unless the text is an array."""
    return F.from_json(text, ARRAY_TYPE, _STRICT)


def field_sql(obj: str, key: str) -> str:
    """The value under ``key`` of a parsed object, matched exactly; NULL when absent."""
    return f"try_element_at({obj}, {quote(key)})"


def path_sql(value: str, path: str) -> str:
    """The variant at a JSON path (``$.a.b[0]``) of a variant; NULL when absent."""
    return f"try_variant_get({value}, {quote(path)}, 'variant')"


def kind_sql(value: str) -> str:
    """JSON type of a variant: null, integer, number, boolean, string, array or object.

    A SQL NULL (an absent key) gives NULL; JSON null gives ``'null'``.
    """
    t = f"schema_of_variant({value})"
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {t} = 'VOID' THEN 'null' "
            f"WHEN {t} IN {_INTEGER_TYPES} THEN 'integer' "
            f"WHEN {t} IN ('DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL') THEN 'number' "
            f"WHEN {t} = 'BOOLEAN' THEN 'boolean' WHEN {t} = 'STRING' THEN 'string' "
            f"WHEN startswith({t}, 'ARRAY') THEN 'array' ELSE 'object' END")


def written_sql(value: str, text: str, key: str) -> str:
    """The number ``value`` under ``key`` of JSON object text as it is written there (``12.50``, ``1e3``).

    Spark's JSON functions give numbers in their own writing, so the digits are looked up in the
    text: after this key, and equal to the value, which tells them from those of a nested key.
    """
    name = json.dumps(key, ensure_ascii=False).replace("\\E", "\\E\\\\E\\Q")
    pattern = quote(f"\\Q{name}\\E\\s*:\\s*(-?[0-9][-+.0-9eE]*)")
    return (f"coalesce(try_element_at(filter(regexp_extract_all({text}, {pattern}, 1), n -> "
            f"try_cast(n AS double) = try_variant_get({value}, '$', 'double')), -1), "
            f"try_variant_get({value}, '$', 'string'))")


def untyped_sql(texts: str, obj: str, text: str, key: str) -> str:
    """The value under ``key`` as text: that of the parsed ``texts``, but numbers as written."""
    plain = field_sql(texts, key)
    number = f"{plain} RLIKE '^-?[0-9]+[.E]' AND ({kind_sql(field_sql(obj, key))}) = 'number'"
    return f"CASE WHEN {number} THEN {written_sql(field_sql(obj, key), text, key)} ELSE {plain} END"


def fit_sql(value: str, dtype: str, *, numbers_as_text: bool = True,
            non_finite_strings: bool = True, written: str | None = None) -> str:
    """The value as ``dtype`` when it fits, else NULL.

    A variant holds numbers as values; ``written`` (see ``written_sql``) gives a text column
    the digits of the source instead.  It is worked out for numbers in text columns only.
    """
    k = kind_sql(value)
    if dtype == "double":
        ok = f"({k}) IN ('integer', 'number')"
        if non_finite_strings:
            ok += (f" OR (({k}) = 'string' AND try_variant_get({value}, '$', 'string') IN "
                   f"({', '.join(quote(s) for s in NON_FINITE)}))")
        return f"CASE WHEN {ok} THEN try_variant_get({value}, '$', 'double') END"
    if dtype == "bigint":
        return f"CASE WHEN ({k}) = 'integer' THEN try_variant_get({value}, '$', 'bigint') END"
    if dtype == "boolean":
        return f"CASE WHEN ({k}) = 'boolean' THEN try_variant_get({value}, '$', 'boolean') END"
    if dtype == "string":
        if numbers_as_text and written:
            return (f"CASE WHEN ({k}) = 'string' THEN try_variant_get({value}, '$', 'string') "
                    f"WHEN ({k}) IN ('integer', 'number') THEN {written} END")
        kinds = "('string', 'integer', 'number')" if numbers_as_text else "('string')"
        return f"CASE WHEN ({k}) IN {kinds} THEN try_variant_get({value}, '$', 'string') END"
    raise ValueError(f"unsupported column type {dtype!r}")


def as_text_sql(value: str) -> str:
    """Untyped reading: strings unquoted, JSON null as NULL, anything else as JSON text."""
    t = f"schema_of_variant({value})"
    return (f"CASE WHEN {value} IS NULL OR {t} = 'VOID' THEN NULL "
            f"WHEN {t} = 'STRING' THEN try_variant_get({value}, '$', 'string') "
            f"ELSE to_json({value}) END")


def misfit_sql(value: str, dtype: str, **rules) -> str:
    """True when a present, non-null value does not fit ``dtype``."""
    return (f"({value} IS NOT NULL AND ({kind_sql(value)}) <> 'null' AND "
            f"({fit_sql(value, dtype, **rules)}) IS NULL)")


def corrupt_record_sql(text: str) -> str:
    """``{"_corrupt_record": text}`` as JSON text."""
    return f"to_json(map({quote(CORRUPT_KEY)}, {text}))"


def rescued_sql(obj: str, text: str, columns: Mapping[str, str | None], **rules) -> str:
    """JSON object of unknown keys and misfit values; NULL when there is none.

    ``columns`` maps exact key to column type; type ``None`` means every value fits
    (an untyped column), so only unknown keys are rescued.
    """
    typed = {n: t for n, t in columns.items() if t is not None}
    plain = [n for n, t in columns.items() if t is None]
    cases = " ".join(f"WHEN {quote(n)} THEN {misfit_sql('v', t, **rules)}" for n, t in typed.items())
    known = f"k IN ({', '.join(quote(n) for n in plain)})" if plain else "false"
    test = f"CASE k {cases} ELSE NOT ({known}) END" if cases else f"NOT ({known})"
    kept = f"map_filter({obj}, (k, v) -> {test})"
    return (f"CASE WHEN {obj} IS NULL THEN {corrupt_record_sql(text)} "
            f"WHEN size({kept}) > 0 THEN to_json({kept}) END")


# Column forms of the builders above, for callers that work with Columns.

def kind(value: str) -> Column:
    return F.expr(kind_sql(value))


def fit(value: str, dtype: str, **rules) -> Column:
    return F.expr(fit_sql(value, dtype, **rules))


def as_text(value: str) -> Column:
    return F.expr(as_text_sql(value))


def element_object(value: str) -> Column:
    """A variant holding a JSON object as ``map<string, variant>``, else NULL."""
    return F.expr(f"CASE WHEN ({kind_sql(value)}) = 'object' THEN try_cast({value} AS {OBJECT_TYPE}) END")


def rescued(obj: str, text: str, columns: Mapping[str, str | None], **rules) -> Column:
    return F.expr(rescued_sql(obj, text, columns, **rules))


def typed_columns(obj: str, columns: Iterable[tuple[str, str]], text: str | None = None, **rules) -> list[Column]:
    """One column per ``(key, type)`` taken from the parsed object by exact key.

    With ``text``, the source of the object, text columns keep numbers as written there.
    """
    return [fit(field_sql(obj, name), dtype, written=text and written_sql(field_sql(obj, name), text, name), **rules).alias(name)
            for name, dtype in columns]
