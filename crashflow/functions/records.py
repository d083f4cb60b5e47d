"""Column expressions that encode, decode and parse keyed JSON records.

All are built-in Spark expressions, so they run inside whole-stage codegen on
the executors and apply equally to batch and streaming frames.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_END = "end of value"

# A finite decimal number, optionally signed, with an optional exponent,
# and nothing else but ASCII white space (space, tab, line feed, vertical
# tab, form feed, carriage return) around it.
_DECIMAL_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD.

    A null stays null and empty bytes give empty text. Valid input is kept
    byte for byte: no trimming, case change or normalisation.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def replace_where(c, parts: list[str], pattern: str, replacement: str) -> Column:
    """Replace ``pattern`` in the texts that contain one of ``parts``, as every match does.

    Looking for a fixed part is many times cheaper than for a pattern. The
    text is an array's only element here, so that it is computed once.
    """
    def replaced(text: Column) -> Column:
        found = reduce(or_, [text.contains(part) for part in parts])
        return F.when(found, F.regexp_replace(text, pattern, replacement)).otherwise(text)

    return F.get(F.transform(F.array(_col(c)), replaced), F.lit(0))


def as_key(c) -> Column:
    """The text form of a record key; a null key stays null (never the text 'None')."""
    return _col(c).cast("string")


def parse_decimal(c) -> Column:
    """Read text as a finite decimal number, ignoring white space around it.

    Anything else -- empty text, 'NA', 'NaN', 'Infinity', a hex float, an
    overflowing exponent or null -- gives null.
    """
    # No match extracts empty text, which try_cast turns into null. Text that
    # matches is never NaN, so only an overflowing exponent needs the guard.
    value = F.regexp_extract(_col(c), _DECIMAL_TEXT, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def plain_decimal(c) -> Column:
    """The shortest text of a double without an exponent and with at least one decimal place, such as 12.0."""
    text = _col(c).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def _fields(schema: StructType, *kinds: str) -> str:
    """A pattern for the quoted names of the schema's fields of some types; matches nothing without any."""
    names = [re.escape(f.name) for f in schema.fields if f.dataType.typeName() in kinds]
    return f'("(?:{"|".join(names)})"\\s*:\\s*)' if names else "((?!))"


def _misread(text: Column, schema: StructType) -> Column:
    """Whether the parser would read a value of this JSON object otherwise than ``parse_json`` promises.

    That takes a repeated field, a text such as "NaN" that it takes for a
    number, or a number with a fraction or exponent in a string field, which
    it would write anew. Few messages have one, and looking is much cheaper
    than replacing.
    """
    doubles = "|".join(re.escape(f.name) for f in schema.fields if f.dataType.typeName() == "double") or "(?!)"
    fraction = rf'(?=-?[0-9]+[.eE])(?<!"(?:{doubles})"\s{{0,8}}:\s{{0,8}})'
    # A function of an array's only element reads the names once, where a column used twice may be computed twice.
    repeated = F.exists(F.array(F.json_object_keys(text)), lambda names: F.size(F.array_distinct(names)) < F.size(names))
    return text.rlike(rf':\s*+(?:{fraction}|"[+-]?(?:NaN|INF|Infinity)")') | repeated


def _typed_values(text: Column, schema: StructType) -> Column:
    """JSON text in which values that don't fit their field are null, and numbers in string fields are strings.

    Quotes inside string values are escaped, so a field's name never matches
    there. Only texts that the parser would misread are changed.
    """
    no_number = r'"(?:[^"\\]|\\.)*+"|true|false'
    fixed = F.regexp_replace(text, f"{_fields(schema, 'double')}(?:{no_number})", "$1null")
    fixed = F.regexp_replace(fixed, f"{_fields(schema, 'integer', 'long')}(?:{no_number}|-?[0-9]+[.eE][-+.eE0-9]*)", "$1null")
    fixed = F.regexp_replace(fixed, f"{_fields(schema, 'string')}(-?[0-9][-+.eE0-9]*)", '$1"$2"')
    return F.when(_misread(text, schema), fixed).otherwise(text)


def parse_json(c, schema: StructType) -> Column:
    """Parse JSON text against a fixed schema, permissively.

    Unknown fields are ignored; absent fields and fields whose JSON value does
    not fit the declared type are null (only that field); a number read into
    a string field gives its JSON text; the last of a repeated field wins; a
    bare NaN gives NaN. Text that is not one JSON object gives a struct of
    nulls; a null or empty value gives null. Expand with ``.*`` to get a row
    of nulls in both cases.
    """
    text = _col(c)
    source = F.when(is_json_object(text), _typed_values(text, schema)).when(text != "", F.lit("{}"))
    return F.from_json(source, schema)


def parsed_fields(c, schema: StructType) -> Column:
    """The fields that ``parse_json`` finds, as columns of their own.

    They are generated, so a later filter on one of them, such as a join's
    test for null keys, reads the column and doesn't parse the text again.
    """
    return F.inline(F.array(parse_json(c, schema)))


def is_json_object(c) -> Column:
    """True when the text parses as one JSON object (bare NaN tokens allowed).

    The text is parsed as the first of two elements of an array: anything
    after the object breaks the array or moves its end. Names and strings
    need double quotes. Null or empty text is false.
    """
    text = _col(c)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), f"array<struct<`{_END}`:int>>",
                       {"allowSingleQuotes": "false"})
    opened = text.startswith("{") | text.rlike(r"\A[ \t\n\r]*\{")
    return F.coalesce(opened & (F.array_position(both[_END], 1) == 2), F.lit(False))


def encode_json(*columns, doubles: list[str] | tuple[str, ...] = ()) -> Column:
    """Serialise columns as one JSON object, writing null fields as null.

    Spark writes a non-finite double as a quoted string ("NaN"); for the
    top-level fields named in ``doubles`` the quotes are removed, so the
    value reads back as a number (NaN, Infinity, -Infinity) in any JSON
    reader that accepts those tokens, not only in Spark. Field names are
    anchored on the object's own delimiters, and quotes inside string values
    are escaped, so no string value is ever changed.
    """
    cols = [_col(c) for c in columns] if columns else [F.col("*")]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    if not doubles:
        return text
    names = "|".join(re.escape(d) for d in doubles)
    pattern = f'([{{,]"(?:{names})"):"(NaN|Infinity|-Infinity)"'
    return replace_where(text, ['"NaN"', 'Infinity"'], pattern, "$1:$2")


def double_fields(df) -> list[str]:
    """Names of the top-level double and float columns of a frame."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]


def to_records(df, key: str | None = None):
    """Turn each row into (key, JSON of the whole row).

    The key is the named column, or the first column, as text; a null key
    stays null. Values keep every column in order, nulls included.
    """
    key = key or df.columns[0]
    return df.select(as_key(F.col(key)).alias("key"),
                     encode_json(*[F.col(c) for c in df.columns], doubles=double_fields(df)).alias("value"))
