"""Quote payloads: parsing message values, writing them back as JSON, and strict JSON checks.

Parsing against the fixed quote schema is Spark's own ``from_json``.  It reads numbers as floating point and stops
after the first value, so :func:`parse_payload` quotes numbers first and makes sure that nothing trails the object.

Telling kinds of JSON documents apart, and splitting an array into the texts of its elements, uses Python's strict
decoder in UDFs.  That helper only classifies or splits a document; all further work is
native.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schema import QUOTE_FIELDS, QUOTE_SCHEMA

_JSON_WS = " \t\n\r"


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def strict_decoder() -> json.JSONDecoder:
    """A decoder that rejects NaN and Infinity and keeps numbers as the text they were written with."""
    return json.JSONDecoder(parse_constant=_no_constants, parse_int=str, parse_float=str)


def json_kind(text: str | None, decoder: json.JSONDecoder | None = None) -> str | None:
    """'object', 'array', 'scalar', 'bad' or None for NULL: what one strict JSON text holds."""
    if text is None:
        return None
    decoder = decoder or strict_decoder()
    try:
        value, end = decoder.raw_decode(text, _skip_ws(text, 0))
    except (ValueError, RecursionError):
        return "bad"
    if _skip_ws(text, end) != len(text):
        return "bad"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "scalar"


def _skip_ws(text: str, i: int) -> int:
    n = len(text)
    while i < n and text[i] in _JSON_WS:
        i += 1
    return i


def split_json_array(text: str | None, decoder: json.JSONDecoder | None = None) -> list[dict] | None:
    """Elements of a text that is exactly one JSON array, or None when it is anything else.

    Each element is returned as ``{"raw": exact element text, "obj": is an object, "rank": Rank as
    written or None}``.  A byte-order mark, trailing text, a cut file or a lone object give None.
    """
    if text is None:
        return None
    decoder = decoder or strict_decoder()
    i = _skip_ws(text, 0)
    if i >= len(text) or text[i] != "[":
        return None
    out: list[dict] = []
    i = _skip_ws(text, i + 1)
    try:
        if i < len(text) and text[i] == "]":
            i += 1
        else:
            while True:
                value, end = decoder.raw_decode(text, i)
                is_obj = isinstance(value, dict)
                rank = value.get("Rank") if is_obj else None
                if rank is not None and not isinstance(rank, str):
                    rank = json.dumps(rank, ensure_ascii=False, separators=(",", ":"))
                out.append({"raw": text[i:end], "obj": is_obj, "rank": rank})
                i = _skip_ws(text, end)
                if i < len(text) and text[i] == ",":
                    i = _skip_ws(text, i + 1)
                    continue
                if i < len(text) and text[i] == "]":
                    i += 1
                    break
                return None
    except (ValueError, RecursionError):
        return None
    if _skip_ws(text, i) != len(text):
        return None
    return out


ELEMENT_TYPE = T.StructType(
    [
        T.StructField("raw", T.StringType()),
        T.StructField("obj", T.BooleanType()),
        T.StructField("rank", T.StringType()),
    ]
)


# Files may be long.  Spark hands a plain function a hundred of them at a time, not ten thousand.
@F.udf(T.ArrayType(ELEMENT_TYPE), useArrow=False)
def json_array_elements(content: str | None) -> list[dict] | None:
    """:func:`split_json_array` as a column: NULL when the text is not exactly one JSON array."""
    return split_json_array(content)


# Filters on the elements stay above the parsing, instead of being copied below it, which would parse twice.
json_array_elements = json_array_elements.asNondeterministic()


@F.pandas_udf(T.StringType())
def json_text_kind(text: pd.Series) -> pd.Series:
    """Vectorised :func:`json_kind`."""
    decoder = strict_decoder()
    return text.map(lambda t: json_kind(t, decoder))


json_text_kind = json_text_kind.asNondeterministic()


def _amount(text: str) -> bytes:
    """One form for all texts of the same number: digits without outer zeros, and an exponent."""
    try:
        sign, digits, exponent = Decimal(text).as_tuple()
    except InvalidOperation:
        return text.encode()
    all_digits = "".join(map(str, digits)).lstrip("0")
    kept = all_digits.rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(all_digits) - len(kept)}".encode() if kept else b"0"


def _comparable(value):
    if isinstance(value, dict):
        return {k: _comparable(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_comparable(v) for v in value]
    # Texts and numbers get different first letters.
    return "n" + value.decode() if isinstance(value, bytes) else "s" + value if isinstance(value, str) else value


def canonical_json(text: str | None) -> str | None:
    """A text that two JSON documents share if they hold the same value, and no others do; None if it isn't JSON.

    Field order, white space, escapes and the way in which a number is written don't matter; of repeated fields the last
    counts."""
    try:
        value = json.loads(text, parse_int=_amount, parse_float=_amount, parse_constant=_no_constants)
        return json.dumps(_comparable(value), sort_keys=True, separators=(",", ":"))
    except (ValueError, TypeError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def json_value(text: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_json`."""
    return text.map(canonical_json)


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(b.cast("string"))


#: Everything up to the next number outside texts, and that number.  All repetitions are possessive, so matching takes
#: linear time and no stack, whatever the text.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\r\n,}\]])"
)
#: A field that may hold a number.
_MAYBE_NUMBER = r'"[ \t\r\n]*+:[ \t\r\n]*+[-0-9]'
#: Braces around nothing but texts and what holds no bracket: if this is JSON, then it is one object.
_FLAT_OBJECT = r'(?s)^[ \t\r\n]*+\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}[ \t\r\n]*+$'
#: What Spark's reader would accept beyond JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(value_text: Column) -> Column:
    """Struct of the ten quote fields of a text that is one JSON object.

    Names match exactly; missing and null fields are NULL, extra ones are dropped, and numbers become their text as
    written (also inside a nested value, which becomes its JSON text).  Anything else, such as an array, a cut object, text after
    the object, single quotes or NaN, gives NULL fields.
    """
    wrapped = lambda before, after: F.concat(F.lit(before), value_text, F.lit(after))
    # Text after the object may fit into an array or into an object, but not into both.  Few values need this look.
    in_array, in_object = F.json_array_length(wrapped("[", "]")), F.json_object_keys(wrapped('{"q":', "}"))
    alone = value_text.rlike(_FLAT_OBJECT) | ((in_array == 1) & (F.size(in_object) == 1))
    quoted = F.when(value_text.rlike(_MAYBE_NUMBER), F.regexp_replace(value_text, _NEXT_NUMBER, '$1"$2"')).otherwise(value_text)
    return F.from_json(F.when(alone, quoted), QUOTE_SCHEMA, _STRICT)


def quote_struct(df_cols: list[Column] | None = None) -> Column:
    """Struct of the ten quote columns of a flat quote DataFrame, in schema order."""
    cols = df_cols or [F.col(f"`{f}`") for f in QUOTE_FIELDS]
    return F.struct(*[c.alias(f) for c, f in zip(cols, QUOTE_FIELDS)])


def encode_json(struct_col: Column, keep_nulls: bool = True) -> Column:
    """JSON object text of a struct; NULL fields are written as ``null`` unless ``keep_nulls`` is off."""
    return F.to_json(struct_col, {"ignoreNullFields": "false" if keep_nulls else "true"})


def iso_utc_micros(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, always six fraction digits."""
    from quoteflow.functions.timefmt import format_in_zone

    return F.concat(format_in_zone(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "UTC"), F.lit("+00:00"))
