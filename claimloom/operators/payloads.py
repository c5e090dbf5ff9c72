"""Strict extraction of top-level scalars from JSON strings.

Most payloads are flat objects without escapes. A regex validates and reads those several times
faster than a JSON parser can be initialised for them.

The rest fall back to ``from_json``, which is lenient in ways that matter for identifiers and money:
it ignores text after the object, cannot tell a nested object from a string that looks like one, and
converts decimals through a double. Two preprocessing steps prevent this:

* every string, number and boolean member becomes a string prefixed with ``=``, which preserves
  numbers as written and distinguishes scalars from objects and arrays;
* a sentinel is appended, which the parser reaches only after exactly one value. The sentinel's own
  value has no ``=`` prefix, so no payload can spoof it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import literal, quoted

_UNQUOTED_SCALAR = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?|true|false"

_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: ?(?:{_PLAIN_STRING}|{_UNQUOTED_SCALAR})"
_PLAIN_OBJECT = rf'^\{{(?:{_PLAIN_MEMBER}(?:, ?(?=")|(?=\}})))*+\}}\z'

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_SCALAR = rf'(?:"{_STRING_CONTENT}"|[^":]++|:(?=\s*[\[{{n]))*+:\s*'
_NEXT_SCALAR = rf'\G({_UP_TO_SCALAR})(?:"({_STRING_CONTENT})"|({_UNQUOTED_SCALAR}))'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_IS_FULLY_PARSED = "get(_json, 1)['end'] = 'end' AND get(_json, 0) IS NOT NULL"


def with_json_scalars(
    df: DataFrame, payload_col: str, keys: Sequence[str], status_col: str | None = None
) -> DataFrame:
    """Extract each of the top-level ``keys`` of the JSON in ``payload_col`` as a string column.

    A value is null if the key is missing or holds null, an object or an array, or if the payload is
    not a valid JSON object. For duplicate keys, the first occurrence is used. The optional
    ``status_col`` reports whether the payload is 'ok', 'bad' or 'missing' (null or empty).
    """
    output_exprs = [
        f"IF(_plain, {_extract_plain_value(payload_col, key)}, {_extract_parsed_value(key)}) AS {quoted(key)}"
        for key in keys
    ]
    if status_col is not None:
        error_status = f"IF({payload_col} <> '', 'bad', 'missing')"
        output_exprs.append(
            f"IF(_plain OR {_IS_FULLY_PARSED}, 'ok', {error_status}) AS {status_col}"
        )
    return (
        df.selectExpr("*", f"{payload_col} RLIKE r'{_PLAIN_OBJECT}' AS _plain")
        .selectExpr(
            "*",
            f"IF(NOT _plain AND {payload_col} <> '', {_parse_json(payload_col)}, NULL) AS _json",
        )
        .selectExpr("* EXCEPT (_plain, _json)", *output_exprs)
    )


def _extract_plain_value(payload_col: str, key: str) -> str:
    pattern = rf'"\Q{key}\E": ?"?((?<=")[^"]*+|[^",}}]++)'
    return f"get(regexp_extract_all({payload_col}, {literal(pattern)}), 0)"


def _parse_json(payload_col: str) -> str:
    tagged = f"""regexp_replace({payload_col}, r'{_NEXT_SCALAR}', '$1"=$2$3"')"""
    with_sentinel = f"""concat('[', {tagged}, ',{{"end":"end"}}]')"""
    return f"from_json({with_sentinel}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"


def _extract_parsed_value(key: str) -> str:
    value = f"get(_json, 0)[{literal(key)}]"
    return (
        f"IF({_IS_FULLY_PARSED} AND startswith({value}, '='), substr({value}, 2), NULL)"
    )
