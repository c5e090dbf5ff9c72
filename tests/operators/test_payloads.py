import json
import random

from claimloom.operators.payloads import with_json_scalars
from tests.builders import make_df, sort_nulls_first, collect_sorted

# Synthetic test data: valid and deliberately malformed payloads.
PAYLOADS = [
    *(None, "", " ", "null", "{}", "[]", '"a"', "7", '[{"a":1}]'),
    '{"a":"x","b":2}',
    '{"b": true, "a": " padded "}',
    ' {\n"a" :\t5 } \r\n',
    '{"a":"","b":false}',
    '{"A":"wrong case","aa":1,"ba":2}',
    '{"a":1.10,"b":-0}',
    '{"a":1234567890123456.78,"b":1e400,"c":null}',
    '{"a":"first","a":"second"}',
    '{"a":null,"a":"second"}',
    '{"c":{"a":"nested","a":2},"b":[{"a":1}]}',
    '{"c":{"a":"nested"},"a":"top"}',
    '{"a":"{looks nested}","b":"[1]","c":[]}',
    '{"c":"a","b":":"}',
    '{"c":",","a":"=","b":"}"}',
    r'{"c":"\"a\":1","b":"tab\t é \\"}',
    r'{"a":"escaped key","b":"$1 😀"}',
    '{"a":"cut off',
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
    '{"a":1},{"end":"end"}',
    '{"a":1},{"end":"end"}]',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"raw\ttab"}',
    r'{"a":1,"c":"\x"}',
    json.dumps({"notes": 'long "text" ' * 5000, "a": "after a long note"}),
    json.dumps({**{f"k{n}": n for n in range(5000)}, "a": "after many keys"}),
]


def reference_parse(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if not payload:
        return None, None, "missing"
    try:
        parsed = json.loads(
            payload,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return None, None, "bad"
    scalars = {key: value for key, value in parsed.items() if isinstance(value, str)}
    scalars |= {
        key: json.dumps(value)
        for key, value in parsed.items()
        if isinstance(value, bool)
    }
    return scalars.get("a"), scalars.get("b"), "ok"


def assert_matches_reference_parse(spark, payloads):
    df = make_df(spark, "payload string", [(payload,) for payload in payloads])
    result = with_json_scalars(df, "payload", ["a", "b"], "state")
    assert collect_sorted(result) == sort_nulls_first(
        (payload, *reference_parse(payload)) for payload in payloads
    )


def test_edge_case_payloads_match_reference(spark):
    assert_matches_reference_parse(spark, PAYLOADS)


def test_fuzzed_payloads_match_reference(spark):
    rng = random.Random(1)
    short_payloads = [payload for payload in PAYLOADS if payload and len(payload) < 100]
    fuzzed_payloads = set()
    while len(fuzzed_payloads) < 20_000:
        text = rng.choice(short_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *'{}[]":, \\a1.e-n'])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        fuzzed_payloads.add(text)
    assert_matches_reference_parse(spark, fuzzed_payloads)
