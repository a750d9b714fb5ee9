"""Parsing JSON text with fit rules and rescue of what does not fit."""

import json

from pyspark.sql import functions as F

from strata.operators.parsing import parse_with_rescue

SCHEMA = [("id", "string"), ("m", "double")]


def parse(spark, lines, columns=SCHEMA, **kw):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    out = parse_with_rescue(df, "line", columns, keep=["n"], **kw).orderBy("n").collect()
    return [(r["id"], r["m"], json.loads(r["_rescued_data"]) if r["_rescued_data"] else None)
            for r in out]


def test_rescue_cases(spark):
    lines = ['{"id":"a","m":1.5}', '{"id":"a","m":null}', '{"id":"a","m":"BAD"}',
             '{"m":"BAD","id":"a","u":1}', '{"id":7,"M":2}', '{oops']
    assert parse(spark, lines) == [
        ("a", 1.5, None),
        ("a", None, None),
        ("a", None, {"m": "BAD"}),
        ("a", None, {"m": "BAD", "u": 1}),
        ("7", None, {"M": 2}),
        (None, None, {"_corrupt_record": "{oops"}),
    ]


def test_only_one_whole_json_object_is_parsed(spark):
    bad = ['{"id":"a"}{"id":"b"}', '{"id":"a"} x', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '{"id":"a"},0]', '{"id":"a"}}',
           "{'id':'a'}", '{"id":"a","m":NaN}']
    for untyped in (False, True):
        assert parse(spark, bad, untyped=untyped) == [(None, None, {"_corrupt_record": line}) for line in bad]
    good = ['{"id":"}{"} ', ' {"id":"}{"}\n', '{"id":"}{","u":{"k":[{}]}}']
    assert parse(spark, good) == [("}{", None, None), ("}{", None, None), ("}{", None, {"u": {"k": [{}]}})]


def test_double_and_bigint_rules(spark):
    cols = [("d", "double"), ("b", "bigint"), ("s", "string")]
    df = spark.createDataFrame(
        [('{"d":"NaN","b":7,"s":true}',), ('{"d":"1.5","b":1.7,"s":{"x":1}}',),
         ('{"d":3,"b":"7","s":2.25}',), ('{"d":"Infinity","b":12345678901234567890,"s":"x"}',),
         ('[1,2]',), ('',)], "line string")
    out = parse_with_rescue(df, "line", cols).collect()
    d = [r["d"] for r in out]
    assert str(d[0]) == "nan" and d[1] is None and d[2] == 3.0 and d[3] == float("inf")
    assert [r["b"] for r in out][:4] == [7, None, None, None]
    assert [r["s"] for r in out][:4] == [None, None, "2.25", "x"]
    assert json.loads(out[0]["_rescued_data"]) == {"s": True}
    assert json.loads(out[1]["_rescued_data"]) == {"d": "1.5", "b": 1.7, "s": {"x": 1}}
    assert json.loads(out[2]["_rescued_data"]) == {"b": "7"}
    assert json.loads(out[4]["_rescued_data"]) == {"_corrupt_record": "[1,2]"}
    assert json.loads(out[5]["_rescued_data"]) == {"_corrupt_record": ""}


def test_untyped_keeps_text(spark):
    cols = [("a", "string"), ("b", "string"), ("c", "string"), ("d", "string")]
    df = spark.createDataFrame([('{"a":"x","b":12,"c":{"k":[1]},"d":null,"A":1}',)], "line string")
    r = parse_with_rescue(df, "line", cols, untyped=True).collect()[0]
    assert (r["a"], r["b"], r["c"], r["d"]) == ("x", "12", '{"k":[1]}', None)
    assert json.loads(r["_rescued_data"]) == {"A": 1}


def test_neighbours_survive_a_bad_field(spark):
    out = parse(spark, ['{"id":"z","m":"4,7"}'])
    assert out == [("z", None, {"m": "4,7"})]


def test_one_row_per_line_with_repeats(spark):
    lines = ['{"id":"a","m":1}'] * 3 + ["not json"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert parse_with_rescue(df, "line", SCHEMA).count() == 4
    assert parse_with_rescue(df, "line", SCHEMA).filter(F.col("_rescued_data").isNull()).count() == 3


def test_numbers_in_text_columns_keep_their_writing(spark):
    line = '{"n": {"a": 12.5, "b": 3}, "a": 12.50, "b": 1e3, "c": -0.0, "d": 7, "e": "1.50", "f": true, "g": [1.0], "h": null}'
    lines = spark.createDataFrame([(line,)], "line string")
    columns = [(c, "string") for c in "abcdefgh"]
    typed = parse_with_rescue(lines, "line", columns).first()
    assert [typed[c] for c in "abcdefgh"] == ["12.50", "1e3", "-0.0", "7", "1.50", None, None, None]
    untyped = parse_with_rescue(lines, "line", columns, untyped=True).first()
    assert [untyped[c] for c in "abcdefgh"] == ["12.50", "1e3", "-0.0", "7", "1.50", "true", "[1.0]", None]
