"""Type inference and batch-by-batch schema evolution of landed JSON lines."""

from datetime import datetime

from strata.functions.inference import infer_type
from strata.plans import quake_schema


def test_infer_type_rules():
    assert infer_type({"integer": 3}) == "bigint"
    assert infer_type({"integer": 3, "number": 1}) == "double"
    assert infer_type({"boolean": 2}) == "boolean"
    assert infer_type({"boolean": 2}, allow_boolean=False) == "string"
    assert infer_type({"integer": 1, "string": 1}) == "string"
    assert infer_type({}) is None


def landing(spark, rows):
    # Landing lines made up for the test.
    return spark.createDataFrame(
        [(f"landing/{b}/part-0.json", i, b, datetime(2026, 3, t), line)
         for i, (b, t, line) in enumerate(rows)],
        "file_name string, line_no bigint, batch string, landed_at timestamp, line string")


def test_first_batch_and_evolution(spark):
    df = landing(spark, [
        ("batch_1", 1, '{"id":"a","m":1.5,"t":1,"z":null}'),
        ("batch_1", 1, '{"id":"b","m":2,"t":2}'),
        ("batch_2", 2, '{"id":"c","m":"bad","risk":3,"M":1,"z":null}'),
        ("batch_10", 3, '{"id":"d","risk":2.5,"z":"now"}'),
        ("batch_10", 3, "{truncated"),
    ])
    assert quake_schema.initial_schema(df) == [("id", "string"), ("m", "double"), ("t", "bigint")]
    cols = [(c.name, c.dtype, c.first_batch) for c in quake_schema.evolve_schema(df)]
    assert cols == [("id", "string", "batch_1"), ("m", "double", "batch_1"),
                    ("t", "bigint", "batch_1"), ("risk", "bigint", "batch_2"),
                    ("z", "string", "batch_10")]


def test_batches_order_by_landing_time_not_name(spark):
    df = landing(spark, [("batch_10", 5, '{"a":1}'), ("batch_9", 4, '{"a":1}'),
                         ("batch_2", 2, '{"a":1}')])
    assert [b.name for b in quake_schema.landing_batches(df)] == ["batch_2", "batch_9", "batch_10"]
