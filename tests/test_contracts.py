"""Contract split, row rules and schema checks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.operators import contracts


def test_split_loses_nothing(spark):
    df = spark.createDataFrame([("a", None, None), ("b", '{"m":1}', None), ("c", None, "x"),
                                ("d", '{"m":1}', "x")], "k string, _rescued_data string, bad string")
    ok, rejected = contracts.contract_split(df, "_rescued_data", ["bad", "absent"])
    assert [r["k"] for r in ok.collect()] == ["a"]
    assert sorted(r["k"] for r in rejected.collect()) == ["b", "c", "d"]


def test_magnitude_rule(spark):
    rule = contracts.RowRule("check_magnitude_range",
                             "magnitude IS NULL OR (magnitude >= 0.0 AND magnitude <= 10.0)")
    df = spark.createDataFrame([(None,), (0.0,), (10.0,), (-0.1,), (10.1,), (float("nan"),)],
                               "magnitude double")
    report = rule.report(df).collect()[0]
    assert (report["rows_checked"], report["violations"]) == (6, 3)
    valid = df.filter((F.col("magnitude") >= 0.0) & (F.col("magnitude") <= 10.0))
    assert rule.guard(valid).count() == 2
    with pytest.raises(Exception):
        rule.guard(df).collect()
    props = contracts.add_rule(contracts.add_rule({}, rule), rule)
    assert contracts.rules_of(props) == [rule]


def test_enforce_schema_refuses_extra_and_retyped(spark):
    stored = StructType([StructField("id", StringType()), StructField("m", DoubleType())])
    ok = spark.createDataFrame([("a", 1.0)], stored)
    assert contracts.enforce_schema(ok, stored).columns == ["id", "m"]
    extra = spark.createDataFrame([("a", 1.0, "x")], "id string, m double, u string")
    with pytest.raises(contracts.SchemaMismatch):
        contracts.enforce_schema(extra, stored)
    retyped = spark.createDataFrame([("a", 1)], StructType([StructField("id", StringType()),
                                                            StructField("m", LongType())]))
    assert contracts.compare_schema(retyped.schema, stored, {"double": {"bigint"}}) == ([], [])
    assert contracts.compare_schema(retyped.schema, stored) == ([], ["m"])


def test_rename_and_align(spark):
    df = spark.createDataFrame([("x",)], "place string")
    assert contracts.rename_column(df, "place", "location_name").columns == ["location_name"]
    both = spark.createDataFrame([("x", "y")], "place string, location_name string")
    assert contracts.rename_column(both, "place", "location_name").columns == ["place", "location_name"]
    assert contracts.align_columns(df, ["location_name"], {"place": "location_name"}).columns == \
        ["location_name"]
    assert contracts.align_columns(df, ["place"], {"place": "location_name"}).columns == ["place"]
