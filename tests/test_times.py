"""Times read from text and written as UTC text."""

from pyspark.sql import functions as F

from strata.functions.clock import iso_utc


def test_utc_text_in_a_repeated_local_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-11-01T05:30:00.000001+00:00", "2026-11-01T06:30:00.250000+00:00", "1969-12-31T23:59:59.500000+00:00"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(iso_utc(F.col("t").cast("timestamp"))).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
