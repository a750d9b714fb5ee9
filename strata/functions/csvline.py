"""CSV records from text lines, each line mapped through its own file's header.

Each line is parsed by Spark's CSV parser (``from_csv``): comma separated, a field
may be double-quoted with a doubled quote inside, values are not trimmed, and an
unquoted empty field is NULL.  Files may carry different headers (an export that
adds a column); every distinct header is parsed once on the driver (headers are
few and short) and the union of their names, in order of first appearance, is
the output schema.  Files without a column read NULL in it.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
#: Also keeps line breaks as written and tells empty text from NULL, which a text that no file
#: holds stands for.
EXACT_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\ue000null\ue000", "emptyValue": ""}


def header_names(header: str) -> list[str]:
    """Column names of a header line, parsed with the same quoting rules."""
    return next(csv.reader([header], delimiter=",", quotechar='"', doublequote=True))


def union_names(headers: Sequence[str]) -> list[str]:
    names: list[str] = []
    for h in headers:
        for n in header_names(h):
            if n not in names:
                names.append(n)
    return names


def parse_records(records: DataFrame, text_col: str, header_col: str,
                  headers: Sequence[str], keep: Sequence[str] = (),
                  options: dict[str, str] = CSV_OPTIONS) -> DataFrame:
    """One row per record line, columns named by its header, all text, in one pass over the lines.

    ``headers`` lists the distinct header texts in order of first appearance; without any there is
    no record to parse, and only the ``keep`` columns are left.
    """
    own = {h: header_names(h) for h in headers}
    width = max(map(len, own.values()), default=0)
    kept = [F.col(f"`{k}`") for k in keep]
    if not width:
        return records.select(*kept).limit(0)
    ddl = ", ".join(f"_c{i} string" for i in range(width))
    parsed = records.select(*kept, F.col(header_col).alias("_h"), F.from_csv(F.col(text_col), ddl, options).alias("_r"))

    def column(name: str):
        value = F.lit(None).cast("string")
        for header, names in own.items():
            if name in names:
                value = F.when(F.col("_h") == header, F.col(f"_r._c{names.index(name)}")).otherwise(value)
        return value.alias(name)

    return parsed.filter(F.col("_h").isin(list(own))).select(*kept, *map(column, union_names(headers)))


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Column types as CSV inference gives them: bigint, double or string.

    One aggregate counts, per column, the non-NULL values that are not numbers
    and those that are not integers.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"s{i}"),
                 F.count_if(v.isNotNull() & ~v.rlike(r"^[+-]?\d{1,18}$")).alias(f"f{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        if row[f"n{i}"] == 0 or row[f"s{i}"] > 0:
            out[c] = "string"
        elif row[f"f{i}"] == 0:
            out[c] = "bigint"
        else:
            out[c] = "double"
    return out
