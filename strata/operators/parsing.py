"""Parsing JSON text columns into schema columns with rescue.

The same operator serves batch reads and every micro-batch of a stream, so a
stream and a batch backfill of the same files give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import jsonfit

RESCUE_COL = "_rescued_data"


def parse_with_rescue(df: DataFrame, text_col: str, columns: Sequence[tuple[str, str]],
                      keep: Sequence[str] = (), rescue_col: str = RESCUE_COL,
                      untyped: bool = False, parsed_col: str | None = None,
                      **rules) -> DataFrame:
    """Typed columns from JSON text plus the rescue column, every input row kept.

    ``columns`` lists ``(key, type)`` in output order.  With ``untyped`` every column
    is text (strings unquoted, numbers and booleans as written, nested values as
    JSON text) and only unknown keys are rescued.  ``keep`` names input columns carried through.  ``parsed_col`` names
    a column already holding the parsed object, so the text is not parsed again.
    """
    obj_expr = F.col(parsed_col) if parsed_col else jsonfit.parse_object(F.col(text_col))
    extra = [jsonfit.parse_text_object(F.col(text_col)).alias("_texts")] if untyped else []
    parsed = df.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("_text"),
                       obj_expr.alias("_obj"), *extra)
    obj, text = "_obj", "_text"
    if untyped:
        values = [F.expr(jsonfit.untyped_sql("_texts", obj, text, name)).alias(name) for name, _ in columns]
        spec = {name: None for name, _ in columns}
    else:
        values = jsonfit.typed_columns(obj, columns, text, **rules)
        spec = dict(columns)
    rescue = jsonfit.rescued(obj, text, spec, **rules).alias(rescue_col)
    return parsed.select(*[F.col(f"`{c}`") for c in keep], *values, rescue)
