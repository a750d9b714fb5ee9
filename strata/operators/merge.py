"""Upserts and slowly changing dimensions as DataFrame operators.

Each function returns the **new state** of the target table; the caller writes it
to a new folder and points readers at it (see ``strata.sources.store``).  No merge
deletes rows.

Two physical shapes are offered for every merge:

* a full outer join on the key, which shuffles both sides and suits a source of
  any size;
* when the caller has counted the source rows and they are under
  ``broadcast_rows``, a broadcast left join that streams the target through
  map-side hash lookups without shuffling it, plus a broadcast anti join for the
  new keys.  The size is checked, never assumed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.jsonfit import ident, quote

# Largest source, in rows, that a merge broadcasts to every executor.
DEFAULT_BROADCAST_ROWS = 500_000


def _use_broadcast(source_rows: int | None, broadcast_rows: int) -> bool:
    return source_rows is not None and source_rows <= broadcast_rows


def small_side(df: DataFrame, rows: int, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df``, sent whole to every executor in joins if its counted ``rows`` are few."""
    return F.broadcast(df) if _use_broadcast(rows, broadcast_rows) else df


def _types(*frames: DataFrame) -> dict[str, str]:
    out: dict[str, str] = {}
    for frame in frames:
        for field in frame.schema.fields:
            out.setdefault(field.name, field.dataType.simpleString())
    return out


def scd1_upsert(target: DataFrame, source: DataFrame, key: str, sequence: str, *,
                evolve: bool = False, source_rows: int | None = None,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Type 1 upsert: the source row replaces the stored row when ``source.seq >= target.seq``.

    A new key is inserted; a stored key whose source row is older, or where either
    sequence is NULL, is kept.  ``source`` must hold one row per key with no NULL
    key.  With ``evolve`` the source's extra columns join the table, NULL on rows
    the source does not touch; otherwise they are dropped.  Target-only columns
    keep their stored values on update and are NULL on insert.
    """
    types = _types(target, source)
    columns = list(target.columns) + ([c for c in source.columns if c not in target.columns]
                                      if evolve else [])
    s_cols = [c for c in source.columns if c in columns]
    t = target.select(*[F.col(f"`{c}`").alias(f"t_{c}") for c in target.columns],
                      F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(f"`{c}`").alias(f"s_{c}") for c in s_cols],
                      F.lit(True).alias("_in_s"))
    take_source = (F.col("_in_t").isNull() |
                   (F.col("_in_s") & F.coalesce(F.col(f"s_{sequence}") >= F.col(f"t_{sequence}"),
                                                F.lit(False))))

    def pick(c: str) -> Column:
        from_s = F.col(f"s_{c}") if c in s_cols else None
        from_t = F.col(f"t_{c}") if c in target.columns else F.lit(None).cast(types[c])
        if from_s is None:
            return from_t.alias(c)
        return F.when(take_source, from_s).otherwise(from_t).alias(c)

    if _use_broadcast(source_rows, broadcast_rows):
        small = F.broadcast(s)
        updated = t.join(small, F.col(f"t_{key}") == F.col(f"s_{key}"), "left")
        matched = updated.filter(F.col("_in_s")).select(F.col(f"t_{key}").alias("_k"))
        new = s.join(F.broadcast(matched), F.col(f"s_{key}") == F.col("_k"), "left_anti")
        new = new.select(*[F.lit(None).cast(types[c]).alias(f"t_{c}") for c in target.columns],
                         F.lit(None).cast("boolean").alias("_in_t"), *new.columns)
        both = updated.unionByName(new)
    else:
        both = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    return both.select(*[pick(c) for c in columns])


def changed(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """True when any pair differs, NULL-safely (NULL against a value is a change)."""
    test = F.lit(False)
    for x, y in zip(a, b):
        test = test | ~x.eqNullSafe(y)
    return test


def detect_changes(source: DataFrame, current: DataFrame, key: str,
                   tracked: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Source rows whose key is current and whose tracked columns differ NULL-safely.

    The result carries the source columns plus the current tracked values under
    ``prefix``.  No recency test is applied.
    """
    cur = current.select(F.col(key).alias("_ck"), *[F.col(c).alias(f"{prefix}{c}") for c in tracked])
    joined = source.join(cur, source[key] == F.col("_ck"), "inner")
    return joined.filter(changed([F.col(c) for c in tracked],
                                 [F.col(f"{prefix}{c}") for c in tracked])).drop("_ck")


def differing_groups(a: DataFrame, b: DataFrame, key: str, columns: Sequence[str],
                     groups: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Both tables without the groups of keys in which they hold the same rows.

    Keys fall into ``groups`` by hash.  Each side is digested where it lies: per group a count and two
    sums of row hashes.  Only groups whose digests differ have to be joined, so comparing two states
    of a large table costs as much as they differ.  ``columns`` must name all that is compared.
    """
    group = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(groups))

    def digest(df: DataFrame, sign: int) -> DataFrame:
        # Hashes pass over NULL, so it is marked apart.
        row = [F.col(f"`{c}`") for c in (key, *columns)]
        marks = [F.isnull(c) for c in row]
        hashes = [F.xxhash64(F.lit(seed), *marks, *row).cast("decimal(38,0)") * sign for seed in (1, 2)]
        return df.select(group.alias("_group"), F.lit(sign).alias("_n"), hashes[0].alias("_x"), hashes[1].alias("_y"))

    both = digest(a, 1).unionByName(digest(b, -1))
    different = both.groupBy("_group").agg(*[F.sum(c).alias(c) for c in ("_n", "_x", "_y")]) \
        .filter("_n <> 0 or _x <> 0 or _y <> 0").select("_group")

    def kept(df: DataFrame) -> DataFrame:
        # At most ``groups`` numbers are sent to every task.
        return df.withColumn("_group", group).join(F.broadcast(different), "_group", "left_semi").drop("_group")

    return kept(a), kept(b)


def scd2_initialize(source: DataFrame, now: Column, valid_from: str = "valid_from",
                    valid_to: str = "valid_to", is_current: str = "is_current") -> DataFrame:
    """First load of a type 2 table: every row opens a current version at ``now``."""
    return source.withColumns({valid_from: now.cast("timestamp"),
                               valid_to: F.lit(None).cast("timestamp"),
                               is_current: F.lit(True)})


def scd2_apply(history: DataFrame, source: DataFrame, key: str, sequence: str,
               tracked: Sequence[str], now: Column, *, source_rows: int | None = None,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS, valid_from: str = "valid_from",
               valid_to: str = "valid_to", is_current: str = "is_current") -> DataFrame:
    """Apply one batch (one row per key) to type 2 history.

    New key: open a version.  Key with a current version: ignore a source row
    whose sequence is lower (both non-NULL); otherwise, when a tracked column
    differs NULL-safely, close the current version at ``now`` and open a new one
    from ``now``, which may be a column of the source.  Closed versions pass through
    untouched, so replaying a batch changes nothing.
    """
    types = _types(history)
    k, seq = ident(key), ident(sequence)
    t = history.selectExpr(f"{k} AS _tk", "struct(*) AS t")
    s = source.select(F.col(k).alias("_sk"), now.cast("timestamp").alias("_now"), F.struct("*").alias("s"))
    # Only a current version meets its source row; closed ones keep none.
    same = F.expr(f"_tk = _sk AND t.{ident(is_current)}")
    if _use_broadcast(source_rows, broadcast_rows):
        updated = t.join(F.broadcast(s), same, "left")
        matched = updated.filter("_sk IS NOT NULL").select(F.col("_tk").alias("_k"))
        new = s.join(F.broadcast(matched), F.expr("_sk = _k"), "left_anti")
        both = updated.unionByName(new, allowMissingColumns=True)
    else:
        both = t.join(s, same, "full_outer")

    def version(side: str, **meta: str) -> str:
        """SQL of a history row: the columns of one side, those in ``meta`` set."""
        known = history.columns if side == "t" else source.columns
        values = {c: f"{side}.{ident(c)}" if c in known else f"CAST(NULL AS {types[c]})" for c in history.columns} | meta
        return "named_struct(" + ", ".join(f"{quote(c)}, {v}" for c, v in values.items()) + ")"

    opened = version("s", **{valid_from: "_now", valid_to: "CAST(NULL AS timestamp)", is_current: "true"})
    closed = version("t", **{valid_to: "_now", is_current: "false"})
    differs = " OR ".join(f"NOT (s.{ident(c)} <=> t.{ident(c)})" for c in tracked)
    reopen = f"_sk IS NOT NULL AND NOT coalesce(s.{seq} < t.{seq}, false) AND ({differs})"
    return both.selectExpr(f"inline(CASE WHEN t IS NULL THEN array({opened}) WHEN {reopen} "
                           f"THEN array({closed}, {opened}) ELSE array({version('t')}) END)")


class AmbiguousMerge(ValueError):
    """Two source rows would update the same target row."""


def merge_by_keys(target: DataFrame, source: DataFrame, on: Mapping[str, str], *,
                  update_if: str | None = None, update_set: Mapping[str, str] | None = None,
                  insert_values: Mapping[str, str] | None = None,
                  target_match: str | None = None) -> DataFrame:
    """General merge; ``on`` names the source column that each key column of the target must equal.

    Expressions are SQL text over ``t`` and ``s``.  Every target row that a source row matches (and
    that passes ``target_match``, a predicate on ``t``) gets ``update_set`` where ``update_if`` holds;
    other columns and rows keep their values.  Each source row without a match is inserted from
    ``insert_values``; columns it does not list are NULL.  A NULL key matches nothing.

    The job fails if several source rows match one target row.  That is checked while the rows are
    written, on a source cut to one row per key, so repeated keys never multiply and no job runs ahead.
    """
    update_set, insert_values = update_set or {}, insert_values or {}
    known = target.select(F.struct("*").alias("t"), *[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(on)])
    if target_match:
        known = known.withColumn("_k0", F.when(F.expr(target_match), F.col("_k0")))
    given = source.select(F.struct("*").alias("s"), *[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(on.values())])
    keys = [f"_k{i}" for i in range(len(on))]
    per_key = given.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.first("s").alias("s"))
    message = F.concat(F.lit("several source rows match "), F.to_json(F.struct(*keys)))
    single = F.when(F.col("_n") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    matched = known.join(per_key, keys, "left").filter(single)
    update = F.col("_n").isNotNull() & (F.coalesce(F.expr(update_if), F.lit(False)) if update_if else F.lit(True))
    types = _types(target)

    def changed_column(c: str) -> Column:
        kept = F.col("t").getField(c)
        return (F.when(update, F.expr(update_set[c]).cast(types[c])).otherwise(kept) if c in update_set else kept).alias(c)

    new = given.join(known.select(*keys), keys, "left_anti")
    inserted = [F.expr(insert_values.get(c, "NULL")).cast(types[c]).alias(c) for c in target.columns]
    return matched.select(*map(changed_column, target.columns)).unionByName(new.select(*inserted))


def merge_conditional(target: DataFrame, source: DataFrame, key: str, *,
                      update_if: str | None = None, update_set: dict[str, str] | None = None,
                      insert_values: dict[str, str] | None = None,
                      target_match: str | None = None) -> DataFrame:
    """``merge_by_keys`` on one key column that both sides have, checked before it returns.

    ``AmbiguousMerge`` is raised at once if several source rows match one target row.
    """
    matchable = target.alias("t").filter(F.expr(target_match)) if target_match else target
    dupes = (source.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
             .join(matchable.select(F.col(key)), key, "left_semi").limit(1).collect())
    if dupes:
        raise AmbiguousMerge(f"several source rows match {key} = {dupes[0][0]!r}")
    return merge_by_keys(target, source, {key: key}, update_if=update_if, update_set=update_set,
                         insert_values=insert_values, target_match=target_match)
