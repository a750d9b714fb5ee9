"""How far the word use of each source differs from that of the others in its language.

Every source's share of each common term is smoothed, and two sources are compared by the sum of
``(p - q) ** 2 / (p + q)`` over all terms, in whole numbers.  The comparison is a cube of two
groups of sources and one group of terms: a task owns one cell of it, gets only the counts of that
cell, and its partial sums are added up along the terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import work_dir

#: What lies between terms: everything in ASCII but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of its language that a term must occur in.
LEAST_DOCUMENTS = 10
#: Sources on each side of a cell and terms in it; they bound the memory of a task.
SOURCES_IN_CELL = 32
TERMS_IN_CELL = 4096
#: Terms listed for each source.
LISTED_TERMS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share in parts of a thousand million; decimals, as the product may pass 64 bits."""
    return F.expr(f"1 + (1000000000BD * cast({count} + 2 as decimal(20, 0))) "
                  f"div greatest(cast({total} as decimal(20, 0)) + 2 * cast({terms} as decimal(18, 0)), 1BD)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def count_terms(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """``lang, source, term, n, n_documents``: how often, and in how many documents, a term occurs."""
    clean = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    terms = documents.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                             F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                             F.split(clean, BETWEEN).alias("terms"))
    # Once all terms of a document, then each different one once.
    both = terms.select("lang", "source", F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("once", "terms"))
    return (both.select("lang", "source", "once", F.explode("terms").alias("term")).filter("term <> ''")
            .groupBy("lang", "source", "term")
            .agg(F.count_if(F.col("once") == 0).alias("n"), F.count_if(F.col("once") == 1).alias("n_documents")))


def compare_cell(table: pa.Table) -> pa.Table:
    """Partial sums of one cell for each pair of its sources, and the number of terms they cover.

    Rows without a term give the share of terms that a source lacks.
    """
    empty = table.column("term").is_null()
    heads, body = table.filter(empty), table.filter(pc.invert(empty))
    sources = heads.column("source").combine_chunks()
    blocks, absent = heads.column("block").to_numpy(), heads.column("p").to_numpy()
    terms = body.column("term").combine_chunks().dictionary_encode()
    width = len(terms.dictionary)
    shares = np.repeat(absent[:, None], width, 1)
    where = pc.index_in(body.column("source"), value_set=sources).to_numpy()
    shares[where, terms.indices.to_numpy()] = body.column("p").to_numpy()
    left, right, sums = [], [], []
    between = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    for i in range(len(sources)):
        # Two blocks compare across, one block compares each pair once.
        others = np.flatnonzero(blocks > blocks[i]) if between else np.arange(i + 1, len(sources))
        gap = shares[others] - shares[i]
        left.append(np.full(len(others), i))
        right.append(others)
        sums.append((gap * gap // (shares[others] + shares[i])).sum(axis=1, dtype=np.int64))
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.table({"lang": pa.repeat(table.column("lang")[0], len(a)), "a": sources.take(pa.array(a)),
                     "b": sources.take(pa.array(b)), "p_a": absent[a], "p_b": absent[b],
                     "value": np.concatenate(sums), "covered": np.full(len(a), width, np.int64)})


def _ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked if most is None else ranked.filter(F.col("rank") <= most)


def source_divergence(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source", least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS,
                      sources_in_cell: int = SOURCES_IN_CELL, terms_in_cell: int = TERMS_IN_CELL) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by divergence; part ``term`` lists the
    terms that a source uses more than its language does.  A null text, language or source counts
    as an empty one.  Terms in fewer than ``least`` documents of a language are left out; without
    any term all sources are equal.  Repeated rows count again, other columns are ignored, and an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "source_divergence")
    count_terms(documents, text_col, lang_col, source_col).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    terms = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_documents").alias("d"))
             .filter(F.col("d") >= least).drop("d"))
    counts.drop("n_documents").join(terms, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    groups = documents.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                              F.coalesce(F.col(source_col), F.lit("")).alias("source")).distinct()
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(sizes, ["lang", "source"], "left").fillna(0, ["total"])
    languages = (groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"), F.sum("total").alias("lang_total"))
                 .join(kept.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")),
                       "lang", "left").fillna(0, ["n_terms"]))
    languages = languages.select(
        "lang", "lang_total", "n_terms",
        F.ceil(F.col("n_sources") / sources_in_cell).cast("int").alias("source_blocks"),
        F.greatest(F.ceil(F.col("n_terms") / terms_in_cell), F.lit(1)).cast("int").alias("term_blocks"))
    groups = groups.join(languages, "lang").withColumns({
        "block": F.expr("cast(pmod(xxhash64(source), source_blocks) as int)"), "absent": share("0", "total", "n_terms")})
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "n_terms"))
    heads = groups.select("*", F.explode(F.expr("sequence(0, term_blocks - 1)")).alias("term_block"),
                          F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"))
    slices = heads.select("lang", "source", "term", "p", "block", "source_blocks", "term_block").unionByName(
        shares.select("lang", "source", "term", "p", "block", "source_blocks",
                      F.expr("cast(pmod(xxhash64(term), term_blocks) as int)").alias("term_block")))
    cells = slices.withColumn("other", F.explode(F.expr("sequence(0, source_blocks - 1)"))).select(
        "lang", "source", "term", "p", "block", "term_block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        compare_cell, "lang string, a string, b string, p_a long, p_b long, value long, covered long")
    pairs = (partial.groupBy("lang", "a", "b", "p_a", "p_b")
             .agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))
             .join(languages.select("lang", "n_terms"), "lang")
             # Terms that both sources lack occur in no cell of theirs.
             .withColumn("value", F.col("value") + (F.col("n_terms") - F.col("covered")) * distance("p_a", "p_b")))
    pairs = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("e"),
                         "value").select("lang", "e.source", F.lit("pair").alias("part"), "e.item", "value")
    marked = (shares.withColumn("q", share("n_lang", "lang_total", "n_terms")).filter("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      distance("p", "q").alias("value")))
    return _ranked(pairs).unionByName(_ranked(marked, listed))


def divergence_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
