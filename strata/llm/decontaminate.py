"""Benchmark passages in training documents, found by winnowed word fingerprints.

Of every run of ``window`` words, the smallest hash of its ``gram``-word runs is kept as a
fingerprint (winnowing), so any passage of ``window`` shared words shares at least one
fingerprint.  Fingerprints of documents and benchmark items are joined, and each match
is extended word by word to both sides; it counts once it spans a whole window.  An item
shorter than a window is one window of its own length.

Before the join, document fingerprints are looked up in a bit table of fixed size that
marks the benchmark's fingerprints.  It drops only fingerprints that no item has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Words, find_words, grams, slices
from strata.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
#: Size of the bit table that every task receives: 2 ** 24 bits, 2 MB.
TABLE_BITS = 24

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_MATCH = pa.schema([("fingerprint", pa.int64()), ("start", pa.int32()), ("need", pa.int32()),
                    ("before", pa.list_(pa.string())), ("gram", pa.list_(pa.string())),
                    ("after", pa.list_(pa.string()))])
_MATCH_DDL = ("fingerprint long, start int, need int, before array<string>, "
              "gram array<string>, after array<string>")


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over each run of ``width`` values."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _runs(words: Words, text: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words by first word; runs over two texts get _NEVER."""
    found = grams(words.hashes, length)
    if len(found):
        found[text[:len(found)] != text[length - 1:]] = _NEVER
    return found


def _winnow(found: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the smallest of some ``width`` consecutive ones.

    That is where it equals the largest of the minima of the runs that hold it.  Runs that
    reach over the edge of a text only add fingerprints.
    """
    edge = np.full(width - 1, _NEVER)
    smallest = _slide(np.concatenate([edge, found, edge]), width, np.minimum)
    return found == _slide(smallest, width, np.maximum)


def _matches(texts: pa.Array, words: Words, window: int, gram: int, short: list[int],
             table: np.ndarray | None) -> tuple[list[int], pa.RecordBatch]:
    """Text numbers and fingerprint rows of some texts.

    With a bit table (documents) only marked fingerprints are returned.  Without one
    (benchmark items) texts shorter than a window give one row for their whole length.
    """
    first, text = words.first, words.text_of()
    sizes = np.diff(first)
    owner: list[int] = []
    rows: list[tuple] = []
    for length in (0, *short):
        size, reach = length or gram, 0 if length else window - gram
        found = _runs(words, text, size)
        keep = found != _NEVER
        if not length and len(found):
            keep &= _winnow(found, window - gram + 1)
        if table is not None:
            slot = (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            keep &= (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
        elif len(found):
            have = sizes[text[:len(found)]]
            keep &= have == length if length else have >= window
        for i in np.flatnonzero(keep).tolist():
            t = int(text[i])
            begin, end = int(first[t]), int(first[t + 1])
            owner.append(t)
            rows.append((int(found[i].view(np.int64)), i - begin, length or window,
                         words.strings(max(begin, i - reach), i)[::-1],
                         words.strings(i, i + size),
                         words.strings(i + size, min(end, i + size + reach))))
    columns = list(zip(*rows)) if rows else [()] * len(_MATCH)
    return owner, pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _MATCH)], schema=_MATCH)


def item_fingerprints(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Each distinct fingerprint with its neighbouring words and the ids of the items it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch.column(1)):
                owner, found = _matches(texts, find_words(texts), window, gram,
                                        list(range(1, window)), None)
                ids = batch.column(0).slice(low, len(texts)).take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["id", *_MATCH.names])

    source = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return (source.mapInArrow(run, f"id string, {_MATCH_DDL}")
            .groupBy("fingerprint", "need", "before", "gram", "after")
            .agg(F.collect_set("id").alias("items")))


def _bit_table(known: DataFrame) -> np.ndarray:
    slot = F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS)
    marked = (known.select(slot.alias("slot"))
              .groupBy(F.shiftright("slot", 3).alias("byte"))
              .agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[marked["byte"].to_numpy()] = marked["bits"].to_numpy().astype(np.uint8)
    return table


def find_passages(documents: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: ``id_col, text_key, n_words, hit_words, items``.

    ``hit_words`` are the positions of words inside any occurrence of an item's window, and
    ``items`` the ids (as strings) of the items whose windows occur.  A null or empty text has
    no words and no hits; repeated rows are returned as often as they occur; an item without
    an id marks words but is not listed; without items nothing is hit.  ``text_key`` is
    xxhash64 of the text, and tells apart rows that share an id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = item_fingerprints(items, item_id_col, item_text_col, window, gram).checkpoint()
    table = _bit_table(known)
    short = [r[0] for r in known.filter(F.col("need") < window).select("need").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch.column(2)):
                part = batch.slice(low, len(texts)).select([0, 1])
                words = find_words(texts)
                owner, found = _matches(texts, words, window, gram, sorted(short), table)
                # The document's own row: its key stands in for a fingerprint, so that these
                # rows spread evenly; without a gram it matches no item.
                own = [part.column(1), *(pa.nulls(len(part), f.type) for f in list(_MATCH)[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(words.first), pa.int64()), *own], names)
                at = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(at) for c in part.columns), pa.nulls(len(at), pa.int64()), *found.columns], names)

    names = ["id", "text_key", "n_words", *_MATCH.names]
    source = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                              F.col(text_col).alias("text"))
    found = source.mapInArrow(
        run, f"id {source.schema['id'].dataType.simpleString()}, text_key long, n_words long, {_MATCH_DDL}"
    ).drop("need")
    known = known.select("fingerprint", "need", "items", *(F.col(c).alias(f"item_{c}")
                                                           for c in ("before", "gram", "after")))

    def same(side: str) -> str:
        """Number of leading words that both sides of a match share."""
        at = f"array_position(zip_with({side}, item_{side}, (x, y) -> coalesce(x = y, false)), false)"
        return f"if({at} = 0, size({side}), {at} - 1)"

    spans = (found.join(known, "fingerprint", "left")
             .withColumn("left", F.expr(f"if(gram = item_gram, {same('before')}, null)"))
             .withColumn("right", F.expr(f"if(gram = item_gram, {same('after')}, null)"))
             .withColumn("is_hit", F.expr("coalesce(left + size(gram) + right >= need, false)"))
             .filter("is_hit or n_words is not null")
             .withColumn("span", F.expr("if(is_hit, sequence(cast(start - left as int), "
                                        "cast(start + size(gram) + right - 1 as int)), null)"))
             .withColumn("items", F.expr("if(is_hit, items, null)")))
    return (spans.groupBy("id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
                 F.collect_set("span").alias("spans"), F.collect_set("items").alias("item_sets"))
            .select(F.col("id").alias(id_col), "text_key", "n_words",
                    F.expr("array_distinct(flatten(spans))").alias("hit_words"),
                    F.expr("array_distinct(flatten(item_sets))").alias("items"),
                    F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
            .drop("copy"))


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, as they were."""
    hit = (find_passages(documents, items, id_col, text_col, **options)
           .filter(F.size("hit_words") > 0)
           .select(F.col(id_col).alias("_hit_id"), F.col("text_key").alias("_hit_key")).distinct())
    return documents.join(
        hit, documents[id_col].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(documents[text_col]) == hit["_hit_key"]),
        "left_anti")


def contamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these come from."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
