"""Removes every byte that lies in a long string which occurs more than once in the corpus.

Strings are compared by column-wise construction of the collection's Burrows-Wheeler order: the
texts stand side by side, every round puts one more symbol in front of each of them, and the order
of all suffixes and the lengths of their common prefixes follow from those of the round before.

Equal strings share the place of their smallest hash (their anchor), so each anchor forms a small
collection of its own, aligned at it: two equal strings then begin in the same column, and only
suffixes of one column need an order.  Spark spreads the anchors over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import mix, text_bytes
from strata.operators.joins import join_checked
from strata.session import work_dir

#: Bytes of a string that may occur once only.
SPAN = 200
#: Bytes that are hashed to find the anchor of a string; a power of two.
GRAM = 32
#: Different surroundings of one anchor that a task orders; those of more frequent anchors are
#: told apart string by string.
MOST_IN_TASK = 20_000
#: Repeated anchors, of eight bytes each, that are sent to every task; more are joined by a shuffle.
MOST_SENT = 4_000_000
#: Bytes of text handled at once.
STEP = 1 << 17
#: Pads the columns beside a text; no UTF-8 text holds it.
PAD = 0xFF

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Surroundings:
    """Finds the anchors of all strings of ``span`` bytes, and what surrounds them."""

    def __init__(self, span: int, gram: int):
        self.span, self.gram, self.reach = span, gram, span - gram + 1
        self._up = _powers(_BASE, STEP + span)
        self._down = _powers(pow(_BASE, -1, 1 << 64), STEP + span)

    def _hashes(self, raw: np.ndarray) -> np.ndarray:
        """A hash of the ``gram`` bytes from each place on."""
        out, n, power = raw + np.uint64(1), 1, _BASE
        while n < self.gram:
            out = out[:-n] * np.uint64(power) + out[n:]
            n, power = 2 * n, power * power % (1 << 64)
        return mix(out)

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """The place of the smallest hash in each string, the first one of equals."""
        places = np.uint64((1 << 20) - 1)
        keys = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
        n, w = len(keys) - self.reach + 1, self.reach
        blocks = np.concatenate([keys, np.full(-len(keys) % w, ~np.uint64(0))]).reshape(-1, w)
        before = np.minimum.accumulate(blocks, 1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        return (np.minimum(after[:n], before[w - 1:w - 1 + n]) & places).astype(np.int64)

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays anchor, content, text number, begin, left and size.

        ``begin`` is where the strings with this anchor begin in their text, ``left`` the bytes before
        the anchor, and ``size`` all bytes of these strings; ``content`` is a hash of them.
        """
        for low in range(0, len(raw) - self.span + 1, STEP):
            part = raw[low:low + STEP + self.span - 1].astype(np.uint64)
            hashes = self._hashes(part)
            anchors = self._smallest(hashes)
            # Strings that begin less than a span before the end of a text would run into the next one.
            ends = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, low + len(part), "right")] - low
            crossing = np.zeros(len(part) + 1, np.int64)
            np.add.at(crossing, np.maximum(ends - self.span + 1, 0), 1)
            np.add.at(crossing, ends, -1)
            inside = np.flatnonzero(np.cumsum(crossing)[:len(anchors)] == 0)
            if not len(inside):
                continue
            anchors = anchors[inside]
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            begin, anchor = inside[first], anchors[first]
            stop = inside[np.append(first[1:], len(inside)) - 1] + self.span
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * self._up[:len(part)], out=total[1:], dtype=np.uint64)
            content = mix((total[stop] - total[begin]) * self._down[begin])
            text = np.searchsorted(offsets, low + begin, "right") - 1
            yield hashes[anchor], content, text, low + begin - offsets[text], anchor - begin, stop - begin


def repeated(bodies: np.ndarray, left: np.ndarray, size: np.ndarray, times: np.ndarray, span: int,
             gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated strings: text number, and first and last + 1 place where they begin.

    ``bodies`` holds the joined surroundings of anchors, each different and found ``times`` times.
    """
    m, reach = len(size), span - gram + 1
    width = reach - 1 + span
    at = reach - 1 - left
    columns = np.full((width, m), PAD, np.uint8)
    inner = np.arange(len(bodies)) - np.repeat(np.cumsum(size) - size, size)
    columns[np.repeat(at, size) + inner, np.repeat(np.arange(m), size)] = bodies
    last = at + size - span
    twice = np.zeros((reach + 2, m), bool)
    # match[i]: the column before which the texts order[i - 1] and order[i] stop being equal.
    order, match = np.arange(m), np.full(m, width, np.int16)
    for column in range(width - 1, -1, -1):
        symbols = columns[column, order]
        moved = np.argsort(symbols, kind="stable")
        same = np.zeros(m, bool)
        same[1:] = symbols[moved[1:]] == symbols[moved[:-1]]
        fresh = np.full(m, column, np.int16)
        # Texts that were apart match as far as all those between them did.
        low, high = moved[:-1][same[1:]] + 1, moved[1:][same[1:]]
        level = np.frexp(high - low + 1)[1] - 1
        least, found = match, np.empty(len(low), np.int16)
        for power in range(int(level.max(initial=-1)) + 1):
            here = np.flatnonzero(level == power)
            found[here] = np.minimum(least[low[here]], least[high[here] - (1 << power) + 1])
            least = np.minimum(least[:-(1 << power)], least[1 << power:]) if len(least) > 1 << power else least
        fresh[same] = found
        order, match = order[moved], fresh
        if column < reach:
            pairs = np.flatnonzero(match >= column + span)
            twice[column + 1, order[pairs]] = twice[column + 1, order[pairs - 1]] = True
    starts = np.arange(reach)[:, None]
    twice[1:-1] |= times >= 2
    twice[1:-1] &= (starts >= at) & (starts <= last)
    edges = np.diff(twice.T.astype(np.int8), axis=1)
    text, begin = np.nonzero(edges == 1)
    return text, begin - at[text], np.nonzero(edges == -1)[1] - at[text]


def _order_groups(span: int, gram: int, most: int):
    """A function for mapInArrow over rows sorted by anchor: runs of repeated strings."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        bodies, _ = text_bytes(rows.column("body").combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        text, begin, end = repeated(bodies, *(rows.column(c).to_numpy() for c in ("left", "size", "times")), span, gram)
        return pa.RecordBatch.from_arrays(
            [rows.column("anchor").combine_chunks().take(pa.array(text)), rows.column("content").combine_chunks().take(pa.array(text)),
             pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["anchor", "content", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            if held and sum(map(len, held)) >= most:
                # The last anchor may go on in this batch.
                cut = int(np.searchsorted(anchors, held[-1].column("anchor")[-1].as_py(), "right"))
                if cut < len(batch):
                    yield solve(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, batch = [], batch.slice(cut)
            if len(batch):
                held.append(batch)
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def _single_strings(span: int):
    """A function for mapInArrow: each string of the rows by itself, with a hash of 16 bytes."""
    from hashlib import blake2b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200).to_pydict()
                rows = [(a, c, i, t, blake2b(b[i:i + span], digest_size=16).digest())
                        for a, c, t, b in zip(part["anchor"], part["content"], part["times"], part["body"])
                        for i in range(len(b) - span + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                    ["anchor", "content", "first", "times", "string"])

    return run


def _same_text(left: str, right: str) -> Column:
    return F.expr(f"{left}.id <=> {right}.id and {left}.sum = {right}.sum")


def find_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN,
                 gram: int = GRAM, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """``id, sum, runs``: where repeated strings of ``span`` bytes begin in each text that has some.

    ``sum`` is a hash of the text, so rows that share an id stay apart; each run is a struct of the
    first and the last + 1 place, in bytes.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeated_spans")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.octet_length("text") >= span).withColumn("sum", F.xxhash64("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Surroundings(span, gram)
        for batch in batches:
            for anchor, content, text, begin, left, size in finder.find(*text_bytes(batch.column("text"))):
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("id").take(rows),
                     batch.column("sum").take(rows), *(pa.array(c, pa.int32()) for c in (begin, left, size))],
                    ["anchor", "content", "id", "sum", "begin", "left", "size"])

    id_type = texts.schema["id"].dataType
    ints = [T.StructField(c, T.IntegerType()) for c in ("begin", "left", "size")]
    places = texts.mapInArrow(anchors, T.StructType([
        T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()), T.StructField("id", id_type),
        T.StructField("sum", T.LongType()), *ints]))
    # Most anchors occur once; nothing that they surround can be repeated.
    places.groupBy("anchor").count().filter("count > 1").select("anchor").write.parquet(f"{folder}/anchors")
    join_checked(places, spark.read.parquet(f"{folder}/anchors"), "anchor", "left_semi", MOST_SENT) \
        .write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    # One text stands for all that surround an anchor with the same bytes.
    different = places.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "sum", "begin", "left", "size")).alias("p"))
    different.select("anchor", "content", "times", "p.*").write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    different.groupBy("anchor").count().filter(F.col("count") > most_in_task).select(
        "anchor", F.lit(True).alias("crowded")).write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    chosen = join_checked(different, crowded, "anchor", "left").groupBy("id", "sum").agg(
        F.collect_list(F.struct("anchor", "content", "times", "begin", "left", "size", "crowded")).alias("found"))
    bodies = (texts.alias("t").join(chosen.alias("c"), _same_text("t", "c"))
              .select(F.col("text").cast("binary").alias("text"), F.explode("found").alias("f")).select("text", "f.*")
              .select("anchor", "content", "times", "left", "size", "crowded",
                      F.expr("substring(text, begin + 1, size)").alias("body")))

    # Rows that repeat an id and its text send the same bytes again. They are dropped where the anchors
    # meet, so that the bytes, which are most of the data, are dealt out once and never stored.
    once = ["anchor", "content"]
    runs = (bodies.filter("crowded is null").drop("crowded").repartition("anchor").dropDuplicates(once)
            .sortWithinPartitions("anchor")
            .mapInArrow(_order_groups(span, gram, most_in_task), "anchor long, content long, first int, last int"))
    if not crowded.isEmpty():
        single = bodies.filter("crowded").select(*once, "times", "body").dropDuplicates(once).mapInArrow(
            _single_strings(span), "anchor long, content long, first int, times long, string binary")
        twice = single.groupBy("string").agg(F.sum("times").alias("n")).filter("n > 1").select("string")
        runs = runs.unionByName(single.join(twice, "string", "left_semi").select(
            *once, "first", (F.col("first") + 1).alias("last")))
    runs.write.parquet(f"{folder}/runs")
    return places.join(spark.read.parquet(f"{folder}/runs"), ["anchor", "content"]).groupBy("id", "sum").agg(
        F.collect_set(F.struct((F.col("begin") + F.col("first")).alias("first"),
                               (F.col("begin") + F.col("last")).alias("last"))).alias("runs"))


def cut_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN,
                gram: int = GRAM, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """The documents with ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``span`` bytes that covers it also begins anywhere else, in the same
    text or another.  All copies go, the first one too.  Null is an empty text; repeated rows and
    ids are copies of each other like any other rows; existing columns with the new names are
    replaced, all others stay; an empty table gives no rows.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    documents = documents.drop(*(c for c in new if c not in (id_col, text_col)))
    runs = find_repeats(documents, id_col, text_col, span, gram, most_in_task)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, found in zip(batch.column(0), batch.column(1)):
                data, out, at, n = text.as_py() or b"", [], 0, 0
                for run in sorted((r["first"], r["last"]) for r in found.as_py() or ()):
                    first, last = run[0], run[1] - 1 + span
                    # Runs that touch form one span.
                    n += first > at or not n
                    out.append(data[at:first])
                    at = max(at, last)
                out.append(data[at:])
                kept.append(b"".join(out))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*batch.schema.names[2:], *new])

    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                            F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("sum"))
    found = rows.alias("d").join(runs.alias("r"), _same_text("d", "r"), "left").select(
        F.col(f"row.`{text_col}`").cast("binary").alias("_text"), "runs", "row.*")
    return found.mapInArrow(cut, T.StructType([
        *documents.schema, T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in new[1:])]))


def repeated_span_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated strings, their spans, and a digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
