"""Phrases whose words occur together more often than apart, counted by prefix-free parsing.

Each text is cut into overlapping chunks wherever a pair of words calls for it, so equal passages
give equal chunks wherever they stand.  Only the different chunks are read for phrases, each
counted as often as its chunk occurs.  A first pass counts mere hashes of word pairs, so that the
second one can leave out most phrases that are too rare.  A chunk ends with the pair of words that begins the next
one, and a phrase belongs to the chunk in which it begins before that pair, so it counts once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.latest import top_n_per_group
from strata.session import work_dir

#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases reported for each language.
LISTED = 2000
#: Percent of a phrase's occurrences inside a longer one that make it part of that.
PART_PERCENT = 50
#: The mark that stands for the end of a piece; the characters that end one.
END = b"."
ENDS = b".,;:!?\n\x0b\x0c\r"
#: ASCII capitals to small letters, tabs to spaces, ends of pieces to one mark.
FOLD = bytes(c + 32 if 65 <= c < 91 else 32 if c == 9 else 46 if c in ENDS else c for c in range(256))
#: One pair of words in this many begins a chunk.
PAIRS_IN_CHUNK = 16
#: First bits of a pair's hash that name its place in the filter of frequent word pairs: a fixed 16 MB.
PLACE_BITS = 27
#: First bits that name the share in which a hash is counted.
SHARE_BITS = 10
SHARES = 1 << SHARE_BITS
#: Odd factors that spread the checksums of two words and a language over 64 bits.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Bytes of chunks whose phrases a task adds up before it passes them on.
BLOCK_BYTES = 8 << 20


def chunks(text: str) -> Iterator[bytes]:
    """The overlapping chunks of a text, words and end marks joined by single spaces."""
    words = text.encode().translate(FOLD).replace(END, b" . ").split()
    words += [END, END]
    # Where a chunk begins depends on the letters of a word and the length of the next one only.
    begin = 0
    for i in range(1, len(words) - 2):
        if (crc32(words[i]) + len(words[i + 1])) % PAIRS_IN_CHUNK == 0:
            yield b" ".join(words[begin:i + 2])
            begin = i
    yield b" ".join(words[begin:])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins batches up to a number of bytes, so that more equal phrases meet."""
    held, size = [], 0
    for batch in batches:
        for low in range(0, len(batch), 2000):
            held.append(batch.slice(low, 2000))
            size += held[-1].nbytes
            if size >= BLOCK_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


class _Words:
    """The words of a block of weighted chunks as numbers, and a hash of each pair of neighbours."""

    def __init__(self, block: pa.RecordBatch):
        chunks = pc.split_pattern(block["chunk"], " ")
        coded = chunks.flatten().dictionary_encode()
        self.words, self.at = coded.dictionary, coded.indices.to_numpy()
        lengths = pc.list_value_length(chunks).to_numpy()
        self.times = np.repeat(block["n"].to_numpy(), lengths)
        langs = block["lang"].dictionary_encode()
        self.langs, self.lang = langs.dictionary, np.repeat(langs.indices.to_numpy(), lengths)
        # Phrases that begin in the last two words of a chunk belong to the next one.
        ends = np.cumsum(lengths)
        self.own = np.ones(len(self.at), bool)
        self.own[ends - 1] = self.own[ends - 2] = False
        self.word = self.at != pc.index(self.words, END).as_py()
        self.pair = self.word[:-1] & self.word[1:]
        word, lang = (np.fromiter(map(crc32, texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts))
                      for texts in (self.words, self.langs))
        self.hashes = (word * MIX[0])[self.at[:-1]] + (word * MIX[1])[self.at[1:]] + (lang * MIX[2])[self.lang[:-1]]


def _pair_hashes(enough: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted hashes of word pairs, dealt out by their first bits, each at most ``enough`` times a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = _Words(block)
            at = np.flatnonzero(found.pair & found.own[:-1])
            hashes = np.sort(np.repeat(found.hashes[at], np.minimum(found.times[at], enough)))
            more = np.ones(len(hashes), bool)
            more[enough:] = hashes[enough:] != hashes[:-enough]
            hashes = hashes[more]
            cuts = np.searchsorted(hashes, np.arange(1, SHARES, dtype=np.uint64) << np.uint64(64 - SHARE_BITS))
            parts = np.split((hashes >> np.uint64(32 - SHARE_BITS)).astype(np.uint32), cuts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SHARES), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())],
                ["share", "hashes"])

    return run


def _frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """A filter of fixed size with a bit for each pair that occurs ``least`` times.

    Pairs are counted by 42 bits of their hashes, so a rare pair may pass, but no frequent one is lost.
    """
    enough = max(1, min(least, LEAST))

    def bits(share: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(part, np.uint32) for part in share["hashes"].to_pylist()]))
        known = np.zeros(1 << PLACE_BITS - SHARE_BITS, bool)
        last = hashes[enough - 1:]
        known[last[last == hashes[:len(last)]] >> np.uint32(32 + SHARE_BITS - PLACE_BITS)] = True
        return pa.table({"share": share["share"][:1], "bits": pa.array([np.packbits(known, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((SHARES, 1 << PLACE_BITS - SHARE_BITS - 3), np.uint8)
    hashes = dictionary.mapInArrow(_pair_hashes(enough), "share int, hashes binary").filter(F.length("hashes") > 0)
    for row in hashes.groupBy("share").applyInArrow(bits, "share int, bits binary").collect():
        out[row["share"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _phrases(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words, and phrases all of whose pairs the filter knows, added up by block; it may let others pass.

    An empty phrase (size 0) holds the number of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = _Words(block)
            place = found.hashes >> np.uint64(64 - PLACE_BITS)
            known = found.pair & (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            begins = [found.word, found.word, known, known[:-1] & known[1:]]
            for size, begin in enumerate(begins):
                at = np.flatnonzero(begin & found.own[:len(begin)])
                keys = {"lang": found.lang[at]} | {f"w{k}": found.at[at + k] for k in range(size)}
                added = pa.table(keys | {"n": found.times[at]}).group_by(list(keys), use_threads=False).aggregate([("n", "sum")])
                words = [found.words.take(added[f"w{k}"].combine_chunks()) for k in range(size)]
                phrase = pc.binary_join_element_wise(*words, b" ") if words else pa.array([b""] * len(added), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [found.langs.take(added["lang"].combine_chunks()), phrase, pa.array([size] * len(added), pa.int32()),
                     added["n_sum"].combine_chunks()], ["lang", "phrase", "size", "n"])

    return run


def count_phrases(documents: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, n, size`` for all phrases of one to three words that occur ``least`` times.

    The empty phrase (size 0) holds the number of words of the language.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "collocations")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500).to_pydict()
                found: dict[str, Counter] = defaultdict(Counter)
                for lang, text in zip(part["lang"], part["text"]):
                    found[lang].update(chunks(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, c in found.items() for _ in range(len(c))], pa.string()),
                     pa.array([chunk for c in found.values() for chunk in c], pa.binary()),
                     pa.array([n for c in found.values() for n in c.values()], pa.int64())], ["lang", "chunk", "n"])

    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                             F.col(text_col).alias("text")).filter(F.length("text") > 0)
    parsed = texts.mapInArrow(cut, "lang string, chunk binary, n long")
    parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/chunks")
    dictionary = spark.read.parquet(f"{folder}/chunks")

    frequent = _frequent_pairs(dictionary, least)
    (dictionary.mapInArrow(_phrases(frequent), "lang string, phrase binary, size int, n long")
     .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))
     .write.parquet(f"{folder}/phrases"))
    return spark.read.parquet(f"{folder}/phrases").withColumn("phrase", F.col("phrase").cast("string"))


def _score(a: str, left: str, right: str) -> Column:
    """Decimals: the products may pass 64 bits."""
    wide = "cast({} as decimal(16, 0))".format
    return F.expr(f"(1000000BD * ({wide(a)} * {wide(a)})) div ({wide(left)} * {wide(right)})")


def collocations(documents: DataFrame, least: int = LEAST, listed: int = LISTED, part_percent: int = PART_PERCENT,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``listed`` phrases of each language.

    A phrase of two or three words that occurs ``a`` times is cut where its parts, with ``l`` and
    ``r`` occurrences, bind it least.  A phrase is left out if ``part_percent`` of its occurrences lie in
    one longer phrase.  A null language counts as ``und``; null and empty texts hold no words;
    repeated rows count again; other columns are ignored; an empty table gives no rows.
    """
    counted = count_phrases(documents, least, text_col, lang_col)
    words = F.split("phrase", " ")
    phrases = counted.filter("size >= 2").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("w"))
    cuts = phrases.select(
        "lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(w, k + 1, 3), ' ')").alias("right"))
    parts = counted.filter("size between 1 and 2")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", _score("a", "l", "r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (phrases.filter("size = 3")
              .select("lang", F.col("a").alias("longer"), F.explode(F.expr(
                  "array(concat(w[0], ' ', w[1]), concat(w[1], ' ', w[2]))")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < part_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    first = top_n_per_group(kept, ["lang"], order, listed, F.col("phrase")).withColumn("rank", F.col("_rank").cast("long") + 1)
    totals = counted.filter("size = 0").select("lang", "n")
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
