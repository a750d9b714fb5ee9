"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text is the sequence of its runs of five words, each labelled with how often it occurred
before.  A band keeps the three runs with the smallest hashes, in text order, so two texts
share it if they agree in these runs and in their order; texts with an equal band are
candidates.  Short texts have more bands, as three of few runs agree less often.

A candidate pair is linked if the best alignment of both texts matches enough words:
matched / (all words of both - matched) >= 0.8.

A changed word changes five runs, so texts with 0.8 of their words aligned may share far fewer
of their runs.  A pair that shares 0.8 of all its runs is missed with a chance below 0.0001,
one that shares half of them with 0.04, and one that shares 0.4 with 0.2; a third similar text
often joins such a pair all the same.

Equal texts are one node.  Within a large bucket, texts are first compared with one leader
each; a group of similar copies costs about one comparison per text instead of one per pair.
Only buckets that still hold different groups are compared further, in blocks of bounded size:
a matrix product counts the words that two texts share, and only texts of different groups that
share enough are aligned.  Blocks return links, never pairs that were merely compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.words import find_words, grams, mix, slices
from strata.session import work_dir

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
#: Runs up to which a text is short, and its bands.
SHORT_RUNS = 34
SHORT_BANDS = 40
KEPT = 3
#: Buckets up to this size compare all their texts at once; larger ones go by leaders first.
SMALL_BUCKET = 16
#: Hashes of one text held at once, unless a single band needs more; this bounds memory only.
HASHES_AT_ONCE = 1 << 20
#: Texts, and bytes of their stored codes, of one part of a large bucket; a task compares two parts.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20
#: Distinct words that are counted at once within a block; this bounds its memory only.
BLOCK_WORDS = 4096

_FACTORS = mix(np.arange(1, SHORT_BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mix(np.arange(1000, 1000 + SHORT_BANDS, dtype=np.uint64))
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _labelled(runs: np.ndarray) -> np.ndarray:
    """Make repeated runs or words distinct by the number of earlier occurrences."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return runs
    place = np.arange(len(runs))
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    again = earlier > 0
    out = runs.copy()
    out[order[again]] = mix(ranked[again] + earlier[again].astype(np.uint64) * _FACTORS[0])
    return out


def _bands(runs: np.ndarray) -> np.ndarray:
    """The Order MinHash bands of one text's labelled runs."""
    bands = SHORT_BANDS if len(runs) <= SHORT_RUNS else BANDS
    band = _BAND[:bands].copy()
    step = max(1, HASHES_AT_ONCE // len(runs))
    for low in range(0, bands, step):
        hashed = runs[None, :] * _FACTORS[low:min(low + step, bands), None]
        rows = np.arange(len(hashed))
        places = np.empty((len(hashed), min(KEPT, len(runs))), np.int64)
        for k in range(places.shape[1]):
            places[:, k] = at = hashed.argmin(axis=1)
            hashed[rows, at] = _TOP
        places.sort(axis=1)
        for k in range(places.shape[1]):
            band[low:low + step] = mix(band[low:low + step] * np.uint64(31) + runs[places[:, k]])
    return band.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with words: its bands, and 16-bit codes of its words, compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for low, texts in slices(batch.column(1)):
            words = find_words(texts)
            has = np.flatnonzero(np.diff(words.first))
            bands, codes = [], []
            for i in has.tolist():
                own = words.hashes[words.first[i]:words.first[i + 1]]
                bands.append(_bands(_labelled(grams(own, min(RUN_WORDS, len(own))))))
                codes.append(pack((own & np.uint64(0xFFFF)).astype(np.uint16).tobytes()))
            offsets = pa.array(np.cumsum([0, *map(len, bands)]), pa.int32())
            values = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, len(texts)).take(pa.array(has)),
                 pa.ListArray.from_arrays(offsets, values), pa.array(codes, pa.binary())],
                ["text_id", "bands", "codes"])


def aligned_words(a: np.ndarray, b: np.ndarray, width: int) -> int:
    """Length of the longest common subsequence whose partners are at most ``width`` places apart.

    One row of the alignment is one integer with a bit for each place of ``a``; a zero bit
    marks a place where the best alignment grows.
    """
    places: dict[int, int] = {}
    for i, value in enumerate(a.tolist()):
        places[value] = places.get(value, 0) | 1 << i
    full = (1 << len(a)) - 1
    near = (1 << (2 * width + 1)) - 1
    row = full
    for j, value in enumerate(b.tolist()):
        hit = places.get(value, 0)
        if hit:
            hit &= near << (j - width) if j >= width else near >> (width - j)
            match = row & hit
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _words(packed: bytes) -> np.ndarray:
    """The codes of a text's words."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint16).astype(np.uint64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two texts, given the codes of their words; 0 if it is surely below ``least``."""
    total = len(a) + len(b)
    # The tolerance is for rounding; the ratio at the end decides.
    needed = least / (1 + least) * total - 1e-6
    if (min(len(a), len(b)) < needed
            or len(np.intersect1d(_labelled(a), _labelled(b), assume_unique=True)) < needed):
        return 0.0
    # Each place that partners are apart costs one unmatched word.
    matched = aligned_words(a, b, int(total - 2 * needed) + 1)
    return matched / (total - matched)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        linked = [similarity(_words(a), _words(b)) >= SIMILARITY for a, b in pairs]
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """The pairs (a, b) of text ids that are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(codes.select(F.col("text_id").alias(side), F.col("codes").alias(f"codes_{side}")), side)
    return pairs.select("a", "b", "codes_a", "codes_b").mapInArrow(_verified, "a long, b long")


def _shared_words(texts: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words each text numbered in ``left`` shares with each in ``right``, in any order."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, words, times = np.unique(np.concatenate([_labelled(t) for t in texts]), return_inverse=True, return_counts=True)
    rows, words = rows[times[words] > 1], words[times[words] > 1]
    order = np.argsort(words, kind="stable")
    rows, words = rows[order], np.unique(words[order], return_inverse=True)[1]
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(words[-1]) + 1 if len(words) else 0, BLOCK_WORDS):
        a, b = np.searchsorted(words, (low, low + BLOCK_WORDS))
        has = np.zeros((len(texts), int(words[b - 1]) - low + 1), np.float32)
        has[rows[a:b], words[a:b] - low] = 1
        shared += has[left] @ has[right].T
    return shared


def _block_links(block: pa.Table) -> pa.Table:
    """Links that join the groups of one block: columns part, text_id, root and codes.

    Texts of two parts are compared across the parts, texts of a single part with each other.
    """
    texts = [_words(x) for x in block["codes"].to_pylist()]
    part, ids = block["part"].to_numpy(), block["text_id"].to_numpy()
    group = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    sizes = np.array([len(t) for t in texts])
    shared = _shared_words(texts, left, right)
    enough = shared >= SIMILARITY / (1 + SIMILARITY) * (sizes[left][:, None] + sizes[right][None, :]) - 1e-3
    a, b = np.nonzero(enough & (group[left][:, None] != group[right][None, :]))
    likely = np.argsort(-shared[a, b], kind="stable")
    links = []
    for i, j in zip(left[a[likely]].tolist(), right[b[likely]].tolist()):
        if group[i] != group[j] and similarity(texts[i], texts[j]) >= SIMILARITY:
            group[group == group[j]] = group[i]
            links.append((i, j))
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


def _late_links(placed: DataFrame, codes: DataFrame) -> DataFrame:
    """Links between texts of one bucket but different groups; ``placed`` has band, text_id and root."""
    full = placed.join(codes, "text_id")
    parts = (full.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("codes")).alias("bytes"))
             .select("band", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("text_id", F.lit("part")), F.col("parts")).cast("int")
    return (full.join(parts, "band").withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "text_id", "root", "codes")
            .groupBy("band", "low", "high").applyInArrow(_block_links, "a long, b long"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_groups(texts: DataFrame) -> DataFrame:
    """``id, root`` of every text that is similar to another; ``texts`` has text_id and text.

    text_id must be a hash of the text.  root is the smallest text_id of the group.
    """
    folder = work_dir(texts.sparkSession, "near_copies")
    sketches = _stored(
        texts.mapInArrow(_sketches, "text_id long, bands array<long>, codes binary")
        .groupBy("text_id").agg(F.first("bands").alias("bands"), F.first("codes").alias("codes")), f"{folder}/sketches")
    banded = sketches.select("text_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("text_id").alias("leader"))
              .filter("size > 1"))
    members = _stored(banded.join(shared, "band"), f"{folder}/members")
    codes = _stored(sketches.select("text_id", "codes").join(members.select("text_id").distinct(), "text_id", "left_semi"),
                    f"{folder}/codes")

    small = (members.filter(F.col("size") <= SMALL_BUCKET).groupBy("band").agg(F.array_sort(F.collect_set("text_id")).alias("ids"))
             .select(F.explode(F.expr("flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)), "
                                      "y -> struct(x as a, y as b))))")).alias("pair")).select("pair.a", "pair.b"))
    large = members.filter(F.col("size") > SMALL_BUCKET)
    stars = large.filter("leader <> text_id").select(F.col("leader").alias("a"), F.col("text_id").alias("b"))
    links = _stored(_links(small.unionByName(stars).distinct(), codes), f"{folder}/links-0")

    # What leaders have not joined in large buckets.
    groups = components(links)
    placed = (large.select("band", "text_id").join(groups, F.col("text_id") == F.col("id"), "left")
              .select("band", "text_id", F.coalesce("root", "text_id").alias("root")))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    placed = _stored(placed.join(split.select("band"), "band", "left_semi"), f"{folder}/placed")
    late = _stored(_late_links(placed, codes), f"{folder}/links-1")
    return components(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(late))


def near_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_id, group_id, group_size, kept`` for every row.

    ``group_id`` is the smallest id among documents with the same or a similar text, and
    ``kept`` marks the row or rows with that id.  Texts without words, the empty text too, are
    grouped only with equal texts.  A null text, and a group whose ids are all null, is never
    grouped: such a row is kept, with its own id and size 1.  ``text_id`` is xxhash64 of the text.
    """
    texts = documents.select(F.col(id_col), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text"))
    groups = text_groups(texts.filter("text is not null").select("text_id", "text"))
    placed = (texts.select(id_col, "text_id", F.col("text").isNotNull().alias("has_text"))
              .join(groups, (F.col("text_id") == F.col("id")) & F.col("has_text"), "left")
              .select(id_col, "text_id", F.when(F.col("has_text"), F.coalesce("root", "text_id")).alias("root")))
    sizes = (placed.filter("root is not null").groupBy("root")
             .agg(F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("group_size")).filter("group_id is not null"))
    return placed.join(sizes, "root", "left").select(
        id_col, "text_id", F.coalesce("group_id", id_col).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(id_col) == F.col("group_id"), F.col("group_id").isNull()).alias("kept"))


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, as it was; the one with the smallest id."""
    groups = near_copy_groups(documents, id_col, text_col)
    gone = groups.filter("not kept").select(F.col(id_col).alias("_id"), F.col("text_id").alias("_text_id")).distinct()
    left = documents.join(gone, documents[id_col].eqNullSafe(gone["_id"])
                          & F.xxhash64(documents[text_col]).eqNullSafe(gone["_text_id"]), "left_anti")
    repeated = documents.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1")
    return left if repeated.isEmpty() else left.filter(F.col(id_col).isNull()).unionByName(
        left.filter(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]))


def near_copy_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it is kept."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_id")
