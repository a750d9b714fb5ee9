"""Language of every word and document by a linear-chain conditional random field.

A word's features are its byte trigrams, its first and last three bytes and the word itself,
hashed into one table of weights; learned transitions say how likely the language changes
between words.  Forward-backward gives each word a probability for each language, and a
document gets the language with the largest sum.

Labels name the language of whole documents only, so the field is trained on sequences joined
from pieces of documents in different languages, which makes their words code-switched text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.samples import labelled_sample
from strata.llm.words import Words, find_words, mix, slices

#: Documents of each language that a model is fitted on, and pieces taken from each, at most.
SAMPLE = 400
PIECES = 6
TABLE_BITS = 16
UNKNOWN = "und"
#: Words in each stretch of the chain that is worked out side by side with the others.
STRETCH = 256
#: Bytes of text whose words are labelled at once.
LABELLED_BYTES = 1 << 22

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: One row of weights for each hashed feature, one column for each language.
    weights: np.ndarray
    #: change[i, j] weighs language j after language i.
    change: np.ndarray


def _features(words: Words, which: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, and where those of each word begin."""
    starts, stops = words.start[which], words.stop[which]
    low = np.concatenate([[0, 0], words.low, [0, 0]]).astype(np.uint64)
    size = stops - starts
    begin = np.concatenate([[0], np.cumsum(size + 3)])[:-1]
    ids = np.empty(int((size + 3).sum()), np.uint64)
    byte = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    at = np.repeat(starts, size) + byte + 2
    first, last = byte == 0, byte == np.repeat(size, size) - 1
    ids[np.repeat(begin, size) + byte] = (np.where(first, 0, low[at - 1]) << np.uint64(16)
                                          | low[at] << np.uint64(8) | np.where(last, 0, low[at + 1]))
    start, stop = starts + 2, stops + 1
    mark = np.uint64(1 << 40)
    ids[begin + size] = mark | low[start] << np.uint64(16) | low[start + 1] << np.uint64(8) | low[np.minimum(start + 2, stop + 1)]
    ids[begin + size + 1] = mark * np.uint64(2) | low[stop] << np.uint64(16) | low[stop - 1] << np.uint64(8) | low[np.maximum(stop - 2, start - 1)]
    ids[begin + size + 2] = words.hashes[which]
    return (mix(ids) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), begin


def _evidence(weights: np.ndarray, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Per word the mean weight of its features for each language."""
    if not len(begin):
        return np.zeros((0, weights.shape[1]))
    count = np.diff(np.append(begin, len(ids)))
    return np.column_stack([np.add.reduceat(column[ids], begin) for column in weights.T]) / count[:, None]


def word_chances(evidence: np.ndarray, change: np.ndarray, first: np.ndarray,
                 with_moves: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: per word the chance of each language.

    ``first`` marks the first word of each text, where the chain starts anew.  The joined chain
    is cut into stretches; the product of each one's steps carries the messages across it, so
    that all stretches are worked out together and a long text takes no longer than short ones.
    ``with_moves`` adds how often each language is expected to follow each other one.
    """
    n, k = evidence.shape
    if not n:
        return (evidence, np.zeros((k, k))) if with_moves else evidence
    rows = -(-n // STRETCH)
    fit = np.ones((rows * STRETCH, k))
    fit[:n] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    anew = np.ones(rows * STRETCH, bool)
    anew[:n] = first
    fit, anew = fit.reshape(rows, STRETCH, k), anew.reshape(rows, STRETCH)
    move = np.exp(change - change.max())

    def even(x: np.ndarray, t: int) -> np.ndarray:
        """Scale messages now and then, so that long products stay in range."""
        return x / x.reshape(rows, -1).sum(1).reshape(-1, *[1] * (x.ndim - 1)) if t % 8 == 0 else x

    resets = [np.flatnonzero(anew[:, t]) for t in range(STRETCH)]
    across = np.tile(np.eye(k), (rows, 1, 1))
    for t, reset in enumerate(resets):
        step = (across.reshape(-1, k) @ move).reshape(rows, k, k)
        step[reset] = across[reset].sum(2, keepdims=True)
        step *= fit[:, t, None, :]
        across = even(step, t)
    start, end = np.empty((rows, k)), np.empty((rows, k))
    message = np.ones(k) / k
    for r in range(rows):
        start[r] = message
        message = message @ across[r]
        message /= message.sum()
    message = np.ones(k) / k
    for r in range(rows - 1, -1, -1):
        end[r] = message
        message = across[r] @ message
        message /= message.sum()
    chance = np.empty_like(fit)
    for t, reset in enumerate(resets):
        start = start @ move
        start[reset] = 1.0
        chance[:, t] = start = even(start * fit[:, t], t)
    ahead = chance.reshape(-1, k)[:n].copy() if with_moves else None
    for t in range(STRETCH - 1, -1, -1):
        chance[:, t] *= end
        back = end * fit[:, t]
        end = back @ move.T
        end[resets[t]] = back[resets[t]].sum(1, keepdims=True)
        end = even(end, t)
    chance = chance.reshape(-1, k)[:n]
    chance /= chance.sum(1, keepdims=True)
    if not with_moves:
        return chance
    # The chance of a word's language, divided among those of the word before.
    onward = ~first[1:]
    before, after = ahead[:-1][onward], chance[1:][onward]
    return chance, move * (before.T @ (after / (before @ move)))


def _joined_pieces(texts: list[str], kinds: np.ndarray, rng: np.random.Generator) -> tuple[pa.Array, np.ndarray]:
    """Pieces of 3 to 40 words of the texts in random order, and their languages."""
    pieces, owners = [], []
    for text, kind in zip(texts, kinds.tolist()):
        parts = text.split()
        for at in rng.integers(0, max(1, len(parts)), min(PIECES, len(parts))):
            pieces.append(" ".join(parts[at:at + int(rng.integers(3, 41))]))
            owners.append(kind)
    order = rng.permutation(len(pieces))
    return pa.array([pieces[i] for i in order], pa.string()), np.array(owners, np.int64)[order]


def train(texts: list[str], names: list[str], rounds: int = 12, rate: float = 2.0) -> LanguageModel:
    """Fit the field by AdaGrad on the likelihood of code-switched sequences."""
    languages = tuple(sorted(set(names)))
    k = len(languages)
    kinds = np.array([languages.index(n) for n in names], np.int64)
    rng = np.random.default_rng(0)
    weights, change = np.zeros((1 << TABLE_BITS, k)), np.zeros((k, k))
    seen, seen_change = np.full_like(weights, 1e-3), np.full_like(change, 1.0)
    for _ in range(rounds if k > 1 else 0):
        pieces, owners = _joined_pieces(texts, kinds, rng)
        for low, part in slices(pieces, 1 << 17):
            words = find_words(part)
            if not len(words.start):
                continue
            truth = owners[low:low + len(part)][words.text_of()]
            ids, begin = _features(words)
            first = np.zeros(len(truth), bool)
            first[0] = True
            chance, moves = word_chances(_evidence(weights, ids, begin), change, first, with_moves=True)
            miss = chance.copy()
            miss[np.arange(len(truth)), truth] -= 1
            count = np.diff(np.append(begin, len(ids)))
            spread = np.repeat(miss / count[:, None], count, axis=0)
            slope = np.column_stack([np.bincount(ids, spread[:, j], len(weights)) for j in range(k)]) + 1e-4 * weights
            seen += slope ** 2
            weights -= rate * slope / np.sqrt(seen)
            real = np.zeros((k, k))
            np.add.at(real, (truth[:-1], truth[1:]), 1)
            slope = (moves - real) / len(truth) + 1e-3 * change
            seen_change += slope ** 2
            change -= rate * slope / np.sqrt(seen_change)
    return LanguageModel(languages, weights.astype(np.float32), change)


def fit_languages(documents: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from up to ``sample`` documents of each language where ``learn`` holds."""
    usable = documents.filter(F.col(lang_col).isNotNull() & (F.lit(True) if learn is None else learn))
    names = [row[0] for row in usable.select(lang_col).distinct().orderBy(lang_col).collect()]
    if not names:
        return LanguageModel((), np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((0, 0)))
    found = labelled_sample(documents, usable, lang_col, names, sample, F.lit(True), id_col, text_col)
    return train([text for text, _ in found], [name for _, name in found])


_RUNS = "array<struct<lang: string, n_words: int>>"


def label_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                    score_col: str = "score", runs_col: str | None = None) -> DataFrame:
    """Add the language of each text and its share of the words' chances.

    A null text or one without a letter gets ``und`` and score 0.  ``runs_col`` names an
    optional column with the runs of words in one language, which show code-switching.
    """
    added = [c for c in (lang_col, score_col, runs_col) if c]
    documents = documents.drop(*added)
    at = documents.columns.index(text_col)
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch.column(at), LABELLED_BYTES):
                words = find_words(texts)
                sizes = np.diff(words.first)
                first = np.zeros(len(words.start), bool)
                first[words.first[:-1][sizes > 0]] = True
                _, which, same = np.unique(words.hashes, return_index=True, return_inverse=True)
                evidence = _evidence(model.weights, *_features(words, which))[same]
                chance = word_chances(evidence, model.change, first)
                sums = np.zeros((len(texts), len(model.languages)))
                if len(chance):
                    sums[sizes > 0] = np.add.reduceat(chance, words.first[:-1][sizes > 0], axis=0)
                has = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()]) & bool(len(model.languages))
                best = np.where(has, sums.argmax(1) if len(model.languages) else 0, len(model.languages))
                score = np.where(has, sums.max(1, initial=0) / np.maximum(sizes, 1), 0.0)
                columns = [pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1))]
                if runs_col:
                    columns.append(_language_runs(chance, first, words.first, names))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, len(texts)).columns, *columns],
                                                 [*batch.schema.names, *added])

    fields = [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]
    if runs_col:
        fields.append(T.StructField(runs_col, T._parse_datatype_string(_RUNS)))
    return documents.mapInArrow(run, T.StructType([*documents.schema, *fields]))


def _language_runs(chance: np.ndarray, first: np.ndarray, begins: np.ndarray, names: np.ndarray) -> pa.Array:
    best = chance.argmax(1) if chance.size else np.zeros(len(chance), np.int64)
    new = np.flatnonzero(first | np.concatenate([[True], best[1:] != best[:-1]])) if len(best) else np.zeros(0, np.int64)
    runs = pa.StructArray.from_arrays([pa.array(names[best[new]].tolist(), pa.string()),
                                       pa.array(np.diff(np.append(new, len(best))), pa.int32())], ["lang", "n_words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(new, begins), pa.int32()), runs)


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents, learn=~held_out)
    return label_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
