"""Toxicity of documents from abusive terms, misspelt ones included, in their context.

The terms are word beginnings learned from labelled documents: each is typical of toxic text
and covers documents that no other term does.  They form a trie, and the Levenshtein automata
for one edit are intersected with it into one deterministic automaton, which reads the words of
many texts at once.  A term that clean text comes close to is matched exactly only.

A hit with quotation marks around it within a few words is a quotation and counts apart from
an abuse.  A logistic curve turns the counts into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.samples import apply_logistic, fit_logistic, labelled_sample
from strata.llm.words import Words, find_words, slices

#: Labelled documents of each kind that a model is fitted on, at most.
SAMPLE = 2000
MOST_TERMS = 400
SHORTEST_TERM = 4
#: Terms from this length on are also found with one edit.
FUZZY_TERM = 5
#: Words on both sides of a hit that are searched for quotation marks.
CONTEXT = 4

#: Quotation marks; a single one between two letters is an apostrophe.
_QUOTE = re.compile(r"[\"“”„«»]|(?<!\w)[‘’]|[‘’](?!\w)")
#: What open exact hits, open misspelt hits and quoted hits count for before anything is learned.
_PRIOR = (4.0, 3.0, 0.5, -3.0)


def _letters(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One byte for each character (the last of its bytes), and where the words begin and end."""
    low = words.low.copy()
    after = np.concatenate([[0], low[:-1]])
    low[(after == 0xC3) & (low >= 0x80) & (low < 0x9F)] += 0x20  # accented capitals
    kept = np.concatenate([(low[1:] & 0xC0) != 0x80, [True]]) if len(low) else np.zeros(0, bool)
    place = np.concatenate([[0], np.cumsum(kept)])
    return low[kept], place[words.start], place[words.stop]


def _term_bytes(term: str) -> bytes:
    found = find_words(pa.array([term]))
    return _letters(found)[0].tobytes()


@dataclass(frozen=True)
class Automaton:
    """step[state, letter class] is the next state; state 0 is the end of all hope, 1 the start."""

    classes: np.ndarray
    step: np.ndarray
    #: 0 no term, 1 a term with one edit, 2 a term.
    found: np.ndarray

    @classmethod
    def build(cls, exact: list[str], fuzzy: list[str]) -> Automaton:
        """Accepts words that begin with a term; for ``fuzzy`` ones with one edit before the last letter."""
        children: list[dict[int, int]] = [{}]
        ends: list[int] = [0]
        spare: list[bool] = [False]  # whether a fuzzy term continues here
        for term, is_fuzzy in [(t, False) for t in exact] + [(t, True) for t in fuzzy]:
            node = 0
            spare[0] |= is_fuzzy
            for letter in _term_bytes(term):
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(0)
                    spare.append(False)
                node = children[node][letter]
                spare[node] |= is_fuzzy
            ends[node] |= 2 if is_fuzzy else 1
        letters = sorted({letter for node in children for letter in node})
        classes = np.zeros(256, np.uint8)
        classes[letters] = np.arange(1, len(letters) + 1)

        def skipped(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Also the places reached by leaving out one letter of a term."""
            return frozenset(items | {(child, 1) for node, edits in items if edits == 0 and node >= 0
                                      for child in children[node].values() if spare[child]})

        def follow(items: frozenset[tuple[int, int]], letter: int | None) -> frozenset[tuple[int, int]]:
            out: set[tuple[int, int]] = set()
            for node, edits in items:
                if node < 0:  # a term was found: (-1, edits) stays
                    out.add((node, edits))
                    continue
                child = children[node].get(letter)
                if child is not None and (edits == 0 or spare[child]):
                    out.add((child, edits))
                    if ends[child] and (edits == 0 or ends[child] & 2):
                        out.add((-1, edits))
                if edits == 0 and spare[node]:
                    out.add((node, 1))
                    out.update((c, 1) for c in children[node].values() if spare[c])
            return frozenset({(-1, 0)}) if (-1, 0) in out else skipped(out)

        states = {frozenset(): 0, skipped({(0, 0)}): 1}
        queue, steps = list(states), []
        for items in queue:
            row = []
            for letter in [None, *letters]:
                target = follow(items, letter)
                if target not in states:
                    states[target] = len(states)
                    queue.append(target)
                row.append(states[target])
            steps.append(row)
        found = [2 if (-1, 0) in items else int((-1, 1) in items) for items in queue]
        return cls(classes, np.array(steps, np.int32), np.array(found, np.uint8))

    def read(self, words: Words) -> np.ndarray:
        """For each word 0, 1 or 2 as in ``found``."""
        letters, start, stop = _letters(words)
        letters = self.classes[letters]
        out = np.zeros(len(start), np.uint8)
        at = np.arange(len(start))
        state = np.ones(len(start), np.int32)
        place = start.copy()
        while len(at):
            state = self.step[state, letters[place]]
            place += 1
            ended = place == stop[at]
            out[at[ended]] = self.found[state[ended]]
            go_on = ~ended & (state != 0)
            at, state, place = at[go_on], state[go_on], place[go_on]
        return out


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    automaton: Automaton
    weights: tuple[float, ...]


def _features(texts: pa.Array, automaton: Automaton) -> np.ndarray:
    """Per text the open exact, open misspelt and quoted hits, on a logarithmic scale."""
    out = np.zeros((len(texts), 3))
    for low, part in slices(texts):
        words = find_words(part)
        found = automaton.read(words)
        owner = words.text_of()
        for i in np.flatnonzero(found).tolist():
            text = int(owner[i])
            first, last = max(int(words.first[text]), i - CONTEXT), min(int(words.first[text + 1]) - 1, i + CONTEXT)
            before = words.raw[words.start[first]:words.start[i]].tobytes()
            after = words.raw[words.stop[i]:words.stop[last] + 3].tobytes()
            quoted = all(_QUOTE.search(side.decode("utf-8", "ignore")) for side in (before, after))
            out[low + text, 2 if quoted else 2 - int(found[i])] += 1
    return np.log1p(out)


def learn_terms(toxic: list[str], clean: list[str], most: int = MOST_TERMS) -> list[str]:
    """Word beginnings that toxic texts have and clean texts lack, the most common first.

    Each new term is the one that most texts still need.  A text needs terms until it has three;
    once it has one, only terms of many texts count, so words that merely occur in copies of one
    toxic text are seldom taken.
    """
    def beginnings(text: str) -> set[str]:
        words = find_words(pa.array([text]))
        return {w[:n].lower() for w in set(words.strings(0, len(words.start))) for n in range(SHORTEST_TERM, len(w) + 1)
                if n <= 24}

    clean_in: dict[str, int] = defaultdict(int)
    for text in clean:
        for word in beginnings(text):
            clean_in[word] += 1
    seldom = len(clean) // 1000
    where: dict[str, set[int]] = defaultdict(set)
    for i, text in enumerate(toxic):
        for word in beginnings(text):
            if clean_in.get(word, 0) <= seldom:
                where[word].add(i)
    least, common = 2 + len(toxic) // 500, 2 + len(toxic) // 50
    where = {word: texts for word, texts in where.items() if len(texts) >= least}
    terms: list[str] = []
    need = dict.fromkeys(range(len(toxic)), 3)

    def helped(word: str) -> int:
        texts = where[word]
        return sum(need[t] > 0 for t in texts) if len(texts) >= common else sum(need[t] == 3 for t in texts)

    while where and len(terms) < most:
        best = max(where, key=lambda word: (helped(word), len(word), word))
        if helped(best) < least:
            break
        terms.append(best)
        for text in where[best]:
            need[text] -= 1
        where = {word: texts for word, texts in where.items() if not word.startswith(best) and not best.startswith(word)}
    return terms


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", learn: Column | None = None,
                 id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from up to ``sample`` labelled documents of each kind (1 toxic, 0 clean) where ``learn`` holds.

    Half of them give the terms and half the curve.  Without labels there are no terms, and
    every score is low.
    """
    found = labelled_sample(documents, labels, label, (1, 0), sample, F.lit(True) if learn is None else learn,
                            id_col, text_col)
    toxic, clean = ([text for text, kind in found if kind == value] for value in (1, 0))
    terms = learn_terms(toxic[::2], clean[::2])
    fuzzy = [t for t in terms if len(t) >= FUZZY_TERM]
    rare = []
    seen = find_words(pa.array(clean[::2], pa.string()))
    for term in fuzzy:
        if np.count_nonzero(Automaton.build([], [term]).read(seen)) <= len(clean) // 2000:
            rare.append(term)
    automaton = Automaton.build([t for t in terms if t not in set(rare)], rare)
    rest = toxic[1::2], clean[1::2]
    if not all(rest):
        return ToxicityModel(tuple(terms), automaton, _PRIOR)
    x = _features(pa.array([*rest[0], *rest[1]]), automaton)
    y = np.repeat([1.0, 0.0], [len(rest[0]), len(rest[1])])
    return ToxicityModel(tuple(terms), automaton, tuple(fit_logistic(x, y, prior=np.array(_PRIOR), strength=1.0)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   out_col: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; a null or empty text has no hits."""
    documents = documents.drop(out_col)
    at = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(batch.column(at), model.automaton)
            score = apply_logistic(np.column_stack([x, np.ones(len(x))]), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, out_col])

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(out_col, T.DoubleType())]))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and prediction for every document; a fifth of the labels is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), learn=~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
