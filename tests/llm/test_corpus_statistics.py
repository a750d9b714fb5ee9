"""Source divergence, phrases and repeated spans against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import repeated_spans
from strata.llm.collocations import _frequent_pairs, _phrases, collocations
from strata.llm.repeated_spans import cut_repeats
from strata.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def _documents(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, *row, "x", 7) for i, row in enumerate(rows)], SCHEMA)


def _brute_divergence(rows, least, listed):
    counts, spread = defaultdict(Counter), Counter()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        spread.update((lang, w) for w in set(words))
    out = set()
    for lang in {g for g, _ in counts}:
        kept = [w for (g, w), n in spread.items() if g == lang and n >= least]
        sources = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept), o.encode())
                     for o in sources if o != s]
            marks = [(-((p[s][w] - q[w]) ** 2 // (p[s][w] + q[w])), w.encode())
                     for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(marks)[:listed]):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("cell", [(32, 4096), (2, 3)])
def test_divergence_matches_brute_force(spark, cell):
    draw = random.Random(5)
    words = ["the", "Été", "été", "ÄRGER", "a", "b1c", "don't", "漢字", "x", "END"]
    rows = [(" ".join(draw.choices(words[:4 + s], k=draw.randrange(1, 30))), draw.choice(["en", "fr", None]), f"s{s}")
            for s in range(6) for _ in range(12)]
    rows += [(None, "en", "silent"), ("", "de", None), ("only once", "de", "b"), ("12 34", None, None), *rows[:3]]
    found = source_divergence(_documents(spark, rows), least=5, listed=3, sources_in_cell=cell[0], terms_in_cell=cell[1])
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == _brute_divergence(rows, 5, 3)


def test_divergence_of_no_documents(spark):
    assert source_divergence(_documents(spark, [("a", "b", "c")]).limit(0)).isEmpty()


def _brute_phrases(rows, least, listed, percent):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text or ""):
            words = ["".join(c.lower() if c.isascii() else c for c in w) for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            longer = [n for p, n in f.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and n >= least]
            if a < least or len(phrase) == 1 or any(100 * n >= percent * a for n in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:listed])}
    return out


@pytest.mark.parametrize("listed", [2000, 5])
def test_phrases_match_brute_force(spark, listed):
    draw = random.Random(3)
    words = ["New", "york", "City", "été", "Été", "of", "the", "of", "a\u00a0b", "x,y", "end.", "\ttab", "a\x0bb", "漢 字", "\x00"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(1, 60))), draw.choice(["en", "fr", None]), "s") for _ in range(60)]
    passage = " ".join(draw.choices(words, k=80))
    rows += [(passage + " " + draw.choice(words), "en", "s") for _ in range(30)]
    rows += [(None, "en", "s"), ("", None, "s"), (" \t", "de", "s"), ("...", "de", "s"), ("Same same " * 3000, "de", "s")]
    found = [tuple(r) for r in collocations(_documents(spark, rows), least=6, listed=listed).collect()]
    assert len(found) == len(set(found)) and set(found) == _brute_phrases(rows, 6, listed, 50)


def test_rare_phrases_are_left_out_before_they_are_grouped(spark):
    draw = random.Random(8)
    rows = [(lang, " ".join(draw.choices("abcdefgh", k=3) + [f"once{i}", "of", "the", "sea", ".", "."]), n)
            for i in range(40) for lang, n in (("en", 1), ("fr", 3))]
    counts = Counter()
    for lang, chunk, n in rows:
        words = chunk.split()
        for k in (1, 2, 3):
            for phrase in (words[i:i + k] for i in range(len(words) - 2)):
                if "." not in phrase:
                    counts[lang, " ".join(phrase), k] += n
    dictionary = spark.createDataFrame([(g, c.encode(), n) for g, c, n in rows], "lang string, chunk binary, n long")
    passed = Counter()
    found = _phrases(_frequent_pairs(dictionary, 10))
    for r in dictionary.mapInArrow(found, "lang string, phrase binary, size int, n long").filter("size > 0").collect():
        passed[r["lang"], r["phrase"].decode(), r["size"]] += r["n"]
    assert all(passed[phrase] == n for phrase, n in counts.items() if n >= 10)
    pairs = {(lang, phrase) for lang, phrase, size in passed if size == 2}
    assert pairs == {(lang, phrase) for (lang, phrase, size), n in counts.items() if size == 2 and n >= 10}


def test_phrases_of_no_documents(spark):
    assert collocations(_documents(spark, [("a", "b", "c")]).limit(0)).isEmpty()


def _brute_cut(texts, span):
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - span + 1):
            if starts[t[i:i + span]] > 1:
                gone[i + 1:i + 1 + span] = True
        kept = bytes(b for b, g in zip(t, gone[1:-1]) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), kept))
    return out


@pytest.mark.parametrize("most_in_task", [20_000, 3])
def test_repeated_spans_match_brute_force(spark, most_in_task):
    draw = random.Random(11)

    def prose(n):
        return "".join(draw.choices("abcdé ", k=n))

    passage, line = prose(90), prose(24)
    texts = [prose(draw.randrange(300)) for _ in range(20)]
    texts += [prose(draw.randrange(60)) + passage[draw.randrange(50):] + prose(draw.randrange(60)) for _ in range(15)]
    texts += [prose(50) + line + prose(50) for _ in range(15)]
    texts += [passage[:60] + prose(1) + passage[61:], "-" * 41, "-" * 40, "ab" * 90, None, "", passage, passage, prose(140_000) + passage]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)] + [(3, texts[3], "en", "s"), (4, "other " + passage, "en", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string, sum string")
    found = [tuple(r) for r in cut_repeats(documents, span=40, gram=8, most_in_task=most_in_task)
             .select("doc_id", "sum", "n_bytes", "n_removed", "n_spans", "kept").collect()]
    expected = [(r[0], "s", *cut) for r, cut in zip(rows, _brute_cut([r[1] for r in rows], 40))]
    assert sorted((*f[:5], bytes(f[5])) for f in found) == sorted(expected)
    assert cut_repeats(documents.limit(0)).isEmpty()


def test_repeated_spans_store_no_text(spark, monkeypatch, tmp_path):
    # Tables kept between the steps hold places and hashes; copies of the texts would fill the disk.
    monkeypatch.setattr(repeated_spans, "work_dir", lambda *_: str(tmp_path))
    texts = ["".join(random.Random(seed).choices("abcdefgh ", k=300)) for seed in (1, 2, 1)]
    found = cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "n_removed").collect()) == [(0, 300), (1, 0), (2, 300)]
    stored = [spark.read.parquet(str(table)) for table in tmp_path.iterdir()]
    assert stored and not [c for table in stored for c, kind in table.dtypes if kind in ("binary", "string")]
