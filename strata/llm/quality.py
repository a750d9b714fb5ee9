"""Quality of documents from how well two trained compression dictionaries fit them.

One zstandard dictionary is built from good and one from bad labelled text.  Every text is
compressed in short blocks with each of them: blocks are too short to compress by their own
repetition, so the difference in size shows which kind of text they resemble.  The difference,
divided by the length of the text, becomes a probability through a logistic curve fitted on
labelled documents that the dictionaries have not seen; the compressed share of the text is
its second input, as it tells text that repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.samples import apply_logistic, fit_logistic, labelled_sample

#: Labelled documents of each kind that a model is fitted on, at most.
SAMPLE = 2000
DICTIONARY_BYTES = 16384
BLOCK_BYTES = 512
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text, and the weights of the curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary from a few evenly spaced blocks of each text."""
    blocks = [b for t in texts for found in [_blocks(t)] for b in found[::max(1, -(-len(found) // 3))]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the text itself is the dictionary
        return b"".join(blocks)[:DICTIONARY_BYTES]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    as_good, as_bad = _compressor(good).compress, _compressor(bad).compress
    out = np.empty((len(texts), 2))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        size = sum(map(len, blocks)) + 16
        fit, misfit = (sum(len(f(b)) for b in blocks) for f in (as_good, as_bad))
        out[i] = 20 * (misfit - fit) / size, np.log((fit + 8) / size)
    return out


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", learn: Column | None = None,
                id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Learn from up to ``sample`` labelled documents of each kind (1 good, 0 bad) where ``learn`` holds.

    Half of them build the dictionaries and half fit the curve.  If one kind has fewer than two
    documents, nothing can be learned and every score is 0.5.
    """
    found = labelled_sample(documents, labels, label, (1, 0), sample, F.lit(True) if learn is None else learn,
                            id_col, text_col)
    kinds = [[text for text, kind in found if kind == value] for value in (1, 0)]
    if min(map(len, kinds)) < 2:
        return QualityModel(b" ", b" ", (0.0, 0.0, 0.0))
    good, bad = (_dictionary(texts[::2]) for texts in kinds)
    rest = [texts[1::2] for texts in kinds]
    x = _features(rest[0] + rest[1], good, bad)
    return QualityModel(good, bad, tuple(fit_logistic(x, np.repeat([1.0, 0.0], [len(t) for t in rest]))))


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text",
                  out_col: str = "score") -> DataFrame:
    """Add the probability that a text is good; a null text counts as an empty one."""
    documents = documents.drop(out_col)
    at = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch may hold many long texts; only some of them are Python strings at a time.
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                x = _features([t or "" for t in part.column(at).to_pylist()], model.good, model.bad)
                score = apply_logistic(np.column_stack([x, np.ones(len(x))]), np.array(model.weights))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, out_col])

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(out_col, T.DoubleType())]))


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and prediction for every document; a third of the labels is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), learn=~held_out)
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
