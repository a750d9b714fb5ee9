"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string ends in exactly one token that is valid there: one whose
pairing with the last token of the remaining prefix BPE would leave as it is.  Storing that
last token for every prefix gives the encoding of any prefix by walking back, lets bytes be
appended exactly, and limits the work after an edit to what follows it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Distinct pieces, and pairs of tokens, that a task remembers before it starts afresh, and the
#: longest piece it remembers; together they bound its memory, and nothing else.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 100
#: Pieces up to this many bytes share the tokens of their prefixes.
SHORT = 64
#: Marks that often follow a word.
MARKS = (".", ",", "!", "?", ";", ":")


class Vocabulary:
    """Tokens by rank, and which pairs of tokens BPE leaves unmerged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.longest = max(map(len, ranks), default=0)
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        #: Lengths, longest first, of the tokens that can end a string with these last two bytes.
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self._stays: dict[tuple[int, int], bool] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """From the text of a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: merge the neighbours with the lowest joint rank until none has one."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def stays(self, left: int, right: int) -> bool:
        """Whether BPE keeps these two tokens side by side; left is -1 at the start."""
        known = self._stays.get((left, right))
        if known is None:
            before = [left] if left >= 0 else []
            text = b"".join(self.token[t] for t in (*before, right))
            known = self._stays[left, right] = self.merge(text) == [*before, right]
        return known

    def forget(self) -> None:
        """Drop what ``stays`` remembers."""
        self._stays.clear()

    def remembered(self) -> int:
        return len(self._stays)


class PrefixTokens:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        ranks, stays, longest, last = self.vocabulary.ranks, self.vocabulary.stays, self.vocabulary.longest, self.last
        data = self.data = self.data + more
        for end in range(len(last), len(data) + 1):
            for begin in range(max(0, end - longest), end):
                token = ranks.get(data[begin:end])
                if token is not None and stays(last[begin], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def edit(self, begin: int, end: int, new: bytes) -> None:
        """Replace bytes begin to end - 1; prefixes up to begin keep their tokens."""
        tail = self.data[end:]
        self.data = self.data[:begin]
        del self.last[begin + 1:]
        self.append(new + tail)

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.token[self.last[end]])
        return out[::-1]


class Prefixes(dict):
    """The encodings, as the bytes of 32-bit ids, of the prefixes that strings were cut into.

    The encoding of a string is that of a prefix and one last token, so strings with the same
    beginning share the work.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self._stay: dict[bytes, bool] = {}
        self._id = [rank.to_bytes(4, "little") for rank in range(len(vocabulary.token))]

    def __missing__(self, data: bytes) -> bytes:
        self[data] = out = self.encode(data)
        return out

    def forget_pairs(self, most: int) -> None:
        """Start afresh once more than ``most`` pairs of tokens are remembered."""
        if len(self._stay) + self.vocabulary.remembered() > most:
            self._stay.clear()
            self.vocabulary.forget()

    def encode(self, data: bytes) -> bytes:
        ranks, lengths = self.vocabulary.ranks, self.vocabulary.lengths
        stay, ids, size = self._stay, self._id, len(data)
        for length in lengths.get(data[-2:], (1,)):
            begin = size - length
            if begin >= 0 and (token := ranks.get(data[begin:])) is not None:
                head = self[data[:begin]] if begin else b""
                pair = head[-4:] + ids[token]
                fits = stay.get(pair)
                if fits is None:
                    left = int.from_bytes(head[-4:], "little") if begin else -1
                    fits = stay[pair] = self.vocabulary.stays(left, token)
                if fits:
                    return head + ids[token]
        raise ValueError(f"the vocabulary has no token for the end of {data!r}")


class Encoder(dict):
    """Encodes texts; remembers the ids of each string that followed a space.

    No piece of the split pattern holds a space after another character than white space, so a
    text can be cut before each such space and every part encoded alone.  A word of letters is
    one piece with the space before it, and a mark after it another.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.prefixes = vocabulary, Prefixes(vocabulary)
        self._pieces = regex.compile(SPLIT).findall
        self._wide_space = regex.compile(r"\s ").search
        self._parts = regex.compile(r"\s*\S+|\s+").findall

    def encode(self, text: str) -> bytes:
        """The token ids of a text as the bytes of 32-bit integers."""
        if self._wide_space(text):
            return b"".join(map(self._part, self._parts(text)))
        first, *rest = text.split(" ")
        return self._part(first) + b"".join(map(self.__getitem__, rest))

    def __missing__(self, part: str) -> bytes:
        if len(self) + len(self.prefixes) >= REMEMBERED:
            self.clear()
            self.prefixes.clear()
        self.prefixes.forget_pairs(REMEMBERED)
        if part.isalpha():
            out = self._piece(" " + part)
        elif part[-1:] in MARKS and part[:-1].isalpha():
            return self[part[:-1]] + self._piece(part[-1])
        else:
            out = self._part(" " + part)
        if len(part) <= REMEMBERED_LENGTH:
            self[part] = out
        return out

    def _part(self, part: str) -> bytes:
        return b"".join(map(self._piece, self._pieces(part)))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        if len(data) <= SHORT:
            return self.prefixes.encode(data)
        return np.array(PrefixTokens(self.vocabulary, data).tokens(), "<i4").tobytes()


def _joined(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that lists of token ids stand for."""
    token, values, offsets = vocabulary.token.__getitem__, ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of a tokenizer folder; by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(df: DataFrame, ranks: bytes, text_col: str = "text", out_col: str = "token_ids",
           decoded_col: str | None = None) -> DataFrame:
    """Add the token ids of a text column as array<int>; a null or empty text has none.

    Text that looks like a special token is ordinary text.  ``decoded_col`` adds the bytes that the
    ids stand for in the same step.  Existing columns with the new names are replaced.
    """
    new = [T.StructField(out_col, T.ArrayType(T.IntegerType()))]
    if decoded_col:
        new.append(T.StructField(decoded_col, T.BinaryType()))
    df = df.drop(*(f.name for f in new))
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task and gone with it: Spark keeps Python workers for later steps.
        encoder = Encoder(Vocabulary.parse(ranks))
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                coded = [encoder.encode(text or "") for text in part.column(at).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), np.int32)))
                added = [ids, _joined(ids, encoder.vocabulary)][:len(new)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, *(f.name for f in new)])

    return df.mapInArrow(run, T.StructType([*df.schema, *new]))


def decode(df: DataFrame, ranks: bytes, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; null gives no bytes."""
    df = df.drop(out_col)
    at = df.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.parse(ranks)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _joined(part.column(at), vocabulary)],
                                                 [*part.schema.names, out_col])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out_col, T.BinaryType())]))


def token_digest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the decoded bytes."""
    ranks = read_ranks()
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode(texts, ranks, decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
