"""Byte-level BPE: encoding by a lazily determinised transducer, decoding as a stream.

A sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbouring tokens are stable, meaning that no merge across their border
would have come before the merges that built them. So the encoding can be
read off from left to right. While reading a piece, the transducer follows
every token that could still be under way; its state is that set. As soon as
none of them can change the tokens before, those are emitted. States and
transitions are built the first time a text needs them.

Texts are split by the vocabulary's pattern first and each match is encoded
separately. Null and empty texts give no tokens. Nothing is cut off: a text
may be as long as a Spark string can be.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsecube.llm.staging import frugal, give_back_memory, table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
KEPT_STATES = 200_000
KEPT_PIECES = 60_000
TEXTS_AT_ONCE = 500
LOOKAHEAD = 32
IDLE_SECONDS = 1.0


class Vocabulary:
    """Token bytes and merge ranks of one rank file, with the stability of token pairs."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.rank.items()}
        # Every beginning of a token, mapped to itself so that states share one copy.
        self.beginnings = {token[:end]: token[:end] for token in self.rank for end in range(1, len(token) + 1)}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.edges: tuple[dict[int, list[tuple[int, float]]], ...] = ({}, {})
        self.stable_pairs: dict[int, bool] = {}

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.halves:
            parts = [self.rank[bytes([b])] for b in self.bytes_of[token]]
            while len(parts) > 2:
                ranks = [self.merged(a, b) for a, b in zip(parts, parts[1:])]
                at = min((r, i) for i, r in enumerate(ranks) if r is not None)[1]
                parts[at:at + 2] = [ranks[at]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def merged(self, left: int, right: int) -> int | None:
        return self.rank.get(self.bytes_of[left] + self.bytes_of[right])

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that touch one border of ``token`` while it is built, each with the rank that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            halves = self.split(token)
            known = [(token, float("inf"))]
            if halves:
                known += [(part, min(ends, token)) for part, ends in self.edge(halves[side], side)]
            self.edges[side][token] = known
        return known

    def stable(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        A merge across the border happens if both tokens at it are there when
        its rank comes up. At equal ranks the leftmost merge goes first.
        """
        pair = left << 32 | right
        if pair not in self.stable_pairs:
            if len(self.stable_pairs) > KEPT_STATES:
                self.stable_pairs.clear()
            self.stable_pairs[pair] = self.stays_apart(left, right)
        return self.stable_pairs[pair]

    def stays_apart(self, left: int, right: int) -> bool:
        rank_of, bytes_of = self.rank.get, self.bytes_of
        for a, a_ends in self.edge(left, 1):
            start = bytes_of[a]
            for b, b_ends in self.edge(right, 0):
                rank = rank_of(start + bytes_of[b])
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True


class Encoder:
    """The transducer over a vocabulary.

    A state is a tuple of threads (bytes read of a possible token, the token
    before it), oldest first; the last thread starts at the current position.
    Its token is the one that ends there if the text is cut. When only this
    thread is left, no token under way can change the ones before it, and
    they can be emitted; this is tried once ``LOOKAHEAD`` bytes wait.
    """

    START = ((b"", None),)

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.reset()

    def reset(self) -> None:
        self.steps: dict[int, int] = {}  # 256 * state + byte: the next state
        self.threads = [self.START]
        self.number = {self.START: 0}
        self.ended: list[int | None] = [None]

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        vocabulary, alive, ended, last = self.vocabulary, [], None, bytes([byte])
        beginnings, rank = vocabulary.beginnings, vocabulary.rank
        for read, before in self.threads[state]:
            read = beginnings.get(read + last)
            if read is None:
                continue
            alive.append((read, before))
            if ended is None and (token := rank.get(read)) is not None:
                if before is None or vocabulary.stable(before, token):
                    ended = token
        following = (*alive, (b"", ended))
        number = self.number.setdefault(following, len(self.threads))
        if number == len(self.threads):
            self.threads.append(following)
            self.ended.append(ended)
        self.steps[state * 256 + byte] = number
        return number

    def piece(self, data: bytes) -> tuple[int, ...]:
        """Tokens of one match of the split pattern."""
        if len(self.threads) > KEPT_STATES:
            self.reset()
        state, tokens, passed, next_state = 0, [], [], self.steps.get
        for byte in data:
            state = next_state(state * 256 + byte) or self.step(state, byte)
            passed.append(state)
            if len(passed) >= LOOKAHEAD and len(self.threads[state]) == 1:
                tokens += self.settled(passed)
                passed = []
        return (*tokens, *self.settled(passed))

    def settled(self, passed: list[int]) -> list[int]:
        """The tokens that cover the bytes read in the states ``passed``, found from the last one back."""
        found, at, bytes_of, ended = [], len(passed), self.vocabulary.bytes_of, self.ended
        while at:
            found.append(token := ended[passed[at - 1]])
            at -= len(bytes_of[token])
        return found[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text."""
        pieces = self.pieces(text or "")
        found = list(map(self.known.get, pieces))
        if None in found:
            for at, piece in enumerate(pieces):
                if found[at] is None:
                    found[at] = self.known.get(piece) or self.older.pop(piece, None) or self.piece(piece.encode())
                    if len(piece) <= LOOKAHEAD:
                        self.known[piece] = found[at]
                        if len(self.known) >= KEPT_PIECES:  # pieces not met again by the next time are forgotten
                            self.older, self.known = self.known, {}
        return list(chain.from_iterable(found))


def decode_stream(vocabulary: Vocabulary, ids: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text of each chunk of ids as soon as its characters are complete.

    Characters may be spread over tokens and chunks; bytes that are not UTF-8
    become U+FFFD.
    """
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in ids:
        yield characters.decode(b"".join(map(vocabulary.bytes_of.__getitem__, chunk)))
    yield characters.decode(b"", final=True)


_kept: dict[bytes, tuple[Encoder, threading.Timer]] = {}  # of this Python worker


def _forget() -> None:
    _kept.clear()
    gc.collect()
    give_back_memory()


@contextmanager
def _worker_encoder(rank_file: bytes) -> Iterator[Encoder]:
    """The encoder of this worker, with what it learned in earlier tasks.

    Spark keeps workers for other jobs. So the encoder's memory is given back
    as soon as no task has followed for ``IDLE_SECONDS``.
    """
    encoder, waiting = _kept.pop(rank_file, None) or (Encoder(Vocabulary(rank_file)), None)
    if waiting:
        waiting.cancel()
    try:
        yield encoder
    finally:
        waiting = threading.Timer(IDLE_SECONDS, _forget)
        waiting.daemon = True
        _kept[rank_file] = encoder, waiting
        waiting.start()


def with_ids(docs: DataFrame, rank_file: str, column: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in a new array column (replacing one of that name).

    With ``decoded``, a column of that name holds the text decoded from the ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(open(rank_file, "rb").read())
    added = [T.StructField(column, T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    docs = docs.drop(*[field.name for field in added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _worker_encoder(ranks.value) as encoder:
            for batch in frugal(batches):
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.slice(start, TEXTS_AT_ONCE)
                    each = [encoder.encode(text.as_py()) for text in part.column("text")]
                    columns = [*part.columns, pa.array(each, pa.list_(pa.int32()))]
                    if decoded:
                        columns.append(pa.array(["".join(decode_stream(encoder.vocabulary, (ids,))) for ids in each], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *(field.name for field in added)])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def with_text(encoded: DataFrame, rank_file: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids spell (null ids: empty)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(open(rank_file, "rb").read())

    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _worker_encoder(ranks.value) as encoder:
            vocabulary = encoder.vocabulary
            for each in columns:
                yield each.map(lambda found: "".join(decode_stream(vocabulary, () if found is None else (found.tolist(),))))

    return encoded.withColumn(column, decode(ids))


def encoded_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document its number of tokens, a digest of the ids and one of the text decoded from them."""
    encoded = with_ids(docs.select("doc_id", "text"), rank_file, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return encoded_digests(table(spark, folder, "documents"), rank_path(tokenizer_folder))


def rank_path(tokenizer_folder: str | None = None) -> str:
    """The rank file in ``tokenizer_folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
