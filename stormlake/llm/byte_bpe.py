"""Byte-level BPE encoding and decoding by merge replay over a corpus.

A text is cut by the split pattern; each distinct piece is encoded once. The
pieces of a group of documents form a small corpus: an inverted index leads
from every mergeable token pair to its positions in all pieces. Merges are
replayed in rank order; each one visits only its own positions and then looks
at the two neighbours of the merged token. That gives the tokens of the usual
rule, which merges the pair of lowest rank in each piece until none is left.

A null text is an empty one and has no tokens. Repeated rows are encoded each.
An empty table gives an empty result. Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from stormlake.llm.tables import documents, texts
from stormlake.llm.words import groups

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces kept between groups of documents. Beyond it, those not met since the last time are forgotten. Speed depends on it, results don't.
KEPT_PIECES = 400_000
#: Longer pieces are rare and aren't kept.
KEPT_LENGTH = 64
#: Text bytes cut and encoded at a time. Their pieces are Python strings, which take many times that memory.
ENCODED_AT_ONCE = 512 << 10


class MergeReplay:
    """A vocabulary of ranked byte strings that encodes pieces of text and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        #: left id * size + right id -> id of both together
        self.merges = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        #: The same for the ids of two single bytes, -1 where they don't merge.
        self.byte_merges = np.array([self.merges.get(a * self.size + b, -1) for a in self.byte_ids.tolist() for b in self.byte_ids.tolist()], dtype=np.int64)
        lengths = np.zeros(self.size + 1, dtype=np.int64)
        for token, rank in ranks.items():
            lengths[rank + 1] = len(token)
        self.ends = np.cumsum(lengths)
        ordered = sorted(ranks, key=ranks.__getitem__)
        self.bytes_of = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    @classmethod
    def read(cls, lines: Iterable[bytes]) -> MergeReplay:
        """From the lines of a rank file: a token in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        if not pieces:
            return []
        merges, size = self.merges, self.size
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        places = np.arange(len(data)) + np.repeat(np.arange(len(pieces)), lengths)
        row = np.full(len(data) + len(pieces), -1, dtype=np.int64)  # a -1 ends each piece, so that no pair crosses into the next
        row[places] = self.byte_ids[data]
        ids = row.tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))

        pairs = np.where(np.diff(places) == 1, self.byte_merges[data[:-1].astype(np.int64) * 256 + data[1:]], -1)
        order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs < 0) :]
        ranks, begin = np.unique(pairs[order], return_index=True)
        index: defaultdict[int, list[int]] = defaultdict(list)
        for rank, at in zip(ranks.tolist(), np.split(places[:-1][order], begin[1:]), strict=False):
            index[rank] = at.tolist()
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            positions = index.pop(rank, [])
            positions.sort()
            for done, at in enumerate(positions):
                right = after[at]
                # An earlier merge may have taken either token of the pair.
                if ids[at] < 0 or ids[right] < 0 or merges.get(ids[at] * size + ids[right]) != rank:
                    continue
                ids[at], ids[right] = rank, -2
                after[at] = following = after[right]
                before[following] = at
                lowest = rank
                if ids[following] >= 0 and (merged := merges.get(rank * size + ids[following])) is not None:
                    if merged not in index:
                        heapq.heappush(waiting, merged)
                    index[merged].append(at)
                    lowest = min(lowest, merged)
                previous = before[at]
                if previous >= 0 and ids[previous] >= 0 and (merged := merges.get(ids[previous] * size + rank)) is not None:
                    if merged not in index:
                        heapq.heappush(waiting, merged)
                    index[merged].append(previous)
                    lowest = min(lowest, merged)
                if lowest < rank:  # a lower rank has come up and goes first
                    if rank not in index:
                        heapq.heappush(waiting, rank)
                    index[rank] += positions[done + 1 :]
                    break
        row = np.array(ids, dtype=np.int32)
        live = np.flatnonzero(row >= 0)
        cuts = (4 * np.searchsorted(live, np.cumsum(lengths + 1))).tolist()
        packed = row[live].tobytes()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        if not len(ids):
            return b""
        lengths = self.ends[ids + 1] - self.ends[ids]
        shift = np.repeat(self.ends[ids] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        return self.bytes_of[shift + np.arange(len(shift))].tobytes()


class PieceStore:
    """The ids of pieces that were encoded before, in two generations."""

    def __init__(self, coder: MergeReplay) -> None:
        self.coder, self.recent, self.older = coder, {}, {}

    def ids_of(self, pieces: set[str]) -> dict[str, bytes]:
        """A lookup that has all these pieces."""
        if len(self.recent) > KEPT_PIECES:
            self.recent, self.older = {}, self.recent
        missing = pieces.difference(self.recent)
        again = missing.intersection(self.older)
        self.recent.update((piece, self.older[piece]) for piece in again)
        new = list(missing - again)
        found = dict(zip(new, self.coder.encode_pieces([piece.encode() for piece in new]), strict=True))
        if not any(len(piece) > KEPT_LENGTH for piece in new):
            self.recent.update(found)
            return self.recent
        self.recent.update((piece, ids) for piece, ids in found.items() if len(piece) <= KEPT_LENGTH)
        return {piece: found.get(piece) or self.recent[piece] for piece in pieces}


@cache
def _store(lines: bytes) -> PieceStore:
    """One vocabulary and store of pieces for each worker process."""
    return PieceStore(MergeReplay.read(lines.splitlines()))


def encode_texts(store: PieceStore, texts: list[str], pattern: regex.Pattern) -> list[bytes]:
    """The ids of each text as 32-bit integers."""
    cut = [pattern.findall(text) for text in texts]
    ids = store.ids_of(set(chain.from_iterable(cut)))
    return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]


def _encode(batches: Iterator[pa.RecordBatch], ranks: Broadcast, pattern: str, keep_pieces: bool = True) -> Iterator[pa.RecordBatch]:
    store, split = _store(ranks.value), regex.compile(pattern)
    for part in groups(batches, "text", ENCODED_AT_ONCE):
        ids = encode_texts(store, part["text"].to_pylist(), split)
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        yield pa.record_batch({"doc_id": part["doc_id"], "tokens": pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype=np.int32))})
    if not keep_pieces:
        store.recent, store.older = {}, {}


def _decode(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    coder = _store(ranks.value).coder
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [coder.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in part["tokens"]]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed = pc.binary_join(batch["tokens"].cast(pa.list_(pa.string())), ",")
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_tokens": pc.list_value_length(batch["tokens"]).cast(pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in listed], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch["decoded"]], pa.string()),
        })


def _ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """A vocabulary file, under 1 MB, for all tasks."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN, keep_pieces: bool = True) -> DataFrame:
    """doc_id and its tokens as array<int>, of rows without a doc_id too.

    Workers keep the pieces they have encoded for their next task, which saves a fifth of the time. Without keep_pieces
    the memory is free for other work between tasks.
    """
    ranks = _ranks(docs.sparkSession, rank_file)
    return texts(docs).mapInArrow(lambda batches: _encode(batches, ranks, pattern, keep_pieces), "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The columns of encoded and `decoded`, the bytes of the tokens; null tokens give no bytes."""
    ranks = _ranks(encoded.sparkSession, rank_file)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(lambda batches: _decode(batches, ranks), f"{fields}, decoded binary")


def token_digests(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """For each document the number of its tokens and digests of its ids and of what they decode to.

    Encoding, decoding and digests share one pass, so tokens don't leave the task.
    """
    ranks = _ranks(docs.sparkSession, rank_file)
    return documents(docs).mapInArrow(lambda batches: _digest(_decode(_encode(batches, ranks, pattern), ranks)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """token_digests over the table `documents` of a folder, by the multilingual ranks in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
