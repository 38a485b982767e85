"""Token ids in binary files: frequency-ranked ids in a byte-aligned code of variable length.

Documents are written in ascending doc_id order. A file is a row of blocks; each
numbers its ids by frequency, so that the commonest take one byte. The lengths
of four codes share one control byte, and all control bytes stand before the
codes: a reader looks the lengths up in a table and gathers the codes without a
loop over ids.

A block is the byte length of its five parts, as 64-bit integers, and then
them: doc_ids (64 bits each), ids per document (64 bits), the ids in order of
frequency (32 bits), the control bytes and the codes. All integers are
little-endian.

A null or empty text is only the end id. Rows without a doc_id are left out,
rows that repeat one are written each. An empty table gives no files.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormlake.llm.shared_files import new_file, open_file
from stormlake.llm.tables import documents, partitions
from stormlake.llm.words import FOLDED, PLAIN, groups, hash_words, mix, spread, text_buffers, word_bounds
from stormlake.session import run_folder

END_ID = 2
#: A block is closed when it holds this many ids; documents aren't cut.
BLOCK_IDS = 2 << 20
#: Words whose ids a worker keeps; beyond it, only those of the texts at hand stay.
KEPT_WORDS = 1_500_000
#: Longer words are encoded anew each time.
KEPT_LENGTH = 64
#: Signs that always are tokens of their own after a letter or digit.
TAIL = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: For each control byte the lengths of its four codes.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def _table(signs: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(signs)] = True
    return out


_TAIL, _ALPHANUMERIC = _table(TAIL), _table((string.ascii_letters + string.digits).encode())


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of some texts, closing signs being words of their own, and each text's first word."""
    starts, ends = word_bounds(data, offsets, PLAIN)
    # The last byte at or before each place that isn't a closing sign.
    body = np.maximum.accumulate(np.where(_TAIL[data], np.int32(-1), np.arange(len(data), dtype=np.int32)))
    cut = body[ends - 1] + 1
    last, before = data[cut - 1], data[np.maximum(cut - 2, 0)]
    # Letters or digits of ASCII, and the letters from À to ÿ.
    signed = (cut > starts) & (cut < ends) & (_ALPHANUMERIC[last] | (before == 0xC3) & (last != 0x97) & (last != 0xB7))
    place = np.arange(len(starts)) + np.cumsum(signed) - signed
    begin, end = np.empty((2, len(starts) + int(signed.sum())), dtype=np.int64)
    begin[place], end[place] = starts, np.where(signed, cut, ends)
    begin[place[signed] + 1], end[place[signed] + 1] = cut[signed], ends[signed]
    return begin, end, np.searchsorted(begin, offsets)


class WordEncoder:
    """A tokenizer that drops white space, applied to each distinct word once.

    No token spans white space, so the ids of a text are those of its words. Words are told apart by 64-bit hashes.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        #: Hashes of known words, ascending, and where in `ids` those of each are.
        self.words = np.zeros(0, dtype=np.uint64)
        self.begin, self.length = np.zeros((2, 0), dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by their hashes."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        begin = np.cumsum(length) - length + len(self.ids)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(length.sum()))))
        order = np.argsort(hashes)
        at = np.searchsorted(self.words, hashes[order])
        self.words, self.begin, self.length = (np.insert(old, at, new[order]) for old, new in ((self.words, hashes), (self.begin, begin), (self.length, length)))

    def _keep(self, known: np.ndarray) -> None:
        """Forget all words but those in `known`, which are places in `words`."""
        length = self.length[known]
        self.ids = self.ids[spread(self.begin[known], length)]
        self.words, self.begin, self.length = self.words[known], np.cumsum(length) - length, length

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts data[offsets[i]:offsets[i + 1]], one after the other, and the number of each."""
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        begin, end, first = _units(data, offsets)
        hashes = hash_words(data, begin, end, FOLDED.fold)
        # Some capitals don't combine with an accent after them as the small letter does, so they count as they are.
        accents = np.flatnonzero((data == 0xCC) | (data == 0xCD))
        if len(accents):
            accented = np.unique(np.searchsorted(begin, accents, side="right") - 1)
            hashes[accented] = mix(hash_words(data, begin[accented], end[accented], PLAIN.fold), 1)
        code, distinct = pd.factorize(hashes)
        known = np.searchsorted(self.words, distinct)
        new = np.flatnonzero(self.words[np.minimum(known, len(self.words) - 1)] != distinct) if len(self.words) else np.arange(len(distinct))
        if len(new):
            example = np.zeros(len(distinct), dtype=np.int64)
            example[code[::-1]] = np.arange(len(code))[::-1]
            text = data.tobytes()
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(begin[example[new]].tolist(), end[example[new]].tolist(), strict=True)])
            known = np.searchsorted(self.words, distinct)
        length = self.length[known][code]
        ids = self.ids[spread(self.begin[known][code], length)]
        total = np.concatenate(([0], np.cumsum(length)))
        long = np.unique(code[end - begin > KEPT_LENGTH])
        if len(self.words) > KEPT_WORDS or len(long):
            stays = np.delete(known, long) if len(self.words) > KEPT_WORDS else np.setdiff1d(np.arange(len(self.words)), known[long])
            self._keep(np.sort(stays))
        return ids, np.diff(total[first])


@cache
def _encoder(definition: str) -> WordEncoder:
    """One tokenizer and store of words for each worker process."""
    return WordEncoder(definition)


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A block of documents; counts are the ids of each."""
    frequency = np.bincount(ids)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    codes = rank[ids]
    size = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    fours = np.zeros(-(-len(size) // 4) * 4, dtype=np.uint8)
    fours[: len(size)] = size
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= size[:, None]
    parts = [doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), by_rank.astype("<u4").tobytes(), control.tobytes(), codes.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()]
    return np.array([len(p) for p in parts], dtype="<i8").tobytes() + b"".join(parts)


def unpack(sizes: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, counts and ids of a block, given the lengths of its parts and what follows them."""
    cuts = np.cumsum(sizes)
    doc_ids, counts = np.frombuffer(data[: cuts[0]], dtype="<i8"), np.frombuffer(data[cuts[0] : cuts[1]], dtype="<i8")
    by_rank = np.frombuffer(data[cuts[1] : cuts[2]], dtype="<u4")
    lengths = LENGTHS[np.frombuffer(data[cuts[2] : cuts[3]], dtype=np.uint8)].ravel()[: counts.sum()]
    codes = np.zeros((len(lengths), 4), dtype=np.uint8)
    codes[np.arange(4, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data[cuts[3] : cuts[4]], dtype=np.uint8)
    return doc_ids, counts, by_rank[codes.view("<u4").ravel()]


def read_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, counts and ids of each block of a file."""
    with open_file(uri) as file:
        while head := file.read(40):
            sizes = np.frombuffer(head, dtype="<i8")
            data = file.read(int(sizes.sum()))
            if len(data) < sizes.sum():
                raise ValueError(f"{uri} ends within a block")
            yield unpack(sizes, data)


def _write(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer.value)
    parts = groups(batches, "text")
    part = next(parts, None)
    if part is None:
        return
    first, total = part["doc_id"][0].as_py(), 0
    with new_file(folder, ".ids") as (uri, out):
        doc_ids, counts, ids, held = [], [], [], 0
        while part is not None:
            encoded, count = encoder.encode(*text_buffers(part["text"]))
            doc_ids.append(part["doc_id"].to_numpy())
            counts.append(count + 1)
            ids.append(np.insert(encoded, np.cumsum(count), end_id))
            held += len(ids[-1])
            part = next(parts, None)
            if held >= BLOCK_IDS or part is None:
                out.write(pack(np.concatenate(doc_ids), np.concatenate(counts), np.concatenate(ids)))
                total += held
                doc_ids, counts, ids, held = [], [], [], 0
    yield pa.record_batch({"path": [uri], "first": pa.array([first], pa.int64()), "ids": pa.array([total], pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents, in doc_id order; returns path, first (doc_id) and ids (their number) of each file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # the definition has a fixed size of a few MB
    ordered = documents(docs).repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(lambda batches: _write(batches, tokenizer, folder, end_id), "path string, first long, ids long")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
            for doc_ids, counts, ids in read_blocks(uri):
                ends = np.cumsum(counts)
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": doc_ids, "start": start + ends - counts, "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})
                start += int(ends[-1])


def summarize_token_files(files: DataFrame) -> DataFrame:
    """Read the files back: for each document its first place among all ids, its number of ids and their crc32."""
    before = F.sum("ids").over(Window.orderBy("first", "path")) - F.col("ids")  # one row for each file
    return files.select("path", before.alias("start")).repartition(partitions(files)).mapInArrow(_summarize, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table `documents` of a folder as token files, by the word tokenizer in TOKENIZER_DIR, and summarize them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(docs, run_folder(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return summarize_token_files(files.checkpoint())
