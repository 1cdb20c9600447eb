"""Token-id files: fixed-length sequences in Arrow's file format, for random access without copying.

All documents, in ascending order of id, form one stream of token ids with an end mark after each
document. The stream is cut into sequences of equal length; a file holds consecutive sequences as
fixed-size lists, with a mask that is false where the last sequence of a file is padded.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultframe.llm.pieces import PieceTable, encode_texts
from vaultframe.llm.text_arrays import text_slices

INDEX = "part int, file string, doc_id long, first long, n_tokens long"
CHECKSUMS = "part int, doc_id long, first long, n_tokens long, ids_crc32 long"
#: Sequences in one record batch of a file.
BATCH_SEQUENCES = 256


class PieceEncoder:
    """Ids of pieces from the tokenizers library, many pieces a call."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task; Spark runs the tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        """Pieces that start with a space and hold one word stay apart when joined, so they go in one text."""
        out: list[list[int]] = [[] for _ in pieces]
        words = [i for i, p in enumerate(pieces) if p[0] == " " and p[1:].isalpha()]
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            joined = self.tokenizer.encode("".join(pieces[i] for i in part), add_special_tokens=False)
            for token, word in zip(joined.ids, joined.word_ids, strict=True):
                out[part[word]].append(token)
        rest = [i for i, ids in enumerate(out) if not ids]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = encoding.ids
        return out


@cache
def _encoder(path: str) -> tuple[PieceTable, dict[str, int]]:
    encoder = PieceEncoder(path)
    return PieceTable(encoder), encoder.special


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names, such as file:/shared/x or hdfs://host/x."""
    scheme, colon, rest = folder.partition(":")
    if colon and not rest.startswith("//"):
        folder = f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(folder)


class _SequenceWriter:
    """Writes a stream of ids as sequences of `length`; `count` ids were taken so far."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self.length, self.dtype, self.count = length, dtype, 0
        item = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.count += len(ids)
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            ids = np.concatenate(self.waiting)
            full = len(ids) // (self.length * BATCH_SEQUENCES) * self.length * BATCH_SEQUENCES
            for at in range(0, full, self.length * BATCH_SEQUENCES):
                self._write(ids[at : at + self.length * BATCH_SEQUENCES], 0)
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, padding: int) -> None:
        mask = np.ones(len(ids) + padding, dtype=bool)
        mask[len(ids) :] = False
        ids = np.concatenate([ids, np.zeros(padding, dtype=self.dtype)]) if padding else ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(ids, -len(ids) % self.length)
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, length: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and write all ids, in ascending order of document id, below `folder`.

    `folder` must be one that all executors share. A null or empty text has the end mark alone.
    Documents with a null id come first; those that share an id follow one another. A task that
    runs twice writes two files, and only the one of the attempt that Spark keeps is in the index.

    Returns the index: part (files are in this order), file, doc_id, first (offset in the file's
    stream) and n_tokens. Evaluating it writes the files, so store it before using it twice.
    """
    dtype = np.dtype(np.uint16)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, special = _encoder(tokenizer_path)
        part, name = TaskContext.get().partitionId(), ""
        store, base = _open_folder(folder)
        sink = writer = None
        for batch in batches:
            for first, end, content, offsets in text_slices(batch.column(1)):
                if writer is None:
                    name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
                    store.create_dir(base, recursive=True)
                    sink = store.open_output_stream(posixpath.join(base, name))
                    writer = _SequenceWriter(sink, length, dtype)
                data = content.tobytes()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                starts, sizes = [], []
                for ids in encode_texts(texts, table, special, keep_spaces=True):
                    starts.append(writer.count)
                    sizes.append(len(ids) + 1)
                    writer.add(np.append(ids, dtype.type(end_id)))
                n = end - first
                yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.array([name] * n), batch.column(0)[first:end], pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], ["part", "file", "doc_id", "first", "n_tokens"])
        if writer is not None:
            writer.close()
            sink.close()

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)


class TokenFile:
    """Random access to the stream of ids in one file; local files are mapped, not read."""

    def __init__(self, folder: str, name: str):
        store, base = _open_folder(folder)
        path = posixpath.join(base, name)
        self.source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.at, self.ids = -1, np.zeros(0, dtype=np.uint16)

    def ids_between(self, first: int, end: int) -> np.ndarray:
        """Ids first .. end - 1 of the file's stream."""
        step = self.length * BATCH_SEQUENCES
        runs = []
        while first < end:
            if self.at != first // step:
                self.at = first // step
                self.ids = self.reader.get_batch(self.at).column(0).flatten().to_numpy()
            until = min(end, (self.at + 1) * step)
            runs.append(self.ids[first - self.at * step : until - self.at * step])
            first = until
        return runs[0] if len(runs) == 1 else np.concatenate(runs) if runs else self.ids[:0]


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from the files: part, doc_id, first, n_tokens and ids_crc32.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, None
        for batch in batches:
            sums = []
            for file, first, size in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4)), strict=True):
                if file != name:
                    opened, name = TokenFile(folder, file), file
                sums.append(zlib.crc32(opened.ids_between(first, first + size).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 2, 3, 4)), pa.array(sums, pa.int64())], ["part", "doc_id", "first", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, CHECKSUMS)


def with_stream_start(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add start: the number of ids in the whole stream before each document. One row a file is summed up."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "part").withColumn("start", F.col("base") + F.col("first")).drop("base")
