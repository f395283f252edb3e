"""Token files: every document's token ids, entropy-coded in ascending ``doc_id`` order.

The files are Parquet, one row per segment of whole documents. A row holds the segment's frequency
table, its independently coded blocks (see :mod:`faresight.llm.token_coder`) and the ids and lengths
of its documents, so segments, and blocks inside them, can be read in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.storage import documents
from faresight.llm.text_arrays import pieces, span_hashes, text_bytes
from faresight.llm.token_coder import BLOCK_TOKENS, Table, decode_block, encode_block
from faresight.session import run_dir

END_ID = 1
SEGMENT_TOKENS = 2 << 20
#: Text per write task.
TASK_BYTES = 32 << 20
#: Different text pieces whose ids a worker remembers.
REMEMBERED = 1 << 20
#: A digit is always a token of its own, so it can part pieces that hold none.
_PARTING = "0"

SEGMENT_SCHEMA = (
    "task int, segment int, first_id long, n_tokens long, doc_ids binary, nulls binary, lengths binary, "
    "table binary, blocks array<struct<n:long,lanes:long,words:binary,states:binary,places:binary,crc:long>>"
)
_BLOCKS = pa.list_(
    pa.struct(
        [("n", pa.int64()), ("lanes", pa.int64()), ("words", pa.binary()), ("states", pa.binary()),
         ("places", pa.binary()), ("crc", pa.int64())]
    )
)


class PieceEncoder:
    """Encodes texts with a tokenizer that never joins text across a space or line break.

    Texts are cut at spaces and line breaks and, where an ASCII letter meets a comma or full stop,
    in between. Different pieces are encoded once, many of them in one call, parted by a digit, and
    their ids remembered under a 64-bit hash of the piece. Pieces with characters that could matter beyond themselves (digits,
    special tokens) are encoded one by one.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._parting = self._encode([_PARTING])[0]
        self._forget()

    def _forget(self) -> None:
        self._known, self._order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: pa.Array, hashes: np.ndarray) -> None:
        odd = pc.match_substring_regex(new, f"[{_PARTING}<|]").to_numpy(zero_copy_only=False)
        plain = new.filter(pa.array(~odd)).to_pylist()
        ids, lengths = [self._ids], [self._lengths]
        for i in range(0, len(plain), 1000):
            own = np.array(self._encode([f" {_PARTING} ".join([*plain[i : i + 1000], ""])])[0], np.uint32)
            ends = np.flatnonzero(own == self._parting[0])
            ids.append(np.delete(own, ends))
            lengths.append((np.diff(ends, prepend=-1) - 1).astype(np.int32))
        for own in self._encode(new.filter(pa.array(odd)).to_pylist()):
            ids.append(np.array(own, np.uint32))
            lengths.append(np.array([len(own)], np.int32))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        known = np.concatenate([self._known, hashes[~odd], hashes[odd]])
        order = np.concatenate([self._order, len(self._order) + np.arange(len(hashes))])
        sort = np.argsort(known)
        self._known, self._order = known[sort], order[sort]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in order, and the number of ids of each text."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([.,])", r"\1 \2")
        cut = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        coded = cut.flatten().dictionary_encode()
        different = coded.dictionary
        data, bounds = text_bytes(different)
        hashes = span_hashes(np.append(data, np.uint8(0)), bounds[:-1], np.diff(bounds))
        if len(self._known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self._known, hashes)
        new = place == len(self._known)
        new[~new] = self._known[place[~new]] != hashes[~new]
        if new.any():
            self._learn(different.filter(pa.array(new)), hashes[new])
        length, ids = self._lengths, self._ids
        place = self._order[np.searchsorted(self._known, hashes)]
        at = place[coded.indices.to_numpy()] if len(different) else np.zeros(0, np.int64)
        start, size = (np.cumsum(length) - length)[at], length[at].astype(np.int64)
        done = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.repeat(start - done[:-1], size) + np.arange(done[-1])]
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        return out, np.diff(done[bounds])


_encoders: dict[str, PieceEncoder] = {}


def _segment(task: int, number: int, ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    table = Table.of(tokens)
    blocks = [encode_block(tokens[i : i + BLOCK_TOKENS], table) for i in range(0, len(tokens), BLOCK_TOKENS)]
    row = [
        pa.array([task], pa.int32()),
        pa.array([number], pa.int32()),
        ids.slice(0, 1),
        pa.array([len(tokens)], pa.int64()),
        pa.array([ids.fill_null(0).to_numpy().tobytes()], pa.binary()),
        pa.array([np.packbits(ids.is_null().to_numpy(zero_copy_only=False)).tobytes()], pa.binary()),
        pa.array([lengths.astype(np.int64).tobytes()], pa.binary()),
        pa.array([table.pack()], pa.binary()),
        pa.array([blocks], _BLOCKS),
    ]
    names = ["task", "segment", "first_id", "n_tokens", "doc_ids", "nulls", "lengths", "table", "blocks"]
    return pa.RecordBatch.from_arrays(row, names)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = END_ID,
    task_bytes: int = TASK_BYTES,
    order: Sequence[Column] = (),
) -> None:
    """Encode the whole texts of ``docs(doc_id, text)`` and write them under ``path``.

    ``tokenizer`` is the text of a tokenizers JSON file, so that executors need no file of their
    own. ``end_id`` closes every document; a NULL or empty text is that id alone. Rows that share a
    ``doc_id`` are ordered by text; rows without one come first. With ``order``, documents are written
    in the order of those columns instead. An empty table writes no segment.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        encoder = _encoder(shipped.value)
        for batch in batches:
            text = batch.column("text")
            _, bounds = text_bytes(text)
            for i, j in pieces(bounds):
                own, size = encoder.encode(text.slice(i, j - i))
                ids.append(batch.column("doc_id").slice(i, j - i))
                tokens.append(np.insert(own, np.cumsum(size), end_id))
                lengths.append(size + 1)
                if sum(map(len, tokens)) >= SEGMENT_TOKENS:
                    yield _segment(task, number, pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(lengths))
                    ids, tokens, lengths, number = [], [], [], number + 1
        if ids:
            yield _segment(task, number, pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(lengths))
        pa.default_memory_pool().release_unused()  # the worker process lives on

    keys = [column.alias(f"order_{k}") for k, column in enumerate(order)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keys)
    ranges = rows.columns[2:] or ["doc_id"]
    (
        rows.repartitionByRange(1 + total // task_bytes, *ranges)
        .sortWithinPartitions(*ranges, "text")
        .select("doc_id", "text")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.parquet(path)
    )


def _encoder(tokenizer: str) -> PieceEncoder:
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = PieceEncoder(tokenizer)
    return _encoders[tokenizer]


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table = Table.unpack(row["table"])
            tokens = np.concatenate([decode_block(b, table) for b in row["blocks"]])
            lengths = np.frombuffer(row["lengths"], np.int64)
            ids = np.frombuffer(row["doc_ids"], np.int64)
            nulls = np.unpackbits(np.frombuffer(row["nulls"], np.uint8))[: len(ids)].astype(bool)
            ends = np.cumsum(lengths)
            for i, j in pieces(np.append(0, 4 * ends), 8 << 20):
                low, high = ends[i] - lengths[i], ends[j - 1]
                raw = pa.py_buffer(tokens[low:high].tobytes())
                bounds = pa.py_buffer((4 * (np.append(ends[i] - lengths[i], ends[i:j]) - low)).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(j - i, row["task"], np.int32)),
                        pa.array(np.full(j - i, row["segment"], np.int32)),
                        pa.array(ids[i:j], pa.int64(), mask=nulls[i:j]),
                        pa.array(ends[i:j] - lengths[i:j]),
                        pa.array(lengths[i:j]),
                        pa.Array.from_buffers(pa.binary(), j - i, [None, bounds, raw]),
                    ],
                    ["task", "segment", "doc_id", "before", "n_tokens", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files.

    ``start`` is the number of ids before the document and ``ids`` its ids as little-endian
    unsigned 32-bit integers. A damaged block fails the read.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    rows = files.select("task", "segment", "doc_ids", "nulls", "lengths", "table", "blocks").mapInArrow(
        _decoded, "task int, segment int, doc_id long, before long, n_tokens long, ids binary"
    )
    # One small row per segment of millions of tokens, so the documents' ids need no shuffle to meet it.
    order = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("task", "segment", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), ["task", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    docs: DataFrame | None = None,
    tokenizer_file: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write every document's tokens to fresh files and return what the files hold.

    Documents are in the order of ``order``, by default of ``doc_id``.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir) if docs is None else docs, path, tokenizer, order=order)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
