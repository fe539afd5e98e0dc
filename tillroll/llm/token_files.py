"""Token ids of whole corpora in compact binary files, and reading them back.

Documents are sorted by id across all files. A file is a row of blocks; a block holds the ids of whole
documents, coded by itself with a checksum, so any block can be read without the others. The manifest, a
small table with a row per block, says where each lies and how many ids stand before it.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bpe import pack_ids
from tillroll.llm.pieces import TextEncoder, ragged_take
from tillroll.llm.range_coder import BLOCK_IDS, compress, decompress
from tillroll.llm.shared import Ranges, create_file, work_folder, written
from tillroll.llm.words import slices

_SIZES = struct.Struct("<II")  # documents, bytes of their compressed ids and lengths
JOINED = 100  # pieces encoded as one text
TASK_BLOCKS = 2  # read by one task
NO_ID = -(2**63)  # stands for a NULL doc_id
_MANIFEST = "file string, part int, block int, position long, length long, n_ids long"


@lru_cache(1)
def library_encoder(tokenizer: str) -> TextEncoder:
    """Encode with the ``tokenizers`` library and the vocabulary file ``tokenizer``, which drops white space.

    A Python worker keeps it, with the pieces it knows, for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    model.no_truncation()
    model.no_padding()

    mark = model.encode("\x01", add_special_tokens=False).ids
    suffix = getattr(model.model, "end_of_word_suffix", None)
    last = np.zeros(model.get_vocab_size() + 1, bool)  # tokens that end a word
    last[[i for token, i in model.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in model.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts

    def joined(pieces: pa.Array, between: str) -> np.ndarray:
        """The ids of all pieces, JOINED of them in one text, which takes up to half the time."""
        bounds = pa.array([*range(0, len(pieces), JOINED), len(pieces)], pa.int32())
        return encode_texts(pc.binary_join(pa.ListArray.from_arrays(bounds, pieces), pa.scalar(between, pieces.type)))[0]

    def encode_mixed(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with a word between them whose id no other text has."""
        between, end = pa.scalar(" ", pieces.type), pa.scalar("\x01", pieces.type)
        ids = joined(pc.binary_join_element_wise(pieces, end, between), " ")
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(ends) != len(pieces):  # a piece has such a character itself
            return encode_texts(pieces)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode_words(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of letters alone are single words, whose last tokens show where each ends."""
        ids = joined(pieces, " ")
        ends = np.flatnonzero(last[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(pieces) else encode_mixed(pieces)

    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        letters = pc.utf8_is_alpha(pieces)
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        (a, a_counts), (b, b_counts) = encode_words(pieces.filter(letters)), encode_mixed(pieces.filter(pc.invert(letters)))
        ids, counts = np.concatenate([a, b]), np.concatenate([a_counts, b_counts])
        back = np.argsort(order)
        return ragged_take(ids, (np.cumsum(counts) - counts)[back], counts[back]), counts[back]

    return TextEncoder(encode)


def pack_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A block of documents, each with at least one id."""
    table = zlib.compress(np.concatenate([doc_ids, counts]).astype("<i8").tobytes(), 1)
    return _SIZES.pack(len(doc_ids), len(table)) + table + compress(ids)


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of token ids, and all token ids."""
    documents, size = _SIZES.unpack_from(block)
    end = _SIZES.size + size
    doc_ids, counts = np.frombuffer(zlib.decompress(block[_SIZES.size : end]), "<i8").reshape(2, documents)
    return doc_ids, counts, decompress(block[end:])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``.

    Returns the manifest. NULL and empty texts have the end id alone; documents without an id come first, and
    rows with the same id stand side by side in any order. Files go to the shared folder.
    """
    folder = work_folder(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        waiting, size, rows = [], 0, []
        name, file = None, None
        for piece in _ended(slices(batches)):
            if piece is not None:
                ids, bounds = encoder.encode(piece.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                doc_ids = piece.column("doc_id").fill_null(NO_ID).to_numpy()
                waiting.append((doc_ids, np.diff(bounds) + 1, ids))
                size += len(ids)
            if waiting and (piece is None or size >= BLOCK_IDS * 3 // 4):
                if file is None:
                    name, file = create_file(folder, ".ids")
                block = pack_block(*(np.concatenate(x) for x in zip(*waiting)))
                rows.append((name, part, len(rows), file.tell(), len(block), size))
                file.write(block)
                waiting, size = [], 0
        if rows:
            file.close()
            columns = [pa.array(x) for x in zip(*rows)]
            columns[1:3] = [c.cast(pa.int32()) for c in columns[1:3]]
            yield pa.record_batch(columns, ["file", "part", "block", "position", "length", "n_ids"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = written(rows.mapInArrow(write, _MANIFEST), "manifest")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))  # a row per file
    before = F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.withColumn("_within", within).join(parts.select("part", before.alias("_before")), "part")
    return starts.select("file", "part", "block", "position", "length", "n_ids", (F.col("_before") + F.col("_within")).alias("start"))


def _ended(parts: Iterator) -> Iterator:
    yield from parts
    yield None


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the blocks in ``manifest``: ``doc_id``, ``start`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers, ``start`` counts the ids of all documents
    before. Select rows of the manifest to read a part of the corpus.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Ranges()
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, counts, ids = unpack_block(files.read(row["file"], row["position"], row["length"]))
                bounds = np.concatenate([[0], np.cumsum(counts)])
                columns = [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["start"] + bounds[:-1]), pack_ids(ids, bounds)]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])
        files.close()

    tasks = math.ceil(manifest.count() / TASK_BLOCKS) or 1  # blocks are small to move and long to decode
    spread = manifest.select("file", "position", "length", "start").repartition(tasks, "file", "position")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
