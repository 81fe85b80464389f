"""Token ids as Arrow files of equal-length sequences, for random access without copying.

Documents follow each other in ascending id; each part file holds the ids of one
range of documents as record batches of fixed-size lists, with a mask that is
false behind the last id.  A small index file beside it says where each document
starts.  Parts are written under a name of their own attempt and then renamed, so
that a task that runs again leaves the same files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import tokenizer_json
from tillroll.llm.common import WordIds, raw_texts, sized_blocks
from tillroll.session import checkpoint_dir

LENGTH = 2048
BATCH = 256


@lru_cache(maxsize=2)
def word_encoder(source: str, end: int | None = None) -> WordIds:
    """Encoder over words between ASCII white space, for tokenizers that drop white space.

    Such a tokenizer never joins letters across white space, so that the ids of
    a text are those of its words, one after another.  One encoder serves all
    tasks of a Python worker.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The white-space word b" " never occurs in a text; it stands for the end of one.
        ids = [[end] if w == b" " else x.ids for w, x in zip(
            words, tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False))]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.int64, int(sizes.sum())), sizes
    return WordIds(encode)


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space and the mark of the text's end.

    A-Z are lower-cased, as the tokenizer does itself; but not where a text may
    spell out a special token, which is matched before that.
    """
    return (text if b"<|" in text else text.lower()).split() + [b" "]


def id_type(source: str) -> pa.DataType:
    """The narrowest unsigned type for the ids of a tokenizer."""
    from tokenizers import Tokenizer
    return pa.uint16() if Tokenizer.from_str(source).get_vocab_size() <= 1 << 16 else pa.uint32()


def _batch(ids: np.ndarray, kind: pa.DataType, length: int) -> pa.RecordBatch:
    """Sequences of ``length`` ids; the last one is filled up with zeros that the mask hides."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, kind.to_pandas_dtype())
    padded[:len(ids)] = ids
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length)],
                           names=["ids", "mask"])


def write(docs: DataFrame, path: str, tokenizer: str, end: int, folder: str | None = None,
          length: int = LENGTH) -> DataFrame:
    """Write the ids of all documents, ``end`` behind each, and return the list of part files.

    The rows (part, ids file, index file, n_docs, n_tokens, start) are one for
    each file; ``start`` counts the ids in the files before.  Rows with equal
    ids are ordered by text, null ids come first and null texts hold ``end`` only.
    """
    spark = docs.sparkSession
    text = tokenizer_json(tokenizer)
    source, kind = spark.sparkContext.broadcast(text), id_type(text)
    base = os.path.join(folder or checkpoint_dir(spark), path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def work(batches):
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(base)
        store.create_dir(root)
        own = f"{root}/.{part:06d}-{uuid.uuid4().hex}"
        encode = word_encoder(source.value, end)
        schema = _batch(np.zeros(0, np.int64), kind, length).schema
        rows, rest, written, sizes_seen = [], np.zeros(0, np.int64), 0, 0
        index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        with store.open_output_stream(f"{own}.ids") as ids_out, store.open_output_stream(f"{own}.index") as index_out, \
                pa.ipc.new_file(ids_out, schema) as ids_file, pa.ipc.new_file(index_out, index_schema) as index_file:
            for block in sized_blocks(batches):
                ids, sizes = encode([words_of(t) for t in raw_texts(block.column(1))])
                starts = written + np.cumsum(sizes) - sizes
                index_file.write_batch(pa.record_batch([block.column(0), pa.array(starts), pa.array(sizes)], schema=index_schema))
                written, sizes_seen = written + len(ids), sizes_seen + len(sizes)
                rest = np.concatenate([rest, ids])
                while len(rest) >= BATCH * length:
                    ids_file.write_batch(_batch(rest[:BATCH * length], kind, length))
                    rest = rest[BATCH * length:]
            if len(rest):
                ids_file.write_batch(_batch(rest, kind, length))
        for ending in ("ids", "index"):
            store.move(f"{own}.{ending}", f"{root}/{part:06d}.{ending}")
        if sizes_seen:
            rows.append((part, sizes_seen, written))
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["part", "n_docs", "n_tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    # One row for each part file comes back.
    listed = sorted(ordered.mapInArrow(work, "part long, n_docs long, n_tokens long").collect())
    start, rows = 0, []
    for part, n_docs, n_tokens in listed:
        rows.append((part, f"{base}/{part:06d}.ids", f"{base}/{part:06d}.index", n_docs, n_tokens, start))
        start += n_tokens
    return spark.createDataFrame(rows, "part long, ids string, index string, n_docs long, n_tokens long, start long")


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow file; a local one is mapped into memory, so that its batches are views and no copies."""
    store, place = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(place) if local else store.open_input_file(place))


def sequence(reader: pa.ipc.RecordBatchFileReader, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a part file, read without the ones before it."""
    batch = reader.get_batch(row // BATCH)
    ids, mask = (batch.column(i)[row % BATCH].values for i in range(2))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its part file.

    ``start`` counts the ids of all documents before; the checksum is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader, index = open_file(row["ids"]), open_file(row["index"])
                held, first, number = np.zeros(0, np.uint32), 0, 0
                for k in range(index.num_record_batches):
                    docs = index.get_batch(k)
                    starts, sizes = (np.asarray(docs.column(i)) for i in (1, 2))
                    last = int(starts[-1] + sizes[-1])
                    more = [held[int(starts[0]) - first:]]
                    have = first + len(held)
                    while have < last:
                        ids = reader.get_batch(number)
                        flat = ids.column(0).flatten().to_numpy()
                        more.append(flat[ids.column(1).flatten().to_numpy(zero_copy_only=False)].astype("<u4"))
                        have, number = have + len(more[-1]), number + 1
                    held, first = np.concatenate(more), int(starts[0])
                    sums = [zlib.crc32(held[a:b]) for a, b in zip((starts - first).tolist(), (starts - first + sizes).tolist())]
                    yield pa.record_batch([docs.column(0), pa.array(starts + row["start"]), docs.column(2), pa.array(sums, pa.int64())],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])
    count = max(1, files.count())
    return files.repartition(count).mapInArrow(work, "doc_id long, start long, n_tokens long, ids_crc32 long")
