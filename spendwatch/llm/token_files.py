"""Token ids of a corpus in compact files: canonical, length-limited Huffman codes in independent blocks.

Ids are counted over the whole corpus, which gives each id a code of at most
``LONGEST`` bits. Codes are canonical, so the code lengths alone restore them.
Documents stand in ascending order of their id, in blocks of whole documents. A
block can be read without any other: it names its documents, their places in the
token stream, and the bit offset of every ``STRIDE``-th id, from which a
look-up table decodes all stretches side by side.

The files are Parquet: ``blocks`` (one row per block) and ``code`` (one row per id).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendwatch.llm.storage import stored_table
from spendwatch.llm.words import word_encoder

LONGEST = 18
STRIDE = 64
BLOCK_IDS = 1 << 17
BLOCKS = ("shard int, block int, n_ids long, doc_ids array<long>, doc_tokens array<long>, payload binary, offsets binary")


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Ids of each whole text followed by ``end_id``, packed; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(tokenizer_path)
        end = encoder.pack([end_id])
        for batch in batches:
            yield pa.array([encoder.encode(t.as_py() or "") + end for t in batch], pa.binary())

    return arrow_udf(run, "binary")(text)


def _counts(packing: str):
    """Function from batches of packed ids to the count of each id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), packing)
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    return run


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, row = [], weights
    for _ in range(longest - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        merged = np.argsort(both, kind="stable")
        levels.append(merged < len(weights))
        row = both[merged]
    taken = 2 * len(order) - 2
    for single in reversed(levels):
        n = int(single[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    lengths[order[:taken]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == length)
        code <<= length - last
        codes[ids] = np.arange(code, code + len(ids), dtype=np.uint64)
        code, last = code + len(ids), length
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The bit stream of some ids, and the bit offset of every ``STRIDE``-th as unsigned 64-bit integers."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    word, room = begin >> 5, (64 - (begin & 31) - size).astype(np.uint64)
    value = codes[ids] << room
    stream = np.zeros((int(end[-1]) >> 5) + 4 if len(ids) else 4, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        stream[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        stream[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return stream.astype(">u4").tobytes(), begin[::STRIDE].astype("<u8").tobytes()


class Decoder:
    """Decodes blocks with a table from the next ``LONGEST`` bits to an id and its code length."""

    def __init__(self, lengths: np.ndarray):
        codes = canonical_codes(lengths)
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        width = 1 << (LONGEST - lengths[used].astype(np.int64))
        self.ids = np.zeros(1 << LONGEST, np.uint32)
        self.sizes = np.ones(1 << LONGEST, np.uint8)
        filled = int(width.sum())
        self.ids[:filled] = np.repeat(used, width)
        self.sizes[:filled] = np.repeat(lengths[used], width)
        assert len(used) == 0 or int(codes[used[0]]) == 0

    def unpack(self, payload: bytes, offsets: bytes, n_ids: int) -> np.ndarray:
        """All ids of a block, its stretches side by side."""
        stream = np.frombuffer(payload, ">u4").astype(np.uint64)
        pairs = stream[:-1] << np.uint64(32) | stream[1:]
        at = np.frombuffer(offsets, "<u8").astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        last = int(len(pairs) * 32 - 33)
        for step in range(STRIDE):
            bits = pairs[at >> 5] >> (64 - LONGEST - (at & 31)).astype(np.uint64) & np.uint64((1 << LONGEST) - 1)
            out[step] = self.ids[bits]
            at = np.minimum(at + self.sizes[bits], last)
        return out.T.reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every text and write the token files below ``path``.

    Rows without an id come first; rows that share an id are kept, in order of
    their ids' hash. An empty table gives empty files.
    """
    packing = f"<u{word_encoder(tokenizer_path).width}"
    width = int(packing[2:])
    ids = stored_table(docs.select(F.col(doc_id).cast("long").alias("doc_id"), token_ids(F.col(text), tokenizer_path, end_id).alias("ids")), "token-ids")
    counted = ids.select("ids").mapInArrow(_counts(packing), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(counted["id"].to_pylist(), default=0)) + 1, np.int64)
    counts[counted["id"].to_numpy()] = counted["n"].to_numpy()
    lengths = code_lengths(counts)
    code = pa.table({"id": pa.array(np.flatnonzero(lengths)), "bits": pa.array(lengths[lengths > 0].astype(np.int32))})
    docs.sparkSession.createDataFrame(code).coalesce(1).write.parquet(f"{path}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, shard, block = canonical_codes(lengths), TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            all_ids = np.frombuffer(b"".join(x for _, x in held), packing)
            payload, offsets = pack(all_ids, codes, lengths)
            row = {"shard": shard, "block": block, "n_ids": len(all_ids), "doc_ids": [d for d, _ in held],
                   "doc_tokens": [len(x) // width for _, x in held], "payload": payload, "offsets": offsets}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int64())), ("payload", pa.binary()), ("offsets", pa.binary())]))

        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc, own))
                size += len(own) // width
                if size >= BLOCK_IDS:
                    yield flush()
                    held, size, block = [], 0, block + 1
        if held:
            yield flush()

    (ids.repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    Each block is decoded by itself; only the sizes of the blocks are summed up
    over the whole corpus.
    """
    lengths = np.zeros(1, np.uint8)
    for row in spark.read.parquet(f"{path}/code").collect():
        if row.id >= len(lengths):
            lengths = np.concatenate([lengths, np.zeros(row.id + 1 - len(lengths), np.uint8)])
        lengths[row.id] = row.bits
    table = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inner = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = table.select("shard", "block", inner.alias("block_start"), "n_ids").join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.unpack(row["payload"], row["offsets"], row["n_ids"]).astype("<u4", copy=False)
                ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
                begins = ends - np.asarray(row["doc_tokens"], np.int64)
                own = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first"]), pa.array(row["doc_tokens"], pa.int64()),
                    pa.array(own, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return table.join(starts, ["shard", "block"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
