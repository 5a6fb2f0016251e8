"""Token ids of a corpus in bit-packed files.

Documents are put in order of their id, encoded, and written in blocks.
A block holds whole documents: their ids one after another, each id in
the fewest bits that the vocabulary needs, and the place where each
document starts.  As all ids are equally wide, any document, or any
single id, is found by arithmetic and unpacked with a few numpy
operations.

The blocks are rows of Parquet files, so they can lie in any store that
Spark writes to, are committed as a whole, and can be looked up by the
first and last document id of a block.

| column | content |
| --- | --- |
| part, block | order of the blocks |
| first_doc, last_doc | smallest and largest document id |
| doc_ids | id of each document |
| starts | place of each document's first token in the block |
| n_tokens | tokens in the block |
| width | bits per token id |
| packed | the token ids, lowest bit first |
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 18
#: Distinct pieces of text that a worker remembers the ids of.
REMEMBERED = 1_000_000
#: Texts encoded in one step.
TEXTS_AT_ONCE = 1024

WHITE, BLACK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Pieces that a byte-level tokenizer never joins: a word with the one space before it, or other white space.
PIECE = re.compile(rf"{WHITE}+(?!{BLACK})| ?{BLACK}+|{WHITE}")
#: Texts with white space side by side or at an end, or with the character that marks cuts.
UNEVEN = r"[\s\v\x{85}\pZ][\s\v\x{85}\pZ]|^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$|\x00"

BLOCKS = (
    "part int, block int, first_doc bigint, last_doc bigint, doc_ids array<bigint>, starts array<int>, "
    "n_tokens int, width int, packed binary"
)


def cut_even(texts: pa.Array) -> pa.Array:
    """Texts with single white space only, cut before each space, around each line end and between a word and its stop."""
    stops = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])", "\\1\0\\2")
    marked = pc.replace_substring(pc.replace_substring(stops, " ", "\0 "), "\n", "\0\n\0")
    return pc.split_pattern(marked, "\0")


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits.reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids at places ``start`` to ``end`` of a packed block, as unsigned 32-bit integers."""
    first = start * width
    own = np.frombuffer(packed, np.uint8)[first // 8 : -(-end * width // 8)]
    bits = np.unpackbits(own, bitorder="little")[first % 8 : first % 8 + (end - start) * width].reshape(-1, width)
    whole = np.zeros((end - start, 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    Words repeat a lot, so the ids of pieces seen before are remembered.
    The memory is emptied once it holds ``REMEMBERED`` pieces.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        new = [piece for piece in pieces if piece not in self.known]
        for at in range(0, len(new), 2000):
            some = new[at : at + 2000]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1))
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((piece, ids[a:b]) for piece, a, b in zip(some, ends.tolist(), ends[1:].tolist()))

    def join(self, pieces: pa.Array) -> list[np.ndarray]:
        """The ids of texts given as lists of pieces; each distinct piece is looked up once."""
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(distinct)
        found = [self.known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, place = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        counts = sizes[place]
        ends = np.append(0, np.cumsum(counts))
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(starts[place] - ends[:-1], counts)]
        borders = ends[np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))]
        return [ids[a:b] for a, b in zip(borders, borders[1:])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        even = iter(self.join(cut_even(texts.filter(pc.invert(uneven)))))
        rest = iter(self.join(pa.array(map(PIECE.findall, texts.filter(uneven).to_pylist()), pa.list_(pa.string()))))
        ids = [next(rest if odd else even) for odd in uneven.to_pylist()]
        for token in self.added:  # these also part the white space before them
            for at in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                ids[at] = np.array(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, "<u4")
        return ids


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this worker process, shared by its tasks."""
    return Encoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, tokenizer_json: str, path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text of ``docs`` and write the blocks to the new folder ``path``.

    ``tokenizer_json`` is the content of a file of the tokenizers library,
    of byte-level kind; each document ends with ``end_id``.  Documents are
    ordered by ``key`` (null first), equal keys by a hash of the text.  A
    null text is empty.  Other columns of ``docs`` are ignored.
    """
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = max(1, (size - 1).bit_length())
    end = np.array([end_id], "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32()))]
        + [("n_tokens", pa.int32()), ("width", pa.int32()), ("packed", pa.binary())]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, number = encoder(shared.value), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([part for own in texts for part in (own, end)])
            starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
            known = [k for k in keys if k is not None] or [None]
            row = [part, number, known[0], known[-1], keys, starts, len(ids), width, pack(ids, width)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        held = 0
        for batch in batches:
            own, whole = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(own), TEXTS_AT_ONCE):
                some = slice(at, at + TEXTS_AT_ONCE)
                for k, ids in zip(own[some], ids_of.encode(whole[some])):
                    keys.append(k)
                    texts.append(ids)
                    held += len(ids) + 1
                    if held >= BLOCK_TOKENS:
                        yield block()
                        keys, texts, held, number = [], [], 0, number + 1
        if keys:
            yield block()

    order = ["_key", "_hash"]
    dealt = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    dealt = dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("_key", "_text")
    dealt.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files, unpacked and summed up.

    Columns: doc_id, start (tokens of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian 32-bit integers).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_tokens"])
                starts = np.array([*row["starts"], row["n_tokens"]])
                crc = [crc32(ids[a:b]) for a, b in zip(starts, starts[1:])]
                n = len(crc)
                columns = [[row["part"]] * n, [row["block"]] * n, row["doc_ids"], starts[:-1], np.diff(starts), crc]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list("pbdsnc"))

    stored = spark.read.schema(BLOCKS).parquet(path)
    found = stored.mapInArrow(scan, "p int, b int, d bigint, s bigint, n bigint, c bigint")
    blocks = stored.select("part", "block", "n_tokens")
    # Sums run over the blocks of a part, then over the parts: never over all documents at once.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("skip"))
    above = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(above), F.lit(0))
    offsets = blocks.select("part", "block", inside.alias("inside")).join(parts, "part")
    return found.join(offsets, (F.col("p") == F.col("part")) & (F.col("b") == F.col("block"))).select(
        F.col("d").alias("doc_id"),
        (F.col("skip") + F.col("inside") + F.col("s")).alias("start"),
        F.col("n").alias("n_tokens"),
        F.col("c").alias("ids_crc32"),
    )
