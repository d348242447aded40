"""Token-id files: every document's ids as one small frame, readable on its own.

A token table is a folder with two Parquet tables. ``dictionary`` holds one Zstandard
dictionary, trained on serialised id arrays, and its hash. ``blobs`` holds the frames of
consecutive documents end to end, with an index of ids, offsets and token counts and the hash
of the dictionary that compressed them. Blobs are in ascending document order, and reading one
document takes one blob row and one frame.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents whose ids train the dictionary, and the dictionary's size in bytes.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 1000, 1 << 16

#: Frames are gathered into a blob of about this many bytes.
BLOB_BYTES = 4 << 20

#: Distinct pieces of text whose ids a Python worker remembers, at about 50 bytes each.
REMEMBERED_PIECES = 1_000_000

#: Pieces of text that are encoded as one string.
JOINED_PIECES = 1000

#: A space between white space, or a special token: the text can't be cut at every space.
_UNCUTTABLE = r"[\s\v\x{85}\p{Z}] ([\s\v\x{85}\p{Z}]|$)|<\|endoftext\|>"

#: A piece that starts with its only outer white space, so its neighbours can't change its ids.
_JOINABLE = r"(?s)^ [^\s\v\x{85}\p{Z}](.*[^\s\v\x{85}\p{Z}])?$"


class Encoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer never merges across a space that follows other text, so a text is cut
    before its spaces and the pieces' ids are put together again. Texts with a space inside a
    run of white space are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character stands for one byte
            self.bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.start = self.length = np.zeros(0, np.int64)

    def _encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and remember their ids.

        Most are encoded many at a time; the tokens' lengths tell where each piece ends.
        """
        joinable = pc.match_substring_regex(pieces, _JOINABLE)
        many, single = pieces.filter(joinable), pieces.filter(pc.invert(joinable))
        ends = np.cumsum(pc.binary_length(many).to_numpy())
        # One after another, the pieces are joined already: cut them into long strings.
        pieces_in_row = pa.ListArray.from_arrays([0, len(many)], many)
        text = pc.binary_join(pieces_in_row, pa.scalar("", many.type))[0].as_buffer()
        cuts = [0, *ends[JOINED_PIECES - 1:-1:JOINED_PIECES], *ends[-1:]]
        joined = self._encode_all([str(text[a:b], "utf-8") for a, b in zip(cuts, cuts[1:])])
        alone = self._encode_all(single.to_pylist())
        if joined:
            ends = np.searchsorted(np.cumsum(self.bytes[np.concatenate(joined)]), ends) + 1
        length = np.r_[np.diff(ends, prepend=0), np.array([len(x) for x in alone], np.int64)]
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
        self.length = np.r_[self.length, length]
        self.ids = np.concatenate([self.ids, *joined, *alone])
        self.known = pa.concat_arrays([self.known, many, single])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct ``pieces`` stands among those remembered."""
        place = pc.index_in(pieces, self.known)
        if len(self.known) + place.null_count > REMEMBERED_PIECES:
            self._forget()
            place = pc.index_in(pieces, self.known)
        if not place.null_count:
            return place.to_numpy()
        before, missing = len(self.known), place.is_null()
        new = pieces.filter(missing)
        self._learn(new)
        place = place.fill_null(0).to_numpy().copy()
        place[missing.to_numpy(zero_copy_only=False)] = before + pc.index_in(
            new, self.known[before:]).to_numpy()
        return place

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; none for NULL."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, _UNCUTTABLE).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts), " ")
        ends = parts.offsets.to_numpy()
        first = np.zeros(ends[-1], bool)
        first[ends[:-1]] = True
        flat = parts.flatten()
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        coded = pc.binary_join_element_wise(
            pc.if_else(pa.array(first), empty, space), flat, empty).dictionary_encode()
        code = self._places(coded.dictionary)[coded.indices.to_numpy()]
        start, length = self.start, self.length
        after = np.cumsum(length[code])
        at = np.repeat(start[code] - after + length[code], length[code]) + np.arange(after[-1])
        out = np.split(self.ids[at], after[ends[1:-1] - 1])
        for i in np.flatnonzero(whole):
            e = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False)
            out[i] = np.array(e.ids, np.uint32)
        return out


def _encoder(shared: Broadcast) -> Encoder:
    """The encoder of this Python worker.

    Spark keeps a broadcast value in a worker for as long as its tasks use it. The encoder is
    put beside the tokenizer's definition there, so what one task learned serves the next.
    """
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = Encoder(kept["definition"])
    return kept["encoder"]


def _train_dictionary(samples: list[bytes]) -> bytes:
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: their own bytes serve as the dictionary
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write a new token table at ``path``.

    A NULL or empty text has the end id alone. Rows that repeat an id are all written, next to
    each other. ``path`` must not exist yet.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})

    def serialised(encoder: Encoder, texts: pa.Array) -> list[bytes]:
        end = np.uint32(end_id).tobytes()
        out = [x.astype("<u4").tobytes() + end for x in encoder.encode(texts)]
        pa.default_memory_pool().release_unused()  # else each worker keeps its largest batch's
        return out

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        samples = [x for b in batches if b.num_rows for x in serialised(encoder, b["text"])]
        made = _train_dictionary(samples)
        yield pa.RecordBatch.from_pydict(
            {"hash": [hashlib.sha256(made).hexdigest()], "bytes": [made]})

    # Only ids are compared to choose the sample; then its texts alone are fetched.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        SAMPLE_DOCUMENTS).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(
        "doc_id").agg(F.min("text").alias("text"))
    # One empty text more, so that a table without documents gets a dictionary, too.
    empty = docs.sparkSession.range(1).select(
        F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit("").alias("text"))
    sample.unionByName(empty).coalesce(1).sortWithinPartitions("doc_id").mapInArrow(
        train, "hash string, bytes binary").write.parquet(
        f"{path}/dictionary")
    hash_, dictionary = docs.sparkSession.read.parquet(f"{path}/dictionary").first()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = _encoder(shared)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        blob = TaskContext.get().partitionId() << 32
        ids, frames, counts, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            return pa.RecordBatch.from_arrays(
                [pa.array([blob]), pa.array([hash_]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([offsets]), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([b"".join(frames)])],
                names=["blob", "dictionary", "doc_ids", "offsets", "n_tokens", "frames"])

        for batch in batches:
            for i in range(0, batch.num_rows, 1500):
                part = batch.slice(i, 1500)
                for doc_id, raw in zip(part["doc_id"].to_pylist(),
                                       serialised(encoder, part["text"])):
                    ids.append(doc_id)
                    counts.append(len(raw) // 4)
                    frames.append(packer.compress(raw))
                    held += len(frames[-1])
                    if held >= BLOB_BYTES:
                        yield flush()
                        blob, ids, frames, counts, held = blob + 1, [], [], [], 0
        if ids:
            yield flush()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(compress, "blob long, dictionary string, doc_ids array<long>, "
                           "offsets array<long>, n_tokens array<long>, frames binary")
     .write.parquet(f"{path}/blobs"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per blob: ``blob``, and ``start``, the number of ids in all blobs before it."""
    counts = spark.read.parquet(f"{path}/blobs").select("blob", F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("blob").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("blob", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit)."""
    hash_, dictionary = spark.read.parquet(f"{path}/dictionary").first()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != hash_:
                    raise ValueError(f"blob {row['blob']} needs dictionary {row['dictionary']}")
                at, counts = row["offsets"], np.array(row["n_tokens"])
                ids = [reader.decompress(row["frames"][a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blobs = spark.read.parquet(f"{path}/blobs")
    return blobs.join(token_index(spark, path), "blob").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
