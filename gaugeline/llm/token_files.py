"""Binary storage for token ids, with random access that does not decode neighbouring tokens.

A store is a directory containing ``files`` and a Parquet ``manifest`` with one row per file. Each file has the
following sections, all little-endian and padded to a multiple of eight bytes:

1. a JSON header of ``HEADER_BYTES`` bytes;
2. the document ids and their token offsets, as 64-bit integers;
3. a dictionary of distinct token ids, most frequent first, as unsigned 32-bit integers;
4. each token's dictionary index, stored as the levels of a directly addressable code.

Files go through Spark's built-in writer and reader, so they work on any file system Spark supports and task
retries leave no duplicates. The writer appends a newline to each file.
"""

import json
import mmap
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import direct_codes
from gaugeline.llm.ragged import Ragged, lengths_to_offsets
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    map_batches,
    iter_batch_slices,
    sanitise_text,
)
from gaugeline.llm.tokenizing import (
    ID_TYPE,
    TEXT_BYTES_AT_ONCE,
    Encoder,
    read_tokenizer_definition,
)
from gaugeline.storage.locations import materialize
from gaugeline.storage.tables import as_struct, create_small_df

FORMAT = "gaugeline-tokens-1"
HEADER_BYTES = 512
_HEADER_SCHEMA = "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"


class TokenFile:
    """A view over a token file's bytes that decodes tokens on demand."""

    def __init__(self, content: bytes | mmap.mmap | pa.Buffer):
        data = np.frombuffer(content, np.uint8)
        self.header = json.loads(data[:HEADER_BYTES].tobytes())
        if self.header.get("format") != FORMAT:
            raise ValueError(f"not a file of the format {FORMAT}")
        offset = HEADER_BYTES

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(data, dtype, count, offset)
            offset += array.nbytes + -array.nbytes % 8
            return array

        self._doc_ids = read_array("<i8", self.header["n_documents"])
        self.offsets = read_array("<i8", self.header["n_documents"] + 1)
        self._symbols = read_array(ID_TYPE, self.header["n_symbols"])
        self._levels = [
            direct_codes.Level(
                *level,
                *(read_array(*shape) for shape in direct_codes.array_shapes(*level)),
            )
            for level in self.header["levels"]
        ]

    @classmethod
    def open(cls, path: str | Path) -> Self:
        """Memory-map a local token file, e.g. for use in a data loader."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def __len__(self) -> int:
        return self.header["n_tokens"]

    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._doc_ids,
            mask=np.arange(len(self._doc_ids)) < self.header["n_null_ids"],
        )

    def tokens_at(self, positions: np.ndarray | list[int] | range) -> np.ndarray:
        """Return the token ids at ``positions`` in this file, in constant time per token."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"the file has {len(self)} tokens")
        return self._symbols[direct_codes.decode_at(self._levels, positions)]

    def documents(self) -> Ragged:
        return Ragged(self._symbols[direct_codes.decode(self._levels)], self.offsets)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    file_tokens: int = 1 << 22,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new store at ``path``, sorted by document id.

    Texts are range-partitioned in a single shuffle. A new file starts once the current one reaches
    ``file_tokens`` tokens, and documents never span files. A null or empty text is stored as just ``end_id``.
    Null ids sort first. Rows with duplicate ids are all written, using a hash of the text as the tiebreaker.
    Empty input produces an empty store. Other columns are not read.
    """
    spark = documents.sparkSession
    encoder = WorkerSingleton(
        spark, partial(Encoder, read_tokenizer_definition(tokenizer_file))
    )

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_docs = (
            document
            for doc_ids, texts in (batch.columns for batch in batches)
            for batch_slice in iter_batch_slices(texts, TEXT_BYTES_AT_ONCE)
            for document in zip(
                doc_ids[batch_slice].to_pylist(),
                encoder.get().encode(texts[batch_slice], end_id),
            )
        )
        start = 0
        for doc_ids, token_ids in _group_into_files(encoded_docs, file_tokens):
            yield (
                [
                    _serialise_token_file(
                        doc_ids, token_ids, TaskContext.get().partitionId(), start
                    )
                ],
            )
            start += len(token_ids.values)

    input_df = documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitise_text(text).alias("text")
    )
    sort_keys = ("doc_id", "tie")
    sorted_df = (
        input_df.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    contents_df = map_batches(sorted_df.drop("tie"), build_files, "content binary")
    output_df = contents_df.select(F.col("content").cast("string"))
    output_df.write.option("maxRecordsPerFile", 1).text(
        f"{path}/files", compression="none"
    )
    _write_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its name, global token offset ``start``, ``n_tokens`` and document id range."""
    return spark.read.schema(f"file string, start bigint, {_HEADER_SCHEMA}").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    partition_offsets = dict(
        read_manifest(spark, path).groupBy("part").agg(F.min("start")).collect()
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in (
            TokenFile(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        ):
            start = (
                partition_offsets[file.header["part"]] + file.header["start_in_part"]
            )
            token_ids = file.documents()
            yield file.doc_ids(), start + token_ids.offsets[
                :-1
            ], token_ids.lengths, token_ids.to_binary()

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        _read_binary_files(spark, path).select("content"), decode_files, schema
    )


def tokens_at(
    store_dir: str | Path, positions: np.ndarray | list[int] | range
) -> np.ndarray:
    """Return the token ids at global ``positions`` in a locally mounted store, e.g. for a data loader."""
    positions = np.asarray(positions, np.int64)
    manifest = pq.read_table(
        Path(store_dir) / "manifest", columns=["file", "start"]
    ).sort_by("start")
    file_indices = (
        np.searchsorted(manifest["start"].to_numpy(), positions, side="right") - 1
    )
    token_ids = np.zeros(len(positions), ID_TYPE)
    for i in np.unique(file_indices):
        file = TokenFile.open(Path(store_dir) / "files" / manifest["file"][i].as_py())
        token_ids[file_indices == i] = file.tokens_at(
            positions[file_indices == i] - manifest["start"][i].as_py()
        )
    return token_ids


def _group_into_files(
    documents: Iterator[tuple[int | None, np.ndarray]], file_tokens: int
) -> Iterator[tuple[list, Ragged]]:
    doc_ids, token_arrays, n_tokens = [], [], 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        token_arrays.append(token_ids)
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            yield doc_ids, Ragged.from_arrays(token_arrays)
            doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, Ragged.from_arrays(token_arrays)


def _serialise_token_file(
    doc_ids: list[int | None],
    token_ids: Ragged,
    partition_id: int,
    start_in_partition: int,
) -> bytes:
    counts = np.bincount(token_ids.values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    symbol_indices = np.zeros(len(counts), np.uint32)
    symbol_indices[symbols] = np.arange(len(symbols))
    levels = direct_codes.encode(symbol_indices[token_ids.values])
    header = {
        "format": FORMAT,
        "part": partition_id,
        "start_in_part": start_in_partition,
        "n_tokens": len(token_ids.values),
        "n_documents": len(doc_ids),
        "n_null_ids": doc_ids.count(None),
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_symbols": len(symbols),
        "levels": [(level.width, level.size) for level in levels],
    }
    arrays = [
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        token_ids.offsets.astype("<i8"),
        symbols.astype(ID_TYPE),
    ]
    arrays += [
        array
        for level in levels
        for array in (level.chunks, level.bitmap, level.directory)
    ]
    sections = (array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)
    return b"".join([json.dumps(header).encode().ljust(HEADER_BYTES), *sections])


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    # Skip empty files: Spark writes a file for the first partition even when it has no rows.
    return spark.read.format("binaryFile").load(f"{path}/files").where("length > 0")


def _write_manifest(spark: SparkSession, path: str) -> None:
    """Write the manifest, converting partition-relative offsets to global ones using per-partition token totals."""
    header = F.from_json(
        F.substring("content", 1, HEADER_BYTES).cast("string"), _HEADER_SCHEMA
    )
    headers_df = materialize(
        _read_binary_files(spark, path).select(
            F.col("_metadata.file_name").alias("file"), header.alias("header")
        )
    )
    totals = sorted(
        headers_df.groupBy("header.part").agg(F.sum("header.n_tokens")).collect()
    )
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        lengths_to_offsets([total for _, total in totals]).tolist(),
    )
    offsets_df = create_small_df(
        spark, offsets, as_struct("part int, part_start bigint")
    )
    manifest_df = headers_df.select("file", "header.*").join(
        F.broadcast(offsets_df), "part"
    )
    start = F.col("part_start") + F.col("start_in_part")
    manifest_df.withColumn("start", start).drop("part_start").write.parquet(
        f"{path}/manifest"
    )
