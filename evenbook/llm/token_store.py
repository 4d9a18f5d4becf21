"""Binary storage for a tokenized corpus, with random access to individual tokens.

A store is a directory. ``data`` has one file per write task, made of segments of whole documents.
``index`` is a Parquet table with each segment's ``file``, byte ``offset``, ``n_bytes``,
``n_tokens`` and ``start`` token offset in the corpus. Each task attempt writes a uniquely named
file that is only indexed once Spark commits the task, so executor loss cannot corrupt the store.

A segment is little-endian: ``TOKDAC01``, the array count and array sizes in bytes (all uint64),
then the arrays, each padded to a multiple of 8 bytes. These are the document ids, their null mask,
the document offsets, the segment's vocabulary in descending frequency order, and the levels of the
directly addressable codes. Tokens are encoded by vocabulary rank, so frequent ones take one byte.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.llm import addressable_codes as codes
from evenbook.llm.arrays import lengths_to_offsets, chunk_batches, find_run_starts
from evenbook.llm.frames import with_start_offset
from evenbook.llm.text import doc_id, text_or_empty
from evenbook.llm.tokenizing import TextEncoder, WordEncoder
from evenbook.session.scratch import resolve_hadoop_path, materialize
from evenbook.session.settings import get_shuffle_partitions

_MAGIC = b"TOKDAC01"
_HEADER_TYPES = ("<i8", "?", "<i8", "<u4")
_SEGMENTS_SCHEMA = "task long, file string, offset long, n_bytes long, n_tokens long"
_CELL_TOKENS = 2**20


@dataclass(frozen=True)
class Segment:
    """Encoded tokens of consecutive documents. Use ``segment[positions]`` for random access."""

    doc_ids: pa.Array
    offsets: np.ndarray
    vocabulary: np.ndarray
    levels: list[codes.Level]

    @classmethod
    def of(
        cls, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> "Segment":
        counts = np.bincount(token_ids)
        ids_by_frequency = np.argsort(-counts, kind="stable")
        ranks = np.argsort(ids_by_frequency).astype(np.uint32)
        vocabulary = ids_by_frequency[: np.count_nonzero(counts)].astype(np.uint32)
        return cls(doc_ids, offsets, vocabulary, codes.encode(ranks.take(token_ids)))

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "Segment":
        """Create a view over ``data``. For a memory-mapped file, only accessed pages are read."""
        if bytes(data[:8]) != _MAGIC:
            raise ValueError("These bytes are no segment of a token store")
        sizes = np.frombuffer(data, "<i8", int.from_bytes(data[8:16], "little"), 16)
        starts = 16 + sizes.nbytes + lengths_to_offsets(sizes + -sizes % 8)
        doc_ids, is_null, offsets, vocabulary, *level_arrays = (
            np.frombuffer(data, np.uint8, size, start).view(dtype)
            for size, start, dtype in zip(sizes, starts, _array_types())
        )
        levels = [
            codes.Level(*level)
            for level in batched(level_arrays, len(codes.LEVEL_TYPES))
        ]
        return cls(pa.array(doc_ids, mask=is_null), offsets, vocabulary, levels)

    def to_bytes(self) -> bytes:
        header = [
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            self.offsets,
            self.vocabulary,
        ]
        arrays = zip(chain(header, *self.levels), _array_types())
        parts = [np.asarray(array, dtype).tobytes() for array, dtype in arrays]
        sizes = np.array([len(parts), *map(len, parts)], "<u8").tobytes()
        return b"".join(
            [_MAGIC, sizes, *(part + bytes(-len(part) % 8) for part in parts)]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.vocabulary.take(codes.decode_at_positions(self.levels, positions))

    def all_ids(self) -> np.ndarray:
        return self.vocabulary.take(codes.decode(self.levels, self.offsets[-1]))


@dataclass(frozen=True)
class TokenStore:
    """A token store. All executors must be able to access ``folder`` via an Arrow file system."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        segments = self.index().repartition(get_shuffle_partitions(self.spark), "start")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return segments.mapInArrow(partial(_read_documents, self.folder), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each corpus ``position``, dropping out-of-range positions."""
        bins_expr = f"sequence(start div {_CELL_TOKENS}, (start + n_tokens - 1) div {_CELL_TOKENS})"
        return (
            positions.selectExpr(
                "bigint(position)", f"position div {_CELL_TOKENS} AS cell"
            )
            .join(self.index().withColumn("cell", F.explode(F.expr(bins_expr))), "cell")
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
            .mapInArrow(partial(_read_tokens, self.folder), "position long, token long")
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    segment_bytes: int = 2**22,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write a store to a new directory.

    Documents are sorted by ascending id (nulls last), then by text hash. Duplicate rows are
    preserved. Null or empty text is encoded as just ``end_id``. A segment holds about
    ``segment_bytes`` of text, or a single longer document, and empty input gives an empty store.
    ``by_word`` is several times faster but requires a tokenizer that discards whitespace.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if by_word and not WordEncoder(tokenizer_json).is_exact():
        raise ValueError(
            "This tokenizer encodes white space, so it cannot go word by word"
        )
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    folder = file_system.makeQualified(path).toUri().toString()
    file_system.mkdirs(path.suffix("/data"))

    # A broadcast value persists across a worker's tasks, so it can cache the encoder and its state.
    shared = spark.sparkContext.broadcast({"definition": tokenizer_json})
    encoder_cls = WordEncoder if by_word else TextEncoder
    sort_cols = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    segments = (
        docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_write_file, folder, shared, encoder_cls, end_id, segment_bytes),
            _SEGMENTS_SCHEMA,
        )
    )
    index = with_start_offset(
        materialize(segments), ["task", "offset"], F.col("n_tokens")
    )
    index.drop("task").write.parquet(f"{folder}/index")
    return TokenStore(spark, folder)


def read_segment(folder: str, file: str, offset: int, n_bytes: int) -> Segment:
    """Read a segment listed in the index. Works without Spark, e.g. from a training loop."""
    file_system, path = _resolve_path(folder, file)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        source.seek(offset)
        return Segment.from_bytes(source.read_buffer(n_bytes))


def _write_file(
    folder: str,
    shared: Broadcast,
    kind: type[TextEncoder],
    end_id: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    if "encoder" not in shared.value:
        shared.value["encoder"] = kind(shared.value["definition"])
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
    entries = []
    file_system, path = _resolve_path(folder, file_name)
    with file_system.open_output_stream(path) as file:
        for chunk in chunk_batches(
            chain([first_batch], batches), "text", segment_bytes
        ):
            encoded = shared.value["encoder"].encode(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            data = Segment.of(
                chunk["doc_id"], offsets + np.arange(len(offsets)), token_ids
            ).to_bytes()
            location = {"task": partition_id, "file": file_name, "offset": file.tell()}
            entries.append(
                location | {"n_bytes": file.write(data), "n_tokens": len(token_ids)}
            )
    yield pa.RecordBatch.from_pylist(entries)


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        segment = read_segment(folder, entry["file"], entry["offset"], entry["n_bytes"])
        token_ids_by_doc = np.split(segment.all_ids(), segment.offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + segment.offsets[:-1],
                "n_tokens": np.diff(segment.offsets),
                "ids": [token_ids.tobytes() for token_ids in token_ids_by_doc],
            }
        )


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_starts = find_run_starts(batch["start"].to_numpy())
        positions_by_segment = np.split(batch["position"].to_numpy(), group_starts[1:])
        for entry, positions in zip(
            batch.take(group_starts).to_pylist(), positions_by_segment
        ):
            segment = read_segment(
                folder, entry["file"], entry["offset"], entry["n_bytes"]
            )
            tokens = segment[positions - entry["start"]]
            yield pa.record_batch(
                {"position": positions, "token": tokens.astype(np.int64)}
            )


def _array_types() -> Iterator[str]:
    return chain(_HEADER_TYPES, cycle(codes.LEVEL_TYPES))


def _resolve_path(folder: str, file: str) -> tuple[fs.FileSystem, str]:
    """Return a data file's Arrow file system and path, mapping Hadoop's ``s3a`` to ``s3``."""
    return fs.FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', folder)}/data/{file}")
