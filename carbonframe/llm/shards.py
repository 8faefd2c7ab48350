"""Write a corpus as binary shards of token ids in training order.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, and each shard holds a contiguous range of slots at
a fixed stride. A trainer reads the shards sequentially and needs only a slot number to resume.

Texts are read and encoded once. Offsets and slots are computed from token counts alone and then
joined to the stored token ids, so the ids are shuffled only once, to the task writing their shard.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carbonframe.llm.batches import split_batches
from carbonframe.llm.chunks import cut_ids, make_worker_cache_getter
from carbonframe.llm.columns import document_key, text_or_empty
from carbonframe.llm.feistel import permute
from carbonframe.llm.tables import ADDRESS_COLUMNS, join_by_address, stored_in_place
from carbonframe.llm.vocabularies import Vocabulary
from carbonframe.session import with_settings
from carbonframe.sources import files
from carbonframe.sources.tables import create_local_df
from carbonframe.workspace import materialize

MANIFEST_FILE = "manifest.json"
INDEX_FILE = "index.parquet"
INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)

# Documents are stored as runs of at most this many tokens, which bounds row size for long texts.
RUN_TOKENS = 2**13

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, as stored in the manifest."""

    vocabulary: str
    dtype: str
    end_id: int
    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", row * self.stride


def write_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 4,
) -> DataFrame:
    """Write shards, an index and finally a manifest to an empty directory, and return the index.

    The index has one row per ``slot``, with its ``sequence`` number in the stream, its ``shard``
    and ``byte_offset``, ``n_tokens`` excluding padding, the ``crc32`` of its bytes and the
    ``doc_ids`` it contains. Token ids are little-endian, 16-bit if they fit and 32-bit otherwise.
    The last sequence is padded with the end id. Executors must be able to access the directory
    through PyArrow. Shard writes are atomic and idempotent across task retries.

    Documents are ordered by id, nulls first, and each is terminated by the end id. Null text is
    treated as empty. Duplicate rows are all written, consecutively. Other columns are ignored.
    Empty input produces a manifest and no shards.

    ``waves`` sets the number of write passes and does not affect shard contents. Each pass scans
    the stored token ids and shuffles only those for its own shards, which bounds executor disk usage.
    """
    spark = documents.sparkSession
    index_path = files.join(output_dir, INDEX_FILE)
    if waves < 1:
        raise ValueError("Writing takes at least one wave.")
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    dtype = "<u2" if vocabulary.size <= 2**16 else "<u4"
    with stored_in_place(_encode_documents(documents, vocabulary, dtype)) as runs_df:
        offsets_df, n_tokens = _compute_stream_offsets(
            runs_df.select(*ADDRESS_COLUMNS, "doc", "n_tokens")
        )
        layout = ShardLayout(
            vocabulary=vocabulary.name,
            dtype=dtype,
            end_id=vocabulary.end_id,
            key=key,
            n_tokens=n_tokens,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
        )
        slots_df = materialize(_assign_slots(offsets_df, layout))
        uri = files.to_uri(spark, output_dir)
        waves = max(min(waves, layout.n_shards), 1)
        for bounds in pairwise(
            wave * layout.n_shards // waves for wave in range(waves + 1)
        ):
            with with_settings(spark, _SHUFFLE_CLEANUP_CONF):
                index = _write_shard_batch(
                    runs_df, slots_df, range(*bounds), layout, uri
                )
                index.write.parquet(index_path, mode="append")
    files.write_text_atomically(
        spark, output_dir, MANIFEST_FILE, json.dumps(asdict(layout), indent=2)
    )
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(index_path)


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed dataset's sequences in training order from ``first_slot``, without Spark."""
    fs, directory = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{directory}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slot = first_slot
    while slot < layout.n_sequences:
        shard_name, byte_offset = layout.locate(slot)
        shard_end = (
            slot // layout.sequences_per_shard + 1
        ) * layout.sequences_per_shard
        with fs.open_input_file(f"{directory}/{shard_name}") as shard:
            shard.seek(byte_offset)
            for _ in range(slot, min(shard_end, layout.n_sequences)):
                yield np.frombuffer(
                    shard.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = shard_end


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, dtype: str
) -> DataFrame:
    """Tokenize each ``doc`` into ordered runs, with token ``ids`` serialized as bytes."""
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).select(
        document_key().alias("doc_id"), "text", lit(0).cast("bigint").alias("origin")
    )
    get_cache = make_worker_cache_getter(documents.sparkSession, vocabulary)
    encode_runs = partial(cut_ids, table=get_cache, size=RUN_TOKENS, dtype=dtype)
    return texts_df.mapInArrow(
        encode_runs, f"{texts_df.schema[:1].toDDL()}, start bigint, ids binary"
    ).select(
        col("doc_id").alias("doc"),
        (col("start") == 0).alias("opens_doc"),
        (octet_length("ids") / np.dtype(dtype).itemsize).cast("int").alias("n_tokens"),
        "ids",
    )


def _compute_stream_offsets(lengths_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each run's token offset in the stream and the total token count.

    Only one total per range partition is collected to the driver.
    """
    repartitioned_df = lengths_df.repartitionByRange("doc", *ADDRESS_COLUMNS)
    ranged_df = materialize(repartitioned_df.withColumn("range", spark_partition_id()))
    partition_totals = dict(
        sorted(ranged_df.groupBy("range").sum("n_tokens").collect())
    )
    base_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("range").orderBy("doc", *ADDRESS_COLUMNS)
    )
    offsets_df = ranged_df.join(
        broadcast(
            create_local_df(
                lengths_df.sparkSession, base_offsets, "range int, base bigint"
            )
        ),
        "range",
    ).select(
        *ADDRESS_COLUMNS,
        "n_tokens",
        (col("base") + running_total - col("n_tokens")).alias("origin"),
    )
    return offsets_df, sum(partition_totals.values())


def _assign_slots(offsets_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split runs at sequence boundaries into pieces with a ``slot``, ``start`` and byte range.

    ``start`` is a token offset in the stream, and the byte range is relative to the run.
    """

    def compute_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.n_sequences, layout.key))

    length = layout.sequence_length
    token_size = np.dtype(layout.dtype).itemsize
    run_offset = col("origin")
    sequence = col("sequence")
    spanned_sequences = expr(
        f"sequence(origin div {length}, (origin + n_tokens - 1) div {length})"
    )
    start = greatest(run_offset, sequence * length)
    end = least(run_offset + col("n_tokens"), (sequence + 1) * length)
    return offsets_df.withColumn("sequence", explode(spanned_sequences)).select(
        *ADDRESS_COLUMNS,
        arrow_udf(compute_slots, "bigint")(sequence).alias("slot"),
        start.alias("start"),
        ((start - run_offset) * token_size + 1).cast("int").alias("first_byte"),
        ((end - start) * token_size).cast("int").alias("n_bytes"),
    )


def _write_shard_batch(
    runs_df: DataFrame,
    slots_df: DataFrame,
    shards: range,
    layout: ShardLayout,
    uri: str,
) -> DataFrame:
    """Return the index for a range of shards. Evaluating it writes the shards as a side effect."""
    slots_per_shard = layout.sequences_per_shard

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in split_batches(batches, "ids")
            for piece in batch.to_pylist()
        )
        for _, shard_pieces in groupby(
            pieces, lambda piece: piece["slot"] // slots_per_shard
        ):
            yield _write_shard(shard_pieces, layout, uri)

    # Slots are dense, so whole shards can be range-partitioned without sampling.
    n_shards = max(len(shards), 1)
    n_partitions = min(
        n_shards, int(runs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_expr = f"int((slot div {slots_per_shard} - {shards.start}) * {n_partitions} div {n_shards})"
    in_shard_range = col("slot").between(
        shards.start * slots_per_shard, shards.stop * slots_per_shard - 1
    )
    token_ids = expr("substring(ids, first_byte, n_bytes)")
    return (
        join_by_address(runs_df, slots_df.where(in_shard_range))
        .select("doc.doc_id", "opens_doc", "slot", "start", token_ids.alias("ids"))
        .repartitionById(n_partitions, expr(partition_expr))
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )


def _write_shard(
    pieces: Iterable[dict], layout: ShardLayout, uri: str
) -> pa.RecordBatch:
    """Write a shard's sorted pieces to a hidden temp file, rename it, and return its index rows."""
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/_{uuid.uuid4().hex}"
    index_rows = []
    with fs.open_output_stream(temp_path, buffer_size=2**20) as shard:
        for slot, slot_pieces in groupby(pieces, itemgetter("slot")):
            token_ids = np.full(layout.sequence_length, layout.end_id, layout.dtype)
            first, *rest = slot_pieces
            for piece in (first, *rest):
                sequence, offset = divmod(piece["start"], layout.sequence_length)
                end = offset + len(piece["ids"]) // token_ids.itemsize
                token_ids[offset:end] = np.frombuffer(piece["ids"], layout.dtype)
            shard.write(token_ids.tobytes())
            doc_ids = [first["doc_id"], *(p["doc_id"] for p in rest if p["opens_doc"])]
            index_rows.append(
                (
                    slot,
                    sequence,
                    *layout.locate(slot),
                    end,
                    zlib.crc32(token_ids),
                    doc_ids,
                )
            )
    fs.move(temp_path, f"{directory}/{layout.locate(slot)[0]}")
    return pa.record_batch(
        [list(column) for column in zip(*index_rows)], schema=INDEX_SCHEMA
    )
