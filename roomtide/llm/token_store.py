"""Store token ids in raw binary shards, with a minimal perfect hash index for document lookups.

A store is a directory with this layout:

- ``shards/<n>.ids``: raw little-endian token ids. Shards sorted by name hold the documents in
  ascending ``doc_id`` order, so a trainer can memory-map them directly.
- ``shards/<n>.keys``: one ``KEY_DTYPE`` record for each document in the shard.
- ``index/<bucket>.mph``: the byte length of a serialized perfect hash function, the function
  itself, and one ``ENTRY_DTYPE`` record per key in the bucket, ordered by hash slot. A key's bucket
  is the CRC-32 of ``<doc_id>:<copy>`` modulo the number of buckets.
- ``store.json``: the token id dtype and the number of buckets. It is written last as the commit
  marker, so a store without it is incomplete.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomtide.llm import arrays, pieces
from roomtide.llm.encoding import Encoder
from roomtide.llm.files import create_file, create_output_dir, open_file
from roomtide.llm.perfect_hash import Keys, PerfectHash, hash_keys
from roomtide.llm.staging import ScratchTables, broadcast_if_small
from roomtide.llm.tasks import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_groups,
    split_batch,
)
from roomtide.operators.ordering import with_running_aggregate

# ``copy`` is the zero-based index among documents that share a ``doc_id``.
KEY_DTYPE = np.dtype([("doc_id", "<i8"), ("copy", "<i8")])
# ``offset`` is the token offset within the shard; ``start`` is the offset within the whole store.
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_LOCATION_FIELDS = ENTRY_DTYPE.names[1:]
_FINGERPRINT_SEED = 1000
_TOKEN_IDS_PER_BATCH = 1 << 21


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 64 * 1024 * 1024,
    keys_per_bucket: int = 50_000,
) -> TokenStore:
    """Tokenize every text, append ``end_id`` and write the token ids to a store at ``path``.

    Texts are never truncated. A null or empty text is stored as just ``end_id``. Rows with a null
    ``doc_id`` have no key and are dropped. Rows that share a ``doc_id`` (e.g. after dataset mixing)
    are all stored, with ``copy`` assigned in text order. Empty input produces an empty store, and
    other columns are not read.
    """
    spark = documents.sparkSession
    tokenizer_json = pieces.read_tokenizer_json(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    texts_df = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    n_keys, n_bytes = texts_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    store = TokenStore(
        create_output_dir(spark, path, "shards", "index"),
        id_type="<u2" if max_token_id < 1 << 16 else "<u4",
        n_buckets=n_keys // keys_per_bucket + 1,
    )
    n_shards = max(
        n_bytes // shard_text_bytes + 1, spark.sparkContext.defaultParallelism
    )
    sorted_df = texts_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    with ScratchTables(spark, "token-store") as scratch:
        doc_offsets_df = scratch.table(
            _write_shards(sorted_df, store, tokenizer_json, end_id)
        )
        shard_sizes_df = doc_offsets_df.groupBy("shard").agg(
            F.sum("n_tokens").alias("size")
        )
        shard_ends_df = scratch.table(
            with_running_aggregate(
                shard_sizes_df, [], ["shard"], F.sum, F.col("size"), "end"
            )
        )
        global_offset = F.col("end") - F.col("size") + F.col("offset")
        locations_df = doc_offsets_df.join(
            broadcast_if_small(shard_ends_df), "shard"
        ).withColumn("start", global_offset)
        _write_index(locations_df.drop("size", "end"), store)

    with create_file(f"{store.path}/store.json") as file:
        file.write(
            json.dumps(
                {"id_type": store.id_type, "n_buckets": store.n_buckets}
            ).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed token store. All document lookups go through the index."""

    path: str
    id_type: str
    n_buckets: int

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open the store at ``path``."""
        with open_file(f"{path}/store.json") as file:
            return cls(path, **json.loads(file.read()))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses four small reads and no Spark."""
        bucket = zlib.crc32(f"{doc_id}:{copy}".encode()) % self.n_buckets
        _, entries = self._locate(bucket, [np.array([doc_id]), np.array([copy])])
        if not len(entries):
            return None
        return self._read_ids(entries["shard"], entries["offset"], entries["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""

        def parse_key_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for content in chain.from_iterable(batch["content"] for batch in batches):
                keys = np.frombuffer(content.as_buffer(), KEY_DTYPE)
                yield {name: keys[name] for name in KEY_DTYPE.names}

        key_files_df = spark.read.load(
            f"{self.path}/shards", "binaryFile", pathGlobFilter="*.keys"
        )
        return map_batches(
            key_files_df.select("content"),
            parse_key_files,
            _long_columns_ddl(KEY_DTYPE.names),
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``start``, ``n_tokens`` and ``ids`` for each distinct ``doc_id`` and ``copy``.

        Keys that are not in the store are omitted. ``ids`` holds little-endian unsigned 32-bit
        integers, regardless of their width in the shards.
        """

        def lookup_bucket(bucket: pa.RecordBatch) -> Columns:
            matched_indices, entries = self._locate(
                bucket["bucket"][0].as_py(), _extract_keys(bucket)
            )
            locations = {name: entries[name] for name in _LOCATION_FIELDS}
            return {
                name: bucket[name].take(matched_indices) for name in KEY_DTYPE.names
            } | locations

        def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for chunk in split_batch(
                    batch, batch["n_tokens"].to_numpy(), _TOKEN_IDS_PER_BATCH
                ):
                    shards, lengths, offsets, _ = (
                        chunk[name].to_numpy() for name in _LOCATION_FIELDS
                    )
                    id_bytes = (
                        self._read_ids(shards, offsets, lengths)
                        .astype("<u4")
                        .view(np.uint8)
                    )
                    payloads = arrays.to_binary_array(
                        id_bytes, 4 * arrays.lengths_to_offsets(lengths)
                    )
                    yield {name: chunk[name] for name in passthrough_columns} | {
                        "ids": payloads
                    }

        passthrough_columns = [*KEY_DTYPE.names, "start", "n_tokens"]
        lookup_keys_df = self._with_bucket(
            keys.select(*KEY_DTYPE.names).dropna().distinct()
        )
        locations_df = map_groups(
            lookup_keys_df,
            "bucket",
            lookup_bucket,
            _long_columns_ddl(KEY_DTYPE.names + _LOCATION_FIELDS),
        )
        # Co-locate adjacent documents so that they are read together. Location rows are tiny, so
        # set the partition count explicitly or adaptive query execution would coalesce them.
        n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        colocated_df = locations_df.repartition(
            n_partitions, F.floor(F.col("start") / _TOKEN_IDS_PER_BATCH)
        )
        schema = f"{_long_columns_ddl(passthrough_columns)}, ids binary"
        return map_batches(
            colocated_df.sortWithinPartitions("start"), read_token_ids, schema
        )

    def _shard_file(self, shard: int, kind: str) -> str:
        return f"{self.path}/shards/{shard:08d}.{kind}"

    def _index_file(self, bucket: int) -> str:
        return f"{self.path}/index/{bucket:08d}.mph"

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.crc32(F.concat_ws(":", *KEY_DTYPE.names)) % self.n_buckets
        )

    def _locate(self, bucket: int, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` found in the bucket, and their index entries."""
        with open_file(self._index_file(bucket)) as file:
            hash_size = int.from_bytes(file.read(8), "little")
            slots = PerfectHash.from_bytes(file.read(hash_size)).numbers(keys)
            candidate_indices = np.flatnonzero(slots >= 0)
            if not candidate_indices.size:
                return candidate_indices, np.zeros(0, ENTRY_DTYPE)
            min_slot = int(slots[candidate_indices].min())
            max_slot = int(slots.max())
            file.seek(8 + hash_size + min_slot * ENTRY_DTYPE.itemsize)
            entry_range = np.frombuffer(
                file.read((max_slot - min_slot + 1) * ENTRY_DTYPE.itemsize), ENTRY_DTYPE
            )
        entries = entry_range[slots[candidate_indices] - min_slot]
        is_match = (
            entries["fingerprint"]
            == hash_keys(keys, _FINGERPRINT_SEED)[candidate_indices]
        )
        return candidate_indices[is_match], entries[is_match]

    def _read_ids(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the documents' concatenated token ids, using one read per contiguous range."""
        output_offsets = arrays.lengths_to_offsets(lengths)
        itemsize = np.dtype(self.id_type).itemsize
        range_starts = np.flatnonzero(
            arrays.run_start_mask(shards, offsets - output_offsets[:-1])
        )
        counts = np.diff(output_offsets[range_starts], append=output_offsets[-1])
        buffers = []
        for shard, offset, count in zip(
            shards[range_starts], offsets[range_starts].tolist(), counts.tolist()
        ):
            with open_file(self._shard_file(shard, "ids")) as file:
                buffers.append(file.read_at(count * itemsize, offset * itemsize))
        return np.frombuffer(b"".join(buffers), self.id_type, output_offsets[-1])


def _write_shards(
    sorted_df: DataFrame, store: TokenStore, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Write one shard per non-empty partition and return each document's location in its shard."""
    tokenizer_broadcast = sorted_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer_broadcast.value)
        doc_id_chunks, length_chunks = [], []
        with create_file(store._shard_file(shard, "ids")) as file:
            for chunk in iter_chunks(
                chain([first_batch], batches), chunk_bytes=pieces.CHUNK_BYTES
            ):
                token_ids, offsets = encoder.encode(chunk["text"])
                file.write(
                    np.insert(token_ids.astype(store.id_type), offsets[1:], end_id)
                )
                doc_id_chunks.append(chunk["doc_id"].to_numpy().copy())
                length_chunks.append(np.diff(offsets) + 1)
        doc_ids = np.concatenate(doc_id_chunks)
        n_tokens = np.concatenate(length_chunks)
        copy_indices = arrays.concat_ranges(
            0, arrays.run_lengths(arrays.run_start_mask(doc_ids))
        )
        with create_file(store._shard_file(shard, "keys")) as file:
            file.write(np.rec.fromarrays([doc_ids, copy_indices], KEY_DTYPE).tobytes())
        yield {
            "doc_id": doc_ids,
            "copy": copy_indices,
            "shard": np.full(len(copy_indices), shard),
            "n_tokens": n_tokens,
            "offset": arrays.lengths_to_offsets(n_tokens)[:-1],
        }

    return map_batches(
        sorted_df,
        write_partition,
        _long_columns_ddl([*KEY_DTYPE.names, "shard", "n_tokens", "offset"]),
    )


def _write_index(locations_df: DataFrame, store: TokenStore) -> None:
    def write_bucket(bucket: pa.RecordBatch) -> Columns:
        bucket_id = bucket["bucket"][0].as_py()
        rows = bucket.drop_null()
        keys = _extract_keys(rows)
        perfect_hash = PerfectHash.build(keys)
        fields = [hash_keys(keys, _FINGERPRINT_SEED)]
        fields += [rows[name].to_numpy() for name in _LOCATION_FIELDS]
        entries = np.rec.fromarrays(fields, ENTRY_DTYPE)[
            np.argsort(perfect_hash.numbers(keys))
        ]
        serialized_hash = perfect_hash.to_bytes()
        with create_file(store._index_file(bucket_id)) as file:
            file.write(
                len(serialized_hash).to_bytes(8, "little")
                + serialized_hash
                + entries.tobytes()
            )
        return {"bucket": [bucket_id]}

    # Write index files for empty buckets too, so that a missing file is always an error.
    all_buckets_df = locations_df.sparkSession.range(store.n_buckets).toDF("bucket")
    bucketed_df = store._with_bucket(locations_df).unionByName(
        all_buckets_df, allowMissingColumns=True
    )
    map_groups(bucketed_df, "bucket", write_bucket, "bucket long").write.format(
        "noop"
    ).mode("append").save()


def _extract_keys(rows: pa.RecordBatch) -> Keys:
    return [rows[name].to_numpy() for name in KEY_DTYPE.names]


def _long_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
