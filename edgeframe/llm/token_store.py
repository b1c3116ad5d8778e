"""Binary storage for a tokenized corpus that a training data loader can memory-map.

A store is a folder of shards, with documents sorted by ascending ``doc_id`` across shards:

* ``shards/<name>.ids``: the concatenated token IDs of the shard's documents as little-endian
  unsigned integers, two bytes each if the vocabulary fits and four otherwise.
* ``shards/<name>.idx``: a file signature, the token ID width in bytes, and two
  :class:`~.elias_fano.EliasFano` sequences: the document offsets and the ``doc_id`` values.
* ``manifest``: a Parquet table with each shard's ``name``, ``first_doc_id``, ``last_doc_id``,
  ``n_docs``, ``n_tokens`` and ``start`` (its global token offset). It is written last, so its
  presence marks the store as complete.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.errors import InvalidInputError
from edgeframe.llm.elias_fano import EliasFano
from edgeframe.llm.files import (
    split_into_files,
    create_output_folder,
    open_file,
    whole_file,
)
from edgeframe.llm.texts import (
    from_bytes_and_offsets,
    map_text_batches,
    size_bounded_ranges,
    get_bytes_and_offsets,
)
from edgeframe.llm.tokens import ID_TYPE, shared_encoder, vocabulary_size
from edgeframe.plans.checkpoints import materialize, temporary_checkpoints
from edgeframe.plans.ranking import running_totals
from edgeframe.plans.settings import max_tasks
from edgeframe.sources import filesystem

_SIGNATURE = b"EFTOKENS1"
_SHARD = "name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
_IDS_AT_ONCE = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Encode each ``text`` in full, as in :func:`~.tokens.tokenize`, and store it by ``doc_id``.

    ``folder`` must not already exist. Every document ends with ``end_id``, which is the only token
    for null or empty text. Rows with duplicate IDs are all stored, ordered by text hash, and null
    IDs sort last. Extra columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    width = 2 if max(vocabulary_size(tokenizer_path), end_id + 1) <= 1 << 16 else 4
    shards = create_output_folder(
        spark, f"{create_output_folder(spark, folder)}/shards"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie_break")]
    text = F.make_valid_utf8("text").alias("text")
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie_break")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = shared_encoder(spark, tokenizer_path, end_id)
    shard_bytes = shard_tokens * ID_TYPE.itemsize

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map_text_batches(batches, encode, "ids")
        for name, shard_batches in split_into_files(
            encoded, lambda batch: batch["ids"].nbytes, shard_bytes
        ):
            yield _write_shard(shard_batches, shards, name, width)

    with temporary_checkpoints():
        shard_metadata = materialize(sorted_docs.mapInArrow(write_partition, _SHARD))
        manifest = running_totals(
            shard_metadata, None, ["name"], {"start": F.col("n_tokens")}
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` per document, with ``ids`` as ``ID_TYPE`` bytes.

    ``start`` is the document's global token offset. If ``doc_ids`` gives an inclusive
    ``(first, last)`` range, only the shards and bytes covering that range are read. Raises an error
    if a shard's index and data files are inconsistent.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        min_id, max_id = doc_ids
        manifest = manifest.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    shards = filesystem.qualify_path(spark, f"{folder}/shards")
    read_partition = partial(_read_shards, shards=shards, doc_ids=doc_ids)
    repartitioned = manifest.select("name", "start").repartition(max_tasks(spark))
    return repartitioned.mapInArrow(read_partition, _DOCUMENT)


def _write_shard(
    batches: Iterable[pa.RecordBatch], shards: str, name: str, width: int
) -> pa.RecordBatch:
    doc_id_chunks, token_counts = [], [[0]]
    with whole_file(f"{shards}/{name}.ids") as stream:
        for batch in batches:
            data, byte_offsets = get_bytes_and_offsets(batch["ids"])
            stream.write(data.view(ID_TYPE).astype(f"<u{width}"))
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().copy())
            token_counts.append(np.diff(byte_offsets) // ID_TYPE.itemsize)
    doc_ids = np.concatenate(doc_id_chunks)
    doc_offsets = np.cumsum(np.concatenate(token_counts))
    with whole_file(f"{shards}/{name}.idx") as stream:
        stream.write(_SIGNATURE + bytes([width]))
        stream.write(
            EliasFano.encode(doc_offsets).to_bytes()
            + EliasFano.encode(doc_ids).to_bytes()
        )
    return pa.record_batch(
        {
            "name": [name],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            "n_docs": [len(doc_offsets) - 1],
            "n_tokens": doc_offsets[-1:],
        }
    )


def _read_shards(
    batches: Iterable[pa.RecordBatch], shards: str, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(f"{shards}/{shard['name']}", shard["start"], doc_ids)


def _read_shard(
    path: str, start: int, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{path}.idx") as index:
        if index.read(len(_SIGNATURE)) != _SIGNATURE:
            raise InvalidInputError(f"{path}.idx is not the index of a token store")
        (width,), doc_offsets, shard_doc_ids = (
            index.read(1),
            EliasFano.read(index),
            EliasFano.read(index),
        )
    low, high = 0, len(doc_offsets) - 1
    if doc_ids is not None:
        low = bisect_left(shard_doc_ids, doc_ids[0])
        high = bisect_right(shard_doc_ids, doc_ids[1], lo=low)
    selected_offsets = doc_offsets.select(np.arange(low, high + 1))
    non_null_doc_ids = pa.array(
        shard_doc_ids.select(np.arange(low, min(high, len(shard_doc_ids))))
    )
    selected_doc_ids = pa.concat_arrays(
        [non_null_doc_ids, pa.nulls(high - low - len(non_null_doc_ids), pa.int64())]
    )

    with open_file(f"{path}.ids") as stream:
        if stream.size() != doc_offsets[len(doc_offsets) - 1] * width:
            raise InvalidInputError(
                f"{path}.ids does not have the length that its index states"
            )
        for batch_start, batch_end in size_bounded_ranges(
            selected_offsets, _IDS_AT_ONCE
        ):
            offsets = selected_offsets[batch_start : batch_end + 1]
            data = stream.read_at(
                (offsets[-1] - offsets[0]) * width, offsets[0] * width
            )
            token_ids = np.frombuffer(data, f"<u{width}").astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": selected_doc_ids[batch_start:batch_end],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_bytes_and_offsets(
                        token_ids,
                        (offsets - offsets[0]) * ID_TYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )
