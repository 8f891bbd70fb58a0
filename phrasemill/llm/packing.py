"""Pack tokenized documents into training sequences with minimal padding.

Each task tokenizes its documents into a bounded pool and fills sequences from it using the minimum
bin slack heuristic. Token ids are never shuffled, and large sources or duplicate groups cannot
cause task skew.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from phrasemill.llm.bin_slack import Segment, SegmentPool
from phrasemill.llm.document_tokenizer import DocumentTokenizer
from phrasemill.llm.tasks import Batches, Columns, select_id_and_text, map_partitions

SEQUENCE_TOKENS = 4096

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_SEGMENTS_PER_BATCH = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    max_slack: int = 8,
    pool_sequences: int = 256,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, using each token exactly once.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A document is split only if it exceeds ``capacity``, if packing whole documents would leave more
    than ``max_slack`` positions unused, or if it is among a task's leftover tokens. Leftovers form
    sequences with power-of-two lengths, which need no padding. Each task buffers ``pool_sequences``
    sequences' worth of tokens at a time, in id order, so task retries are deterministic.

    Null or empty text becomes a single end token. Duplicate rows and rows with a null id are packed
    normally. Among segments of equal length, the earliest is packed first. Other columns are
    ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_slack < 0 or pool_sequences < 1:
        raise ValueError(
            "capacity and pool_sequences must be positive, max_slack not negative."
        )
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        tokenized = (
            Segment(doc_id, len(token_ids), 0, token_ids)
            for batch in batches
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), tokenizer_bc.value.encode(batch["text"])
            )
        )
        sequences = _fill_sequences(
            tokenized, capacity, max_slack, pool_sequences * capacity
        )
        return _to_column_batches(
            sequences, first_id=TaskContext.get().partitionId() << 32
        )

    sorted_documents = select_id_and_text(documents).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_partitions(
        sorted_documents, pack_partition, _SEGMENT_SCHEMA, batch_bytes=4 << 20
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row per ``sequence_id``, with ``token_ids`` and ``offsets``."""
    sorted_segments = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _fill_sequences(
    documents: Iterable[Segment], capacity: int, max_slack: int, max_pool_tokens: int
) -> Iterator[list[Segment]]:
    pool = SegmentPool()
    for remainder in documents:
        while len(remainder.ids) > capacity:
            full_segment, remainder = remainder.cut(capacity)
            yield [full_segment]
        pool.add(remainder)
        while pool.tokens > max_pool_tokens:
            yield pool.take_window(capacity, max_slack)
    while pool.tokens >= max(capacity - max_slack, 1):
        yield pool.take_window(capacity, max_slack)
    if pool.tokens:
        yield from _split_into_power_of_two_sequences(
            deque(pool.take_window(capacity, max_slack))
        )


def _split_into_power_of_two_sequences(
    segments: deque[Segment],
) -> Iterator[list[Segment]]:
    while segments:
        remaining_capacity = 1 << (
            sum(len(segment.ids) for segment in segments).bit_length() - 1
        )
        sequence = []
        while remaining_capacity:
            head, remainder = segments.popleft().cut(remaining_capacity)
            if len(remainder.ids):
                segments.appendleft(remainder)
            sequence.append(head)
            remaining_capacity -= len(head.ids)
        yield sequence


def _to_column_batches(
    sequences: Iterable[list[Segment]], first_id: int
) -> Iterator[Columns]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, segments in enumerate(sequences, first_id):
            offset = 0
            for doc_id, doc_tokens, start, token_ids in segments:
                yield doc_id, start, len(
                    token_ids
                ), doc_tokens, sequence_id, offset, token_ids.tobytes()
                offset += len(token_ids)

    column_names = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]
    for batch in batched(iter_rows(), _SEGMENTS_PER_BATCH):
        yield dict(zip(column_names, zip(*batch)))
