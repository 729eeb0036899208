"""Bin packing of tokenized documents into sequences: large pieces are paired, then small ones fill the free space.

Pieces of equal length are interchangeable, so packing is planned on a length histogram, which has at most
`capacity` entries for any corpus. Each piece is then assigned a position by its rank among pieces of that length.
The result matches packing the whole corpus on one machine, with no extra fragmentation from partitioning.
"""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from hailyard.llm.tables import select_texts
from hailyard.llm.tokens import broadcast_vocabulary, text_encoder
from hailyard.llm.totals import with_prefix_sum
from hailyard.llm.words import sizes_to_offsets
from hailyard.llm.workers import (
    Columns,
    map_batches,
    small_arrow_batches,
    iter_text_chunks,
)
from hailyard.operators.joins import broadcast_if_small
from hailyard.storage.scratch import stored

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_MIN_PIECES_PER_FILE = 5000


class Placement(NamedTuple):
    """Assignment of pieces of one `length` to consecutive sequences, `per_sequence` each, starting at `first_rank`."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences that all have `gap` tokens free."""

    gap: int
    first: int
    count: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id, piece, start, length, ids_crc32, sequence_id, offset`, and `ids` if `with_ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are split,
    into full pieces and a remainder. `ids_crc32` covers the piece's ids as little-endian 32-bit integers. Sequences
    are numbered from 0 and filled contiguously, independently of the input partitioning.

    A null or empty text yields only the end token. Every input row is packed, including null and duplicate ids.
    Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = documents.sparkSession
    with small_arrow_batches(spark):
        pieces = stored(
            _split_into_pieces(documents, tokenizer_path, end_id, capacity, with_ids),
            "pieces",
        )
    length_counts = dict(pieces.groupBy("length").count().collect())
    columns = (
        np.array(plan_packing(length_counts, capacity), np.int64)
        .reshape(-1, len(Placement._fields))
        .T
    )
    placements = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))
    n_files = max(
        spark.sparkContext.defaultParallelism,
        sum(length_counts.values()) // _MIN_PIECES_PER_FILE,
    )

    hashed = pieces.withColumn("order", xxhash64("doc_id", "piece", "ids_crc32"))
    ranked = with_prefix_sum(hashed, ["length"], "order", lit(1), "rank")
    local_rank = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast_if_small(placements), "length")
        .filter(
            (local_rank >= 0) & (local_rank < col("sequences") * col("per_sequence"))
        )
        .select(
            *pieces.columns,
            (
                col("first_sequence")
                + call_function("div", local_rank, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + local_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
        .coalesce(n_files)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed `with_ids` into one row per `sequence_id`, with its `ids` and piece start `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.withColumns(
        {"ids": flatten("pieces.ids"), "offsets": col("pieces.offset")}
    ).drop("pieces")


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    At most two pieces longer than a third of `capacity` fit in a sequence, so the longest remaining one is paired
    with the longest that still fits. Smaller pieces are then packed using best-fit decreasing.
    """
    plan = _PackingPlan(length_counts, capacity)
    large_lengths = sorted(length for length in length_counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (plan.left[longest] == 1),
        )
        selected_lengths = [longest, *large_lengths[:n_fitting][-1:]]
        plan.open_with(selected_lengths)
        for length in set(selected_lengths):
            if not plan.left[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(
        (length for length in length_counts if 3 * length <= capacity), reverse=True
    ):
        while plan.left[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Sequences are run-length encoded, so its size does not depend on the piece counts."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.left = dict(length_counts)
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def open_with(self, lengths: list[int]) -> None:
        """Open as many sequences as the remaining pieces allow, each with one piece per entry of `lengths`."""
        run = self._open(
            min(self.left[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            run = self._place(run, length, 1)
        insort(self._runs, run)

    def fill_tightest(self, length: int) -> None:
        """Place pieces in the run with the smallest gap that fits them, or in new sequences if there is none."""
        best_fit_index = bisect_left(self._runs, (length,))
        if best_fit_index < len(self._runs):
            run = self._runs.pop(best_fit_index)
        else:
            run = self._open(max(self.left[length] // (self._capacity // length), 1))
        # A sequence remains the best fit after receiving a piece, so fill it with as many as possible.
        per_sequence = min(run.gap // length, self.left[length])
        n_used = min(run.count, self.left[length] // per_sequence)
        insort(
            self._runs, self._place(run._replace(count=n_used), length, per_sequence)
        )
        if n_used < run.count:
            insort(
                self._runs,
                _SequenceRun(run.gap, run.first + n_used, run.count - n_used),
            )

    def _open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self._capacity, self._opened - count, count)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._counts[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                run.first,
                run.count,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self.left[length] -= run.count * per_sequence
        return run._replace(gap=run.gap - per_sequence * length)


def _split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> DataFrame:
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            tokens = text_encoder(vocabulary.value)(chunk["text"])
            ids = np.insert(tokens.codes, tokens.bounds[1:], end_id).astype("<i4")
            n_tokens = np.diff(tokens.bounds).astype(np.int64) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_index = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(n_pieces)[doc_index]
            )
            lengths = np.minimum(n_tokens[doc_index] - piece_index * capacity, capacity)
            offsets = sizes_to_offsets(lengths)
            yield {
                "doc_id": chunk["doc_id"].take(doc_index),
                "piece": piece_index,
                "start": piece_index * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece_ids) for piece_ids in np.split(ids, offsets[1:-1])
                ],
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }

    return map_batches(
        select_texts(documents),
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )
