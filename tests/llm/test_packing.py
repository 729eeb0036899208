import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailyard.llm import words
from hailyard.llm.jobs import TRAINING_VOCABULARY, packed_pieces
from hailyard.llm.packing import assemble_sequences, pack_documents, plan_packing
from hailyard.llm.tokens import text_encoder, resolve_vocabulary_path
from tests.llm.samples import (
    make_documents,
    make_text,
    read_sample_rows,
    load_training_tokenizer,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_pack(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def reference_chunks(rows, capacity):
    tokenizer = load_training_tokenizer()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from `(sequence, offset, length)` placements, asserting chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(1, 30), st.sampled_from([2, 10, 11, 15])), max_size=80
    )
)
def test_histogram_packing_plan_matches_reference(lengths):
    ranks, placements = defaultdict(list), []
    for entry in plan_packing(Counter(lengths), 30):
        for i in range(entry.sequences * entry.per_sequence):
            sequence, slot = divmod(i, entry.per_sequence)
            ranks[entry.length].append(entry.first_rank + i)
            placements.append(
                (
                    entry.first_sequence + sequence,
                    entry.first_offset + slot * entry.length,
                    entry.length,
                )
            )
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_sequence_lengths(placements) == reference_pack(lengths, 30)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            plan_packing(
                {length: 10**13 // (length + 50) for length in range(1, 4097)}, 4096
            )
        )
        < 30_000
    )


def test_sample_chunks_match_reference_and_pack_tightly(spark, data_dir):
    chunks = packed_pieces(spark, data_dir).collect()
    texts = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    assert sorted(row[:5] for row in chunks) == sorted(reference_chunks(texts, 4096))
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert (
        sequence_lengths[-1] <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_packs_edge_case_rows_and_preserves_token_ids(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, make_text(3000)),
        (None, "b"),
        *[(6, "c d")] * 40,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "length", "rank", "ids", "order"
    )
    options = {
        "tokenizer_path": resolve_vocabulary_path(TRAINING_VOCABULARY),
        "end_id": 1,
        "capacity": 16,
        "with_ids": True,
    }
    packed_df = pack_documents(docs_df, **options)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in chunks) == Counter(reference_chunks(texts, 16))
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in chunks
    )
    assert sorted(map(len, sequences.values())) == reference_pack(
        [row.length for row in chunks], 16
    )
    assert collect_sorted_tuples(
        pack_documents(docs_df.repartition(3), **options)
    ) == collect_sorted_tuples(packed_df)
    assert pack_documents(docs_df.limit(0), **options).collect() == []


@pytest.mark.parametrize("name", [TRAINING_VOCABULARY, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 2000)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    encode = text_encoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\u00a0\u0301Σİ's1.é🙂\0", "<|endoftext|>", "word"]
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(st.one_of(st.text(), st.lists(fragments).map("".join)), min_size=1))
    def assert_encoding_matches(texts):
        token_ids, offsets = encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_encoding_matches()
