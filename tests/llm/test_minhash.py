import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hailyard.expected import load_expected_sql
from hailyard.llm import minhash
from hailyard.llm.jobs import document_duplicates
from hailyard.llm.minhash import drop_near_duplicates, near_duplicates
from hailyard.llm.shingles import min_max_signatures, shingle_sets
from tests.llm.samples import (
    make_documents,
    make_text,
    reference_connected_components,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


def shingles_by_hand(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_clusters(texts):
    shingles = dict(enumerate(map(shingles_by_hand, texts)))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


def apply_random_edits(words, n_edits, rng, replacements=10**6):
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(replacements)}"
    return " ".join(edited)


def test_sample_clusters_match_brute_force(spark, data_dir):
    assert_matches_sql(
        document_duplicates(spark, data_dir),
        data_dir,
        load_expected_sql("llm/document_duplicates"),
    )


def test_handles_short_empty_mixed_case_long_and_near_threshold_texts(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        None,
        "",
        " \n",
        "",
        "a b",
        "A\tb ",
        "a b c",
        "É b",
        "é b",
        "a\u00a0b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += [" ".join(words[:count]) for count in (104, 79)] + [
        " ".join(words[-count:]) for count in (84, 63)
    ]
    texts += [
        make_text(60_000),
        f"{make_text(2000, 1)} {make_text(60_000)}",
        f"{make_text(30_000)} {make_text(30_000, 2)}",
    ]
    expected = brute_force_clusters(texts)
    assert [row[0] for row in expected if not row[3]] == [5, 11, 14, 18]
    assert (
        collect_sorted_tuples(near_duplicates(make_documents(spark, texts))) == expected
    )


def test_large_lsh_buckets_do_not_miss_duplicates(spark, monkeypatch):
    """Cover near-duplicates that need more than one comparison each: missing originals, truncations and chains."""
    monkeypatch.setattr(minhash, "_FIRST_PARTNERS", 2)
    rng = random.Random(4)
    base_words = make_words(120, 7)
    chain_words = make_words(400, 8)
    texts = [
        apply_random_edits(base_words, rng.randint(2, 4), rng, replacements=2)
        for _ in range(250)
    ]
    texts += [
        apply_random_edits(base_words[: rng.randint(70, 120)], 2, rng)
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 20 < sum(row[3] for row in expected) < 200
    assert (
        collect_sorted_tuples(near_duplicates(make_documents(spark, texts))) == expected
    )


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(5)
    base_words = make_words(200, 9)
    pair_counts = []
    original_confirm = minhash._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    texts = [
        apply_random_edits(base_words, rng.randint(0, 10), rng) for _ in range(1000)
    ]
    assert collect_sorted_tuples(
        near_duplicates(make_documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert sum(pair_counts) < 1200


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    a, b, c = (make_text(40, seed) for seed in range(3))
    texts = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (4, c),
        (None, c),
        (None, c),
        (5, None),
        (6, None),
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts), "kept", "count", "row", "_rank", "component_id"
    )
    clusters = [(row[0], row[2]) for row in collect_sorted_tuples(near_duplicates(df))]
    assert clusters == [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (None, None),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.dtypes == df.dtypes
    assert [row[:2] for row in collect_sorted_tuples(deduplicated)] == [
        (1, a),
        (4, c),
        (5, None),
        (6, None),
        (None, c),
        (None, c),
    ]
    assert drop_near_duplicates(df.limit(0)).collect() == []


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    shingles = shingle_sets(pa.array(["a b c", "b c d"]), width=1)
    estimates = [
        np.mean(np.equal(*min_max_signatures(shingles, 50, seed)))
        for seed in range(2000)
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 100
