import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskframe.llm.queries import simhash_duplicates
from riskframe.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_multiset,
    create_df,
    generate_random_text,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def make_fingerprint_cluster(rng, size, max_flips, bit_positions=range(64)):
    centre = rng.getrandbits(64)
    fingerprints = [
        centre
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips)))
        for _ in range(size)
    ]
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_counters_match_brute_force_hamming_distance(radius):
    fingerprints = make_fingerprint_cluster(random.Random(radius), 330, 5)
    buckets = np.repeat([4, 1, 9, 2, 3], [1, 63, 64, 200, 2])
    actual_pairs = {
        pair
        for left, right in find_pairs_within_radius(fingerprints, buckets, radius)
        for pair in zip(left, right)
    }
    distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
    )
    assert actual_pairs == set(
        zip(
            *np.nonzero(
                np.triu((distances <= radius) & (buckets[:, None] == buckets), 1)
            )
        )
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(5)
    fingerprints = dict(
        enumerate(
            np.concatenate(
                [
                    make_fingerprint_cluster(rng, 500, 7, range(34, 64)),
                    make_fingerprint_cluster(rng, 100, 4),
                ]
            ).tolist()
        )
    )
    groups_df = group_fingerprints(
        create_df(spark, fingerprints.items(), "member bigint, fingerprint bigint"),
        max_bucket=40,
    )
    assert {
        row.member: row.leader for row in groups_df.collect()
    } == reference_components(fingerprints)


def test_groups_match_reference_for_edge_cases_long_texts_and_duplicates(
    spark, like_a_cluster
):
    long_text = generate_random_text(random.Random(2), 70_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} end",
                *["the same short text"] * 30,
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    rows = [*texts.items(), (3, "one"), (None, "one"), (None, "nobody else")]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            create_df(spark, rows, TEXT_SCHEMA), "fingerprint", "member", "row_key"
        )
    )
    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in [*texts, 3]
    ]
    expected += [
        (None, fingerprints[3], 3),
        (None, reference_fingerprint("nobody else"), None),
    ]
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups_df.collect()
    ) == to_multiset(expected)
    assert components[1] == components[2] == 0 and components[10] == 9


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (None, "a b c"),
        (3, "x y z"),
        (None, "p q r"),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA), "row_key")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "extra") for row in [rows[0], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [], TEXT_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = reference_components(fingerprints)
    assert to_multiset(simhash_duplicates(spark, tables)) == to_multiset(
        (k, f"{v:016x}", components[k]) for k, v in fingerprints.items()
    )
