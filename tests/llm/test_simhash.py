"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from churnhouse.llm import jobs, simhash
from churnhouse.llm.bktree import build_tree, search_tree
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import create_dataframe, values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, radius):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def generate_fingerprint_chains(count):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        mutated = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        fingerprints += [mutated] * (mutated not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_exactly_the_fingerprints_within_radius(radius):
    fingerprints = np.array(generate_fingerprint_chains(300), np.uint64)
    tree, input_indices = build_tree(fingerprints[:200])
    query_indices, node_indices = search_tree(tree, fingerprints, radius)
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints[:200]) <= radius
    )
    assert sorted(zip(query_indices, input_indices[node_indices])) == list(
        map(tuple, expected)
    )
    parent, distance = np.divmod(tree.edges, 65)
    assert (
        np.bitwise_count(tree.fingerprints[1:] ^ tree.fingerprints[parent]) == distance
    ).all()


@pytest.mark.usefixtures("no_broadcast")
def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = dict(enumerate(generate_fingerprint_chains(600)))
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges = simhash.link_fingerprints(
        create_dataframe(spark, signed_rows, "fingerprint bigint, node bigint"),
        2,
        max_bucket=6,
    )
    assert reference_connected_components(
        fingerprints, values(edges)
    ) == reference_groups(fingerprints, 2)


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark, tmp_path):
    originals = [generate_text(seed, 500) for seed in range(12)]
    edited = [
        f"{text} {suffix}"
        for text in originals
        for suffix in ("", "one", "one two three")
    ]
    rows = [
        *enumerate([*edited, originals[0].replace("a", "A"), "a b", "A\tB"], -5),
        *edge_case_texts(),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None},
        2,
    )
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 3

    actual = jobs.simhash_groups(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    )
    assert Counter(values(actual)) == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups.get(doc_id))
        for doc_id, _ in rows
    )


def test_rejects_radius_too_large_for_fingerprint(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.group_near_duplicates(documents(spark, []), radius=63)
