import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    place,
    prose,
    read_stored_texts,
)
from tillsight.llm.components import find_component_roots
from tillsight.llm.queries import simhash_groups
from tillsight.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows: list[tuple]) -> tuple[dict, dict]:
    fingerprints = {row: reference_fingerprint(row[1]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return fingerprints, reference_components(rows, edges)


@pytest.mark.parametrize(
    "text", ["one", "One TWO", "a b c d", "a a a a b", "É é x\x1cy z\x0cw", " ", ""]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(1, 2048), (3, 2048), (3, 25), (4, 2048)]
)
def test_edges_yield_same_components_as_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    noisy_bits = rng.sample(range(64), 26)
    centers = [rng.getrandbits(64) for _ in range(6)]
    fingerprints = {
        center
        ^ sum(
            1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 2 * max_distance))
        )
        for center, copies in zip(centers, [400, 8, 8, 8, 8, 8])
        for _ in range(copies)
    }
    signed_df = frame(
        spark,
        {"fingerprint": "bigint"},
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    edges = [
        (node % 2**64, root % 2**64)
        for node, root in find_near_duplicate_edges(
            signed_df, max_distance, max_bucket
        ).collect()
    ]
    expected = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )
    assert reference_components(fingerprints, edges) == expected
    assert 6 < len(set(expected.values())) < len(fingerprints)


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_component_roots_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(-20, 20)],
        (7, 7),
        (99, 0),
    ]
    roots = dict(
        find_component_roots(
            frame(spark, {"a": "bigint", "b": "bigint"}, edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 130), 100) | dict.fromkeys(
        [*range(-19, 20), 99], -20
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = prose(9, 3_000)
    rows = [*EDGE_CASE_DOCS, *[(i, f"{long_text} ending{i % 4}") for i in range(30)]]
    fingerprints, groups = reference_groups(rows)
    docs_df = documents(spark, rows)
    expected = [
        (
            row[0],
            fingerprints[row],
            min(groups[row], key=place)[0],
            sum(other in groups[row] for other in rows),
        )
        for row in rows
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, *row[2:])
        for row in near_duplicate_groups(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    representatives = {min(group, key=place) for group in groups.values()}
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(
        representatives
    )


def test_stored_document_groups_match_brute_force(spark, data):
    fingerprints, groups = reference_groups(read_stored_texts(data))
    expected = [
        (row[0], f"{value:016x}", min(groups[row])[0])
        for row, value in fingerprints.items()
    ]
    assert sorted(row[:3] for row in simhash_groups(spark, data).collect()) == sorted(
        expected
    )
