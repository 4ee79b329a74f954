from random import Random

import pytest
from xxhash import xxh64_intdigest

from haberdash.llm.queries import near_duplicate_report
from haberdash.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.texts import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    stored,
    make_df,
    split_words,
)
from tests.support.tables import assert_same_rows, values


def fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints, max_distance: int = 3) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    )
    return groups(fingerprints, edges)


def expected_groups(rows) -> list[dict]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_near_duplicates({bits for _, bits in fingerprints})
    rows_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": bits,
            "component_id": min(
                (
                    other_id
                    for other_id, other_bits in rows_with_id
                    if other_bits in components[bits]
                ),
                default=None,
            ),
        }
        for doc_id, bits in fingerprints
    ]


def test_report_matches_all_pairs_comparison(spark, sample):
    expected = expected_groups(
        (row["doc_id"], row["text"]) for row in stored(sample, "documents")
    )
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    expected_hex = [
        {**row, "fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(near_duplicate_report(spark, sample), expected_hex)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_brute_force_hamming_search(spark, distance):
    rng, fingerprints = Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {
        0xABCDEF << 20 ^ low_bits for low_bits in rng.sample(range(1024), 60)
    }
    fingerprints_df = make_df(
        spark, [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(fingerprints_df, distance).collect()
    ]
    assert groups(fingerprints, edges) == group_near_duplicates(fingerprints, distance)


def test_assigns_group_to_every_edge_case_row(spark):
    expected = [
        {**r, "fingerprint": to_signed_int64(r["fingerprint"])}
        for r in expected_groups(make_edge_case_documents())
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, make_edge_case_documents())
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3_000)
    rows = [
        (None, long_text),
        (7, long_text),
        (3, f"{long_text.upper()} end"),
        (8, "a b"),
        (8, "a b"),
    ]
    rows += [(None, "c"), *((100 + n, "many copies") for n in range(500))]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 3, 8, 100]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
