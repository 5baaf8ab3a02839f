import random
import re
from itertools import combinations

import pytest
import xxhash

from gaugemill.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_documents,
)
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    connected_components,
    random_text,
    with_clashing_columns,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_duplicate_groups_match_brute_force(spark):
    texts = [
        random_text(seed, 500) + f" {suffix}" * suffix
        for seed in range(6)
        for suffix in range(6)
    ]
    texts += [
        None,
        "",
        " \t\x0b\r\n",
        "One",
        "one",
        "a B",
        "Ä b",
        "ä b",
        "a\xa0b",
        "a b c d",
    ]
    texts += [random_text(9, 40_000) + " x y" * 20_000, random_text(9, 40_000)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = connected_components(doc_ids, edges)

    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    expected = [(i, signed(fingerprints[i]), component_ids[i]) for i in [*doc_ids, 3]]
    expected.append((None, *expected[3][1:]))
    assert_rows(near_duplicate_documents(with_clashing_columns(docs_df)), expected)


@pytest.mark.parametrize(("max_bits", "segments"), [(2, 32), (3, 8), (1, 2), (0, 16)])
def test_grid_bucketing_preserves_connectivity_under_skew(spark, max_bits, segments):
    rng = random.Random(max_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_bits
    ]
    nodes = set(map(signed, fingerprints))

    nodes_df = make_df(spark, [(node,) for node in nodes], "node long")
    actual = collect_rows(
        link_fingerprints(nodes_df, max_bits, segments, block_rows=16)
    )
    expected = [(signed(a), signed(b)) for a, b in similar_pairs]
    assert connected_components(nodes, actual) == connected_components(nodes, expected)


def test_keeps_one_row_per_duplicate_group(spark):
    a, b, c = (random_text(seed, 2000) for seed in range(3))
    rows = [(5, a), (2, a + " more"), (None, a), (7, b), (7, b), (7, c)]
    rows += [(None, "x"), (9, None), (10, "")]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [rows[1], (7, b), (7, c), (None, "x"), (9, None)],
    )


@pytest.mark.parametrize("operator", [near_duplicate_documents, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert_rows(operator(documents(spark, [])), [])
