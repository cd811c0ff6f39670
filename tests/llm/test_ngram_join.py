"""The similarity join against a comparison of all pairs."""

from functools import partial

import numpy as np
import pytest

from aftermath.llm import ngram_join
from aftermath.llm.components import connected_components
from aftermath.llm.ngram_join import combinations, similar_documents, without_near_copies
from aftermath.llm.similar_sets import sketch, spanning_links, without_chains
from corpus import LOWER, WORD, frame, prose


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reachable(ids, linked):
    """The smallest id that links lead to, by repeated passing on."""
    out = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(out[i], out[j])
            changed |= out[i] != low or out[j] != low
            out[i] = out[j] = low
    return out


def expected(rows, width, percent):
    sets = [shingles(r[1], width) for r in rows]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, smallest_reachable([r[0] for r in rows], linked)))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    docs = frame(spark)
    rows = docs.collect()
    got = similar_documents(docs, width=width, percent=percent)
    assert sorted(map(tuple, got.collect())) == expected(rows, width, percent)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_stay_whole_when_clusters_are_taken_apart(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "without_chains", partial(without_chains, largest=1))
    docs = frame(spark)
    assert sorted(map(tuple, similar_documents(docs, width=width, percent=percent).collect())) == expected(docs.collect(), width, percent)


def test_a_chain_of_unlike_sets_is_no_cluster(spark):
    """Each set shares an entry with the next, but only the last two are similar."""
    rng = np.random.default_rng(3)
    items = [rng.integers(0, 2**64, 100, np.uint64) for _ in range(40)]
    items.append(np.append(items[-1][1:], np.uint64(5)))
    sets = spark.createDataFrame([(k, 100, bytearray(sketch(x)), [k, k + 1]) for k, x in enumerate(items)], "node long, size long, sketch binary, entries array<long>")
    clusters = sets.selectExpr("node", "0L AS cluster", "size")
    assert sorted(r.node for r in without_chains(clusters, sets, 90, largest=10).collect()) == [39, 40]
    assert without_chains(clusters, sets, 90).count() == 41


def test_empty_table_and_null_ids(spark):
    docs = frame(spark)
    assert similar_documents(docs.limit(0)).count() == 0
    nulls = frame(spark, [(None, prose(1, 60), *[None] * 5), (4, prose(1, 60), *[None] * 5), (None, None, *[None] * 5)])
    assert sorted(r.component_id or -1 for r in similar_documents(nulls).collect()) == [-1, 4, 4]


def test_sets_at_the_threshold_share_a_combination():
    rng = np.random.default_rng(5)
    for n in [*range(1, 60), 99, 200, 777, 3000]:
        items = rng.integers(0, 2**64, n, dtype=np.uint64)
        for percent in (80, 90):
            drop = int(n * (100 - percent) / percent / 2)  # replaced items differ on both sides
            while drop and 100 * (n - drop) < percent * (n + drop):
                drop -= 1
            other = np.concatenate([items[drop:], rng.integers(0, 2**64, drop, dtype=np.uint64)])
            assert np.intersect1d(combinations(np.sort(items), percent), combinations(np.sort(other), percent)).size


def test_spanning_links_connect_what_all_links_connect():
    sets = [np.unique(np.arange(k * 3, k * 3 + 60, dtype=np.uint64)) for k in range(30)] + [np.arange(900, 950, dtype=np.uint64)]
    links = spanning_links(np.arange(31), sets, 90)
    assert len(links) == 29 and {x for link in links for x in link} == set(range(30))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7), (None, 3), (300, 301), (301, 302), (302, 300)] * 2
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[k] for k in range(41)}) == len({found[k] for k in range(100, 160)}) == len({found[k] for k in (300, 301, 302)}) == 1
    assert len(found) == 104 and len(set(found.values())) == 3


def test_one_of_each_group_stays(spark):
    base = prose(8, 200)
    near = " ".join("other" if k == 90 else w for k, w in enumerate(base.split(" ")))
    docs = frame(spark, [(k, t, str(k), k, None, None, None) for k, t in enumerate([base, near, prose(9, 200), base, None, None])])
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5]


@pytest.mark.parametrize("size", [400, 3_000, 20_000])
def test_few_index_entries_find_pairs_at_the_threshold(size):
    """Long sets with 32 entries: of pairs whose similarity is just 80 %, none of a thousand is missed."""
    rng = np.random.default_rng(size)
    for k in range(1_000):
        items = rng.integers(0, 2**64, size + size // 9, np.uint64)
        own = size // 9 if k % 2 else 0  # half of the pairs: one set holds the other
        first = np.sort(items[: size])
        second = np.sort(items[own:] if own else items[: -(-size * 4 // 5)])
        assert 0.8 <= len(np.intersect1d(first, second)) / len(np.union1d(first, second)) < 0.81
        assert np.intersect1d(combinations(first, 80, 32), combinations(second, 80, 32)).size
