"""Prefixes of the shingle join: no similar pair is lost, and longer prefixes ask for more."""

import itertools
import random

import numpy as np

from tracklink.llm.ngram_join import _all_shingles, _rare_prefixes, _shared_elsewhere, shares_prefix, similar_groups


def test_similar_sets_share_prefixes_of_any_length():
    rng = np.random.default_rng(3)
    passed = dict.fromkeys((1, 4, 16), 0)
    for _ in range(3000):
        x = np.unique(rng.integers(0, 1 << 40, rng.integers(1, 120)).astype(np.uint64))
        kept = rng.random(len(x)) < rng.choice([0.2, 0.85, 0.95])
        y = np.union1d(x[kept], rng.integers(0, 1 << 40, rng.integers(1, 12)).astype(np.uint64))
        common = len(np.intersect1d(x, y))
        similar = 100 * common >= 80 * (len(x) + len(y) - common)
        for matches in passed:
            shared = shares_prefix(x, y, matches, 80)
            assert shared or not similar
            passed[matches] += shared and not similar
    assert passed[1] > passed[4] > passed[16]


def test_shingles_shared_within_and_between_slices_are_counted_once(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(rng.choice(values, rng.integers(0, 40))) for _ in range(60)]
    sets[7] = sets[0]
    rows = [(k, bytearray(s.tobytes())) for k, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "name long, shingles binary")
    holders = {v: sum(v in s for s in sets) for v in values}
    expected = {k: sum(holders[v] > 1 for v in s) for k, s in enumerate(sets)}
    for partitions in (1, 7, 60):
        counted = {r["name"]: r["shared"] for r in _shared_elsewhere(table.repartition(partitions, "name"), 5).collect()}
        assert {k: counted.get(k, 0) for k in expected} == expected
    same = table.where("name in (0, 7)").selectExpr("0L name", "shingles").repartition(2)
    assert not any(r["shared"] for r in _shared_elsewhere(same, 5).collect())


def test_documents_with_more_candidates_must_share_more(spark):
    rng = random.Random(4)

    def words(count):
        return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(count)]

    common, pair = words(40), words(40)
    texts = [" ".join(common + words(3)) for _ in range(40)] + [" ".join(pair + words(3)) for _ in range(2)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    matches = {r["doc_id"]: r["matches"] for r in _rare_prefixes(_all_shingles(documents, 5), 80).collect()}
    assert min(matches[k] for k in range(40)) > max(matches[40], matches[41]) >= 1


def test_groups_of_edited_copies_equal_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    originals = [rng.choices(vocabulary, k=rng.randint(20, 160)) for _ in range(6)]
    texts = []
    for _ in range(150):
        text = list(rng.choice(originals))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts.append(" ".join(text[rng.choice([0, 0, 8]):]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if v == high else v for v in label]
    assert 6 < len(set(label)) < 150
    rows = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))
