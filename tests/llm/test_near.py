import random
from itertools import combinations

from reviewlens.llm.near import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def test_groups_match_brute_force(spark, rows):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 9, 60, 200]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[0].upper(), texts[0]]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
             for r in near_duplicates(rows([*enumerate(texts), (None, texts[0])])).collect()}
    assert found.pop(None) == (len(sets[0]), None, True)
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 20


def test_empty_table(spark, rows):
    assert near_duplicates(rows([])).count() == 0


def test_pairs_inside_a_crowd_that_shares_a_passage(spark, rows):
    # Made-up texts: all share a long passage, and only each pair is near otherwise.
    rng = random.Random(3)
    passage = [f"p{k}" for k in range(120)]
    texts = []
    for pair in range(1500):
        own = [f"w{pair}x{k}" for k in range(80)]
        texts += [" ".join(passage + own), " ".join(passage + own[:-12] + [f"e{rng.random()}" for _ in range(12)])]
    found = near_duplicates(rows(enumerate(texts))).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_weak_pairs_inside_a_crowd_that_shares_most_of_its_text(spark, rows):
    # Made-up texts: 85% is shared by all, which makes them 0.74 alike; only pairs are 0.76 to 0.80 alike.
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(170)]
    texts = []
    for pair in range(1500):
        own, edited = [f"w{pair}x{k}" for k in range(30)], rng.randint(22, 26)
        texts += [" ".join(passage + own), " ".join(passage + own[:-edited] + [f"e{pair}x{k}" for k in range(edited)])]
    found = near_duplicates(rows(enumerate(texts))).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}
