import random

from tidewell.llm.near_duplicates import near_duplicates


def brute_force(texts, size, percent):
    """Components and set sizes by comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text in texts:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 4) for _ in range(80)] for _ in range(3)]
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "one two"), (7, "one two three four")]
    for i in range(40):  # chains of copies with a few words changed
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "new" + str(draw.randint(0, 9))
        texts.append((10 + i, " ".join(words)))
    df = spark.createDataFrame(
        [(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string"
    )
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, 3, 85).collect()}
    assert got == brute_force(texts, 3, 85)
    assert len({c for _, c in got.values()}) < len(texts) - 10
    assert near_duplicates(df.limit(0)).collect() == []
