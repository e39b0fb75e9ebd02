import re
from collections import Counter, defaultdict

from tidewell.llm import source_divergence as audit


def brute_force(rows):
    """All distances with a count for every kept term of every source."""
    found, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((r.text or "", r.lang or "", r.source or "") for r in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        found[lang, source] += terms
        holding[lang] += Counter(terms.keys())
    out = set()
    for lang, documents in holding.items():
        kept = [t for t, n in documents.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: shares(c) for (x, s), c in found.items() if x == lang}
        whole = shares(sum((c for (x, _), c in found.items() if x == lang), Counter()))
        for source, p in sources.items():
            gap = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
            pairs = {s: sum(gap(q, t) for t in kept) for s, q in sources.items() if s != source}
            terms = {t: gap(whole, t) for t in kept if found[lang, source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 200)):
                order = sorted(values, key=lambda x: (-values[x], x.encode()))[:most]
                out |= {(lang, source, part, item, values[item], i + 1) for i, item in enumerate(order)}
    return out


def test_divergence_equals_a_count_of_every_term(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    want = brute_force(docs.collect())
    rows = audit.document_divergence(spark, tables_dir).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_odd_rows(spark):
    rows = [("a b", "x y", "s"), ("a B c", "x y", "s"), ("A, a", "x y", None), (None, "x y", "t"), ("a b", None, "s"), ("é 1 é", "z", "s"),
            ("rare", "z", "t")] + [("É d é", "w", "only")] * 3
    df = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, value int")
    got = audit.source_divergence(df).collect()
    assert {tuple(r) for r in got} == brute_force(df.collect()) and len(got) == len(set(got))
    few = audit.source_divergence(df.limit(2)).collect()
    assert few == [] == audit.source_divergence(df.limit(0)).collect()
