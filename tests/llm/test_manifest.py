import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidewell.llm.manifest import build_manifest, document_manifest, fold, leaf_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests, and the levels of siblings of each."""
    below, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf].append((nodes[run.start : i], nodes[i + 1 : run.stop]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], siblings


def manifest(rows):
    """``{doc_id: (leaf, subroot, root, proof, folded root)}`` by building every level in full."""
    by_lang = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_lang.setdefault(r.lang, []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: climb([leaf_of(r.doc_id, r.source, x, r.n_chars, r.text) for r in by_lang[x]]) for x in langs}
    root, tops = climb([trees[x][0] for x in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for r, own in zip(by_lang[lang], trees[lang][1]):
            leaf = leaf_of(r.doc_id, r.source, lang, r.n_chars, r.text)
            text = r.text
            if text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf_of(r.doc_id, r.source, lang, r.n_chars, text)
            for left, right in own + top:
                folded = digest(*left, folded, *right)
            proof = digest(*(d for left, right in own + top for d in left + right))
            out[r.doc_id] = leaf, trees[lang][0], root, proof, folded
    return out


def test_manifest_equals_one_built_level_by_level(spark, tables_dir):
    want = manifest(spark.read.parquet(f"{tables_dir}/documents.parquet").collect())
    rows = document_manifest(spark, tables_dir).collect()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in rows}
    assert got == want and len(rows) == len(want)
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    assert {r.verified for r in rows} == {True, False}


@pytest.mark.parametrize("sizes", [[1], [1, 1, 0, 9], [512, 513], [5000]])
def test_trees_of_many_sizes(spark, sizes):
    rows = [(i, None if g == 0 else f"g{g}", "x") for g, size in enumerate(sizes) for i in range(size)]
    df = spark.createDataFrame(rows, "n int, g string, root string").withColumn("leaf", leaf_hash(F.col("n"), F.col("g")))
    groups = [[leaf_of(i, None if g == 0 else f"g{g}") for i in range(size)] for g, size in enumerate(sizes) if size]
    root = climb([climb(leaves)[0] for leaves in groups])[0]
    got = build_manifest(df, "g", "n", "leaf")
    found = got.select("root", fold(F.col("row.leaf"), F.col("witness")).alias("folded"), "row.root").collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == {(root, root, "x")}


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a")] * 20 + [(None, None)], "n int, g string").withColumn("leaf", leaf_hash(F.col("n"), F.col("g")))
    got = build_manifest(df, "g", "n", "leaf").select("root", fold(F.col("row.leaf"), F.col("witness")).alias("folded")).collect()
    assert len(got) == 21 and len({x for r in got for x in r}) == 1
    assert build_manifest(df.limit(0), "g", "n", "leaf").collect() == []
