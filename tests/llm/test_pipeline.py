import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts of 60 and more different words.
GOOD = {i: " ".join(f"the garden{chr(97 + i)} house{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(40)) for i in range(8)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, GOOD[3]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark):
    texts = [*GOOD.values(), GOOD[0], None, "", GOOD[5] + (" " + GOOD[6]) * 400]
    rows = [(i, text, "en" if i % 3 else None, None if i == 1 else "s", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def kept(spark, tables, name, docs):
    result = dict(pipeline.STAGES)[name](spark, docs, tables)
    if name != "encoding":
        assert result.columns == docs.columns
    return sorted(r.doc_id for r in result.collect())


# Documents 0 to 7 are good, 8 repeats 0, 9 is null, 10 is empty, and 11 is very long and repeats itself.
@pytest.mark.parametrize("name, want", [
    ("language", [0, 1, 2, 3, 4, 5, 6, 7, 8, 11]),
    ("quality", [0, 1, 2, 3, 4, 5, 6, 7, 8]),
    ("near_duplicates", [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11]),
    ("decontamination", [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11]),
    ("encoding", list(range(12))),
])
def test_each_stage_keeps_clean_documents(spark, tables, name, want):
    docs = documents(spark)
    assert kept(spark, tables, name, docs) == want
    assert kept(spark, tables, name, docs.limit(0)) == []
