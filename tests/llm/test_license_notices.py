import random
import re

import regex

from tidewell.llm.license_notices import (
    CHARACTERS_PER_EDIT, NOTICES, PHRASES, NoticeFinder, document_licenses, find_notices,
)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text):
    words = words_of(text)
    return sorted(
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_equal_a_plain_search(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in document_licenses(spark, tables_dir).collect()}
    for doc in docs:
        row, want = got[doc.doc_id], places(doc.text)
        starts = [i for i, _ in want]
        assert (row.n_words, row.n_base) == (len(words_of(doc.text)), len(want))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if want else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in want}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_odd_texts(spark):
    texts = [None, "", " ,\n", "MIT  License mit-license\nÉ", "x" * 2_000_000 + " Apache License", "mit licenses", "éMIT license",
             "mit license " * 3]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, spans int")
    rows = find_notices(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.n_words == len(words_of(texts[r.doc_id]))
        assert [(s.first_word, s.label) for s in r.spans if s.phrase] == places(texts[r.doc_id])
    assert find_notices(df.limit(0)).collect() == []
    assert find_notices(df, {}, {}).first().spans == []


def test_notices_with_errors_are_found_where_a_full_search_finds_them():
    finder, draw = NoticeFinder({}, NOTICES), random.Random(4)
    for _ in range(200):
        notice, label = draw.choice(list(NOTICES.items()))
        changed = list(notice)
        for _ in range(draw.randint(0, len(notice) // CHARACTERS_PER_EDIT + 1)):
            at = draw.randrange(len(changed))
            changed[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "q"])
        text = f"some words before {''.join(changed)} and after"
        limit = len(notice) // CHARACTERS_PER_EDIT
        whole = regex.search(f"(?b)(?:{notice}){{e<={limit}}}", " " + text + " ")
        found = [s for s in finder.find(text)[1] if s["label"] == label]
        assert bool(whole) <= bool(found), text
        if whole:
            assert min(s["edits"] for s in found) <= sum(whole.fuzzy_counts)
            assert any(s["first_word"] in (2, 3) for s in found)
    assert finder.find("released under the bsd license")[1] == []
    twice = "released under teh mit license released under the mit license " * 2
    assert [s["edits"] for s in finder.find(twice)[1]] == [2, 0, 2, 0]
