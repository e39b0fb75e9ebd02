import random
import re
from collections import Counter

from tidewell.llm.decontamination import find_passages
from tidewell.llm.language_id import fit_languages, predict_languages
from tidewell.llm.quality_rules import judge_quality, quality_verdicts
from tidewell.llm.shards import document_shards
from tidewell.llm.text_measures import with_repeated_words, with_word_measures
from tidewell.llm.transcripts import fit_speakers, parse_transcripts
from tidewell.llm.url_filter import RULES, filter_urls, page_verdicts


def test_measures_equal_plain_python(spark):
    texts = [None, "", "a a a a", "a b c\n\na b c\n x\n x", "# $ é&", "one two", "a b c d a b c", " \t\x0b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in with_repeated_words(with_word_measures(df)).collect():
        text = texts[r.i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_different_words_are_not_repeated_in_a_very_long_text(spark):
    # The hashes of these two windows are equal in their lower 43 bits.
    alike = " y z ".join(f"a{i} b{i} c{i}" for i in (174210, 379122))
    df = spark.createDataFrame([("x " * 2**20 + alike,)], "text string")
    assert with_repeated_words(with_word_measures(df)).first().n_repeat_words == 2**20


def test_quality_limits_follow_the_group(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}#" for i in range(80))
    rows = [(i, plain, "en", "a") for i in range(20)] + [(i, marked, None, "b") for i in range(30, 260)]
    rows += [(900, marked, "en", "a"), (901, None, None, None), (902, "short", "xx", "a")]
    df = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, source string, kept boolean")
    kept = {r.doc_id: r.kept for r in judge_quality(df).select("document.doc_id", "kept").collect()}
    assert len(kept) == len(rows) and all(kept[i] for i in range(30, 260))
    assert not kept[901] and not kept[902]
    assert judge_quality(df.limit(0)).collect() == []


def test_upper_quality_limit_follows_a_source_with_many_tables(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    table = plain.replace("0 ", "0 | ").replace("5 ", "5 | ").replace("7 ", "7 | ")
    junk = " ".join(f"word{i}###" for i in range(80))
    texts = [plain] * 200 + [table] * 100 + [junk] * 10
    rows = [(i, text, "en", source) for source in ("shop", "prose") for i, text in enumerate(texts)
            if source == "shop" or text != table or i % 10 == 0]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = judge_quality(df).where("kept").select("document.*").collect()
    found = Counter((r.source, r.text) for r in kept)
    assert found == {("shop", plain): 200, ("shop", table): 100, ("prose", plain): 200}


def test_quality_of_short_texts_and_of_runs(spark, tables_dir):
    short = spark.createDataFrame([(i, "few words", "en", "") for i in range(300)], "doc_id long, text string, lang string, source string")
    assert {(r.base_failed, r.kept) for r in judge_quality(short).collect()} == {(True, False)}
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    once, again = (judge_quality(d, ["doc_id"]).collect() for d in (docs, docs.repartition(7)))
    assert Counter(once) == Counter(again)


def test_quality_keeps_good_documents(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = quality_verdicts(spark, tables_dir).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_passages_are_found_whatever_surrounds_them(spark):
    passage = " ".join(f"item{i}" for i in range(30))
    noise = " ".join(f"noise{i}" for i in range(50))
    changed = passage.replace("item0 ", "other ")
    docs = [(1, f"{noise} {passage.upper()}, {noise}"), (2, noise), (3, None), (4, ""), (5, passage), (6, f"x {changed}"),
            (7, f"{noise} {passage[:100]} {noise}")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, start int")
    items = spark.createDataFrame([(9, passage), (9, passage), (8, "too short"), (7, None)], "item_id long, text string")
    unnamed = spark.createDataFrame([(None, passage)], items.schema)
    assert {r.doc_id for r in find_passages(df, unnamed).collect()} == {1, 5, 6}
    got = {(r.doc_id, r.item_id): (r.start, r.similarity) for r in find_passages(df, items).collect()}
    assert got[1, 9] == (50, 1.0) and got[5, 9] == (0, 1.0) and set(got) == {(1, 9), (5, 9), (6, 9)}
    assert find_passages(df, items.limit(0)).collect() == [] == find_passages(df.limit(0), items).collect()


def test_languages(spark):
    rows = [(i, f"the house and the garden number {i}", "en") for i in range(30)]
    rows += [(i, f"das haus und der garten nummer {i}", "de") for i in range(30, 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df)
    tests = [(1, "The garden and the house"), (2, "der garten und das haus"), (3, None), (4, "12 !?"), (5, "")]
    got = predict_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert predict_languages(df, fit_languages(df.limit(0))).first().lang_pred == "und"


def test_copies_do_not_outweigh_their_language(spark):
    rows = [(f"the house and the garden number {i}", "en") for i in range(20)]
    once, copied = (spark.createDataFrame(r, "text string, lang string") for r in (rows, rows + rows[:1] * 500))
    assert (fit_languages(once).trigrams == fit_languages(copied).trigrams).all()


def test_urls(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x=/de/", "http://example.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/", "http://x.com/de/a#b", "http://notorg/", "http://org", "https://bad.net", "https://m.bad.net/x"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    hosts = spark.createDataFrame([("bad.net",)], "host string")
    got = filter_urls(pages, RULES, hosts).orderBy("page.page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        (None, "allow"), (None, "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow"), (None, "allow"), (None, "block"), (None, "block"),
    ]
    assert (got[2].host, got[2].path) == ("a.example.org", "/es/1")


def test_unwanted_words_are_whole_words_of_the_host(spark, tmp_path):
    hosts = {"downloads.a.net": "allow", "threads.net": "allow", "alphabets.net": "allow", "ads.a.net": "block",
             "best-casino.net": "block", "m.poker.net:80": "block"}
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(hosts)], "page_id int, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.host: r.verdict for r in page_verdicts(spark, str(tmp_path)).collect()} == hosts


def test_shards_are_even_and_numbered(spark, tables_dir):
    rows = document_shards(spark, tables_dir).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.3 * min(sizes.values())
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_transcripts(spark):
    # Chat turns made up for this test.
    labelled = [([("user", f"User: how is {i}?"), ("assistant", f"\nAssistant: fine {i}.\nMore.")],) for i in range(20)]
    model = fit_speakers(spark.createDataFrame(labelled, "turns array<struct<role:string,text:string>>"))
    text = "User: why?\n\nAssistant: because.\nSo it is.\n\nUser: thanks"
    df = spark.createDataFrame([(1, text), (2, None), (3, " ")], "turns int, text string")
    got = parse_transcripts(df, model).orderBy("transcript.turns").collect()
    assert [tuple(t) for t in got[0].turns] == [("user", "why?"), ("assistant", "because.\nSo it is."), ("user", "thanks")]
    assert [r.rendered for r in got[1:]] == ["", ""] and got[0].rendered.startswith("<|user|>\nwhy?\n<|end|>\n")


def test_turns_keep_all_their_text(spark):
    # Chat turns made up for this test.
    answer = "\nAssistant: fine {}.\nMore.\n\nAnd more.\nEnd."
    labelled = [([("user", f"\nUser: hello.\nHow is {i}?"), ("assistant", answer.format(i))] * 2,) for i in range(20)]
    model = fit_speakers(spark.createDataFrame(labelled, "turns array<struct<role:string,text:string>>"))
    said = "Do this.\nNote: save first\n# Installation guide\n\n[1] Smith\n    x = 1\n\n    y = 2"
    text = f"User: Note: how?\n\nAssistant: {said}\n\nUser:\n    z = 3\n"
    assert model.turns(text) == [("user", "Note: how?"), ("assistant", said), ("user", "    z = 3")]


def test_passages_changed_to_the_least_similarity_are_found(spark):
    draw = random.Random(8)
    items = [[f"w{draw.randrange(5000)}" for _ in range(draw.randint(15, 60))] for _ in range(150)]

    def shingles(words):
        return Counter(zip(*(words[i:] for i in range(5))))

    docs, want = [], set()
    for i, words in enumerate(items):
        for side in range(2):
            changed = list(words)
            for n in range(1, 8):  # words at one edge, until the similarity is just 0.8 or more
                again = list(changed)
                again[n - 1 if side else -n] = f"new{n}"
                a, b = shingles(words), shingles(again)
                if (a & b).total() < 0.8 * (a | b).total():
                    break
                changed = again
            docs.append((len(docs), " ".join(["x", "y", *changed, "z"])))
            want.add((docs[-1][0], i))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    passages = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_passages(df, passages).collect()}
    assert len(got & want) >= 0.99 * len(want) and got <= want
