import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewell.llm.byte_bpe import PATTERN, ByteBpe, decode_ids, encode_texts, read_ranks, vocabulary
from tidewell.llm.packed_ids import pack, read_packed, tokenizer_json, unpack, write_packed
from tidewell.llm.token_counts import LongestMatch, count_tokens

ODD = [None, "", " ", "  two  spaces ", "a\n\nb \n c", "it's we'll", "日本語テキスト", "é" * 300, "a" * 2000, "x " * 50, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary())


def random_texts(n):
    draw = random.Random(3)
    letters = ["ab", "ththeerin", "aA b", "abc  \n\t", "0123", "!?.,-=_*#", "'st re ' ", "éèà日 a"]
    return ["".join(draw.choice(draw.choice(letters)) for _ in range(draw.choice([3, 30, 400]))) for _ in range(n)]


def test_encoding_equals_the_public_library_and_decodes_to_the_text(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(300)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for row in decode_ids(encode_texts(df, vocabulary()), vocabulary()).collect():
        text = texts[row.doc_id] or ""
        assert bytes(row.ids) == np.array(library.encode_ordinary(text), "<u4").tobytes(), text
        assert bytes(row.decoded).decode() == text
    at_once = encode_texts(df, vocabulary(), decode=True)
    assert at_once.exceptAll(decode_ids(encode_texts(df, vocabulary()), vocabulary())).count() == 0
    assert encode_texts(df.limit(0), vocabulary(), decode=True).collect() == []


def test_joining_halves_gives_the_merge_of_the_whole(ranks):
    codec = ByteBpe(ranks)
    for text in random_texts(100):
        run = text.encode()
        assert codec._reduce(run) == codec._merge(run) == codec._merge_long(run)


def test_longest_match_counts(spark, ranks):
    def brute(word):
        n = at = 0
        while at < len(word):
            end = next(e for e in range(min(len(word), at + 200), at, -1) if word[at:e] in ranks)
            n, at = n + 1, end
        return n

    matcher = LongestMatch(list(ranks))
    for text in random_texts(200):
        assert matcher.count(text.encode()) == brute(text.encode())
    df = spark.createDataFrame([(1, None), (2, " a  b "), (3, "")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(df, vocabulary()).collect()}
    assert got == {1: (0, 0), 2: (2, 2), 3: (0, 0)}


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 20])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    assert (unpack(data, 1001, bits) == ids).all()


def test_packed_files_hold_all_ids_in_document_order(spark, tmp_path):
    library = Tokenizer.from_str(tokenizer_json())
    library.encode_special_tokens = True
    texts = ODD + random_texts(60) + ["word " * 70_000]  # the last one spans several blocks
    df = spark.createDataFrame([(i * 7 % 1000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    files = write_packed(df, tokenizer_json(), str(tmp_path), end_id=2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_packed(files).collect()}
    start = 0
    for doc_id, text in sorted((i * 7 % 1000, t) for i, t in enumerate(texts)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert len(got) == len(texts)
    empty = write_packed(df.where(F.lit(False)), tokenizer_json(), str(tmp_path / "none"), end_id=2)
    assert read_packed(empty).collect() == []
