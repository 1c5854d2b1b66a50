"""Token ids, counts and packing against the tokenizer libraries."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkrank.llm import byte_pairs, packing, token_counts

TEXTS = [None, "", " ", "one", "don't  stop\n\n they're 12 34,5  ", "a\x1c b", "x" * 3000, "aaaaaaa" * 30, "日本語 テスト　です", "İstanbul ǅ éa é",
         "x²y½3 a_b __ Σας ΟΔΟΣ don't're Ⅷ", "The cat sat, the cat ran. " * 900]


@pytest.fixture(scope="module")
def encoding(tokenizers):
    ranks = byte_pairs.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    # A repeated row, a null id and a column with the name of a result
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_pairs_equal_the_library_and_decode(spark, docs, encoding, tokenizers):
    got = byte_pairs.encode_documents(docs, f"{tokenizers}/byte_bpe_multi_50k.tiktoken", decode=True).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert r["decoded"] == text.encode()


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aab th'se.  \n1é"), max_size=60), min_size=1, max_size=4))
def test_merge_replay_of_any_text(texts, tokenizers, encoding):
    coder = byte_pairs.byte_pairs(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == [encoding.encode_ordinary(t) for t in texts]


def test_packing_keeps_every_token_once(spark, docs, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    pieces = packing.pack_documents(docs, path, end_id=2, capacity=256).toPandas()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = pieces[pieces["doc_id"] == i].sort_values("start", kind="stable")
        ids = np.frombuffer(b"".join(own.drop_duplicates("start")["ids"]), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"aBİıſßΣς'.,! \n1²é", "e\u0301", "BİLGİ", "don't", "<|endoftext|>", "ǅ", "\u0307"]), max_size=12).map("".join))
def test_ids_of_any_text_equal_the_library(tokenizers, text):
    coder = packing.word_ids(f"{tokenizers}/word_bpe_49k.json")
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), min_size=1))
def test_histogram_slots_fill_packs_without_overlap(counts):
    used = {}
    for length, first, count, offset, sequence in packing.pack_histogram(counts, 50):
        for i in range(count):
            used.setdefault(sequence + i, []).append((offset, length))
    assert sum(len(x) for x in used.values()) == sum(counts.values())
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 50


@settings(max_examples=200, deadline=None)
@given(text=st.text(st.sampled_from("ab 's.\n"), max_size=200), edits=st.lists(st.tuples(
    st.integers(0, 220), st.integers(0, 60), st.text(st.sampled_from("ab 's.\n"), max_size=60)), max_size=4))
def test_edited_counts_equal_a_new_count(text, edits, encoding):
    old, token_counts.SEGMENT = token_counts.SEGMENT, 8
    try:
        count = lambda t: len(encoding.encode_ordinary(t))
        tree = token_counts.SegmentTree(text, count)
        for start, deleted, inserted in edits:
            tree.edit(start, deleted, inserted)
            text = text[:start] + inserted + text[start + deleted:]
            assert tree.text == text and tree.tokens[1] == count(text)
    finally:
        token_counts.SEGMENT = old


def test_an_edit_encodes_little_again(spark, tokenizers):
    long = "The cat sat on the mat. " * 2000
    docs = spark.createDataFrame([(1, long, [(24000, 3, "dog")]), (2, None, None)],
                                 "doc_id long, text string, edits array<struct<start: long, deleted: long, inserted: string>>")
    a, b = token_counts.count_tokens(docs, f"{tokenizers}/byte_bpe_multi_50k.tiktoken").orderBy("doc_id").collect()
    assert a["encoded_again"] < 5000 and b["n_tokens"] == 0


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    assert packing.pack_documents(none, f"{tokenizers}/word_bpe_49k.json").count() == 0
    assert byte_pairs.encode_documents(none, f"{tokenizers}/byte_bpe_multi_50k.tiktoken").count() == 0
