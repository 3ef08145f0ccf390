import os
import random

import pytest
import regex
import tiktoken

from shoplens.llm import queries, tokens
from tests.llm import brute

#: Made-up fragments that meet in every order: contractions, blanks, scripts, signs and rare white space.
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "世", "\xa0", "　",
         "x'", "😀", "\x1c", "\x85", "​", "R", "'S", "½", "́", "the", "token", "ization"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        return tokens.Vocabulary(tokens.parse_ranks(lines))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_split_and_encode_like_the_pattern_and_the_ranks(vocabulary, reference):
    draw = random.Random(3)
    for _ in range(5000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 14)))
        assert tokens.split_pieces(text) == regex.findall(tokens.SPLIT_PATTERN, text)
        ids = vocabulary.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert "".join(tokens.decode_stream(vocabulary.bytes, ids)) == text


def test_every_character_is_classed_alike(vocabulary, reference):
    text = "".join(f"a{chr(c)}1{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for begin in range(0, len(text), 100_000):
        part = text[begin:begin + 100_000]
        assert vocabulary.encode(part) == reference.encode_ordinary(part)


def test_long_pieces_leave_the_transducer_before_their_end(vocabulary, reference):
    piece = "abcdefgh" * 4000
    assert vocabulary.encode(piece) == reference.encode_ordinary(piece)
    assert max(len(tail) for tail, _, _ in vocabulary._states) < 200


def test_forgetting_changes_nothing(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    text = "forgetful workers restart their tables now and then, without harm"
    assert vocabulary.encode(text) == reference.encode_ordinary(text)


def test_columns_stay_and_null_is_empty(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "hello world", 7)], "doc_id long, text string, token_ids_ int")
    coded = tokens.encode(docs, queries.rank_file())
    assert coded.columns == ["doc_id", "token_ids", "token_ids_"]
    back = tokens.decode(coded, queries.rank_file())
    assert back.columns == docs.columns
    assert sorted((r.token_ids_, r.text) for r in back.collect()) == [(5, ""), (6, ""), (7, "hello world")]
    assert tokens.encode(docs.limit(0), queries.rank_file()).count() == 0


def test_query_is_a_round_trip(spark, odd_dir, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.token_round_trip(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), brute.sha256(" ".join(map(str, ids))))
        assert r.decoded_sha256 == brute.sha256(texts[r.doc_id])
