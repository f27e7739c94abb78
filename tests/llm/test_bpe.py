"""Encoding equals the public tokenizer library on built texts, whatever the sizes of the tree's leaves."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from vitalframe.llm import bpe

ALPHABETS = ["a", "ab", " \n'srevx", "the a", "aé ü　\t\n 1'll", "=-_* \n"]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_path):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(rank_path), special_tokens={})


@pytest.mark.parametrize("leaf_chars, leaf_bytes", [(4, 2), (7, 3), (20, 5), (100, 64)])
def test_joined_halves_equal_one_pass(monkeypatch, rank_path, library, leaf_chars, leaf_bytes):
    monkeypatch.setattr(bpe, "LEAF_CHARS", leaf_chars)
    monkeypatch.setattr(bpe, "LEAF_BYTES", leaf_bytes)
    coder, rng = bpe.ByteBpe(bpe.load_ranks(rank_path)), random.Random(leaf_chars)
    for _ in range(400):
        alphabet = rng.choice(ALPHABETS)
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 300)))
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_rows_of_every_kind(spark, rank_path, library):
    texts = [None, "", " ", "plain words", "plain words", "x" * 50_000, "é" * 40_000 + " end", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("tokens", F.lit("taken"))
    rows = bpe.tokenized(docs, rank_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, rank_path):
    assert bpe.tokenized(spark.createDataFrame([], "doc_id long, text string"), rank_path).count() == 0


def test_columns_round_trip(spark, rank_path, library):
    docs = spark.createDataFrame([("two words",), ("",), (None,)], "text string")
    coded = docs.withColumn("ids", bpe.encode(spark, F.col("text"), rank_path))
    for row in coded.withColumn("bytes", bpe.decode(spark, F.col("ids"), rank_path)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def test_new_short_words_are_merged_together(monkeypatch, rank_path, library):
    """Texts full of words that occur once must not cost a merge of their own for each word."""
    coder, rng = bpe.ByteBpe(bpe.load_ranks(rank_path)), random.Random(3)
    texts = [" ".join("".join(rng.choices("aeinrstéß=", k=rng.randint(1, 20))) for _ in range(200)) for _ in range(20)]
    want = [library.encode_ordinary(text) for text in texts]
    monkeypatch.setattr(coder, "_merge", None)
    ids, ends = coder.encode_all(texts)
    assert [ids[start:end].tolist() for start, end in zip([0, *ends], ends)] == want
