"""Encoding by joins against a library's encoder, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from screenwise.llm import byte_bpe

# The rank file's split pattern as its publisher writes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALPHABETS = ["ab", "aaaa", "abcdefgh", " ", "été東京 한국어", "0123", "\n\t ", "🙂👩‍👩‍👧", "=-_.", "'re 'll"]


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    with open(ranks_path(), "rb") as file:
        return byte_bpe.BytePairs(file.read())


@pytest.fixture(scope="module")
def encoder(pairs):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def made_up(seed, longest):
    r = random.Random(seed)
    letters = "".join(r.choices(ALPHABETS, k=r.randint(1, 3)))
    return "".join(r.choices(letters, k=r.randrange(longest)))


def test_joined_encodings_are_those_of_the_library(pairs, encoder):
    texts = [made_up(i, 300) for i in range(1500)] + [made_up(i, 20_000) for i in range(20)] + ["a" * 5000, "=" * 3001, "xy" * 4000]
    for text in texts:
        packed = pairs.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == encoder.encode_ordinary(text), text[:50]
        assert pairs.decode(packed) == text.encode()


def test_any_two_encodings_can_be_joined(pairs):
    for seed in range(500):
        text = made_up(seed, 200).encode()
        at = random.Random(seed).randint(0, len(text))
        assert pairs.join(pairs.tokens(text[:at]), pairs.tokens(text[at:])) == pairs.merge(text)


def test_both_ways_of_merging_agree(pairs):
    for seed in range(300):
        text = made_up(seed, 400).encode()[:500]
        assert pairs._merge_long(text) == pairs.merge(text)


def test_documents_come_back(spark, tmp_path, encoder):
    texts = [None, "", " ", "It's 12 o'clock.\n\n", "<|endoftext|>", made_up(3, 50_000), "word " * 100_000, "same", "same"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in byte_bpe.encoded_documents(spark, str(tmp_path), ranks_path()).collect()}
    for i, text in enumerate(texts):
        ids = encoder.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        assert found[i].n_tokens == len(ids) and found[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert byte_bpe.encoded_documents(spark, str(tmp_path / "none"), ranks_path()).count() == 0
