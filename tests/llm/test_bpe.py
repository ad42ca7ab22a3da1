"""DuckDB BPE against the tiktoken library, and the round trip through decoding."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from tests.llm.test_pieces import PATTERN
from viewlens.llm.bpe import RANKS, decode_documents, document_tokens, encode_documents, read_ranks
from viewlens.llm.vocabulary import read_vocabulary


def odd_texts():
    """Invented texts with rare characters, long runs and repeated rows."""
    rng = random.Random(4)
    words = ["the", " The", "'s", "'ll", " für", "日本語", "😀", "\n\n", "  ", "1234567", "!!??", "\t", "é", "naïve", "\x00", "<|endoftext|>", "\r\n", "ا", "　"]
    texts = ["".join(rng.choices(words, k=rng.randrange(0, 80))) for _ in range(150)]
    return [*texts, texts[0], None, "", "a" * 300, " " * 50, "ab" * 100 + " x", " ".join(rng.choices(words, k=40000))]


def test_same_as_the_library(spark, tmp_path):
    texts = odd_texts()
    rows = [(i, t, b"x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids binary").write.parquet(f"{tmp_path}/documents.parquet")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(read_vocabulary(RANKS)), special_tokens={})
    got = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, str(tmp_path), os.environ["TOKENIZER_DIR"]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        sha = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i] == (len(ids), sha, hashlib.sha256((text or "").encode()).hexdigest()), repr(text)[:80]


def test_decoding_alone(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd_texts())], "doc_id long, text string, decoded int")
    ranks = read_vocabulary(RANKS)
    decoded = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == {i: t or "" for i, t in enumerate(odd_texts())}
