"""The token file against the tokenizer library, and grammar compression round trips."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.test_bpe import odd_texts
from viewlens.llm.grammar import compress, expand, ids_between
from viewlens.llm.token_store import VOCABULARY, document_positions, read_range, write_tokens
from viewlens.llm.vocabulary import read_vocabulary


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=90), max_size=12), st.randoms())
def test_grammar_round_trip_and_random_access(docs, rng):
    ids = np.array([i for d in docs for i in d], np.uint32)
    ends = np.cumsum([len(d) for d in docs]).astype(np.int64)
    grammar, symbol_ends = compress(ids, ends, 10)
    assert expand(grammar).tolist() == ids.tolist()
    for end, symbol_end in zip(ends, symbol_ends):
        assert len(expand(grammar, grammar.symbols[:symbol_end])) == end
    a, b = sorted((rng.randint(0, len(ids)), rng.randint(0, len(ids))))
    assert ids_between(grammar, a, b).tolist() == ids[a:b].tolist()


def test_repeats_are_compressed():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    grammar, _ = compress(ids, np.array([len(ids)]), 50)
    assert len(grammar.symbols) + 2 * len(grammar.left) < len(ids) / 20


def test_no_pair_occurs_twice_after_compression():
    rng = np.random.default_rng(5)
    ids = (rng.zipf(1.3, 300_000) % 5_000).astype(np.uint32)
    ends = np.arange(500, len(ids) + 1, 500)
    grammar, symbol_ends = compress(ids, ends, 5_000)
    assert expand(grammar).tolist() == ids.tolist()
    inner = np.setdiff1d(np.arange(len(grammar.symbols) - 1), symbol_ends - 1)
    pairs, count = np.unique(np.stack((grammar.symbols[inner], grammar.symbols[inner + 1])), axis=1, return_counts=True)
    # Only overlapping places, as in a run of three, may be left.
    assert (pairs[0] == pairs[1])[count > 1].all()


def test_file_holds_the_library_ids(spark, tmp_path):
    texts = odd_texts()
    rows = [(7 * i % 1009, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    start, expected, everything = 0, {}, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_positions(spark, str(tmp_path)).collect()}
    assert got == expected
    write_tokens(docs, read_vocabulary(VOCABULARY), f"{tmp_path}/tokens")
    for a, b in [(0, 10), (1234, 5678), (start - 5, start), (7, 7), (0, start)]:
        assert read_range(spark, f"{tmp_path}/tokens", a, b).tolist() == everything[a:b]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_positions(spark, str(tmp_path)).collect() == []
