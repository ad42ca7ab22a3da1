"""Token alignment, compared with marking the bytes of every token one text at a time."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.test_bpe import odd_texts
from viewlens.llm.alignment import PIECES, align_ends, byte_level_tokens, document_alignments, gallop
from viewlens.llm.token_store import VOCABULARY
from viewlens.llm.vocabulary import read_vocabulary

ends = st.sets(st.integers(1, 60), max_size=40).map(lambda s: np.array(sorted(s | {61})))


@settings(max_examples=300, deadline=None)
@given(ends, ends)
def test_galloping_and_links(a, b):
    assert gallop(a, b).tolist() == np.searchsorted(a, b).tolist()
    found = align_ends(a, b)
    assert a[found.last_a].tolist() == b[found.last_b].tolist() == sorted(set(a) & set(b))
    spans = lambda e: list(zip([0, *e[:-1]], e))
    overlaps = {(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if s < f and t < e}
    links = list(zip(found.link_a.tolist(), found.link_b.tolist()))
    assert set(links) == overlaps and len(links) == len(overlaps)


def one_text(text, tokenizer, processor, bytes_a):
    """Groups and linked id pairs of one text by plain loops."""
    whole = b" " + (text or "").encode()
    ids_a = tokenizer.encode(whole.decode(), add_special_tokens=False).ids if text else []
    ids_b = processor.encode(text) if text else []
    of_b = lambda i: bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
    tokens_a, tokens_b = [bytes_a[i] for i in ids_a], [of_b(i) for i in ids_b]
    if not text or b"".join(tokens_a) != whole or b"".join(tokens_b) != whole:
        return None
    owner = lambda tokens: [i for i, t in enumerate(tokens) for _ in t]
    links = sorted(set(zip(owner(tokens_a), owner(tokens_b))))
    groups, a, b, at_a, at_b = [], [], [], 0, 0
    rest_a, rest_b = list(zip(ids_a, tokens_a)), list(zip(ids_b, tokens_b))
    while rest_a or rest_b:
        if at_a <= at_b:
            i, t = rest_a.pop(0)
            a.append(str(i)); at_a += len(t)
        else:
            i, t = rest_b.pop(0)
            b.append(str(i)); at_b += len(t)
        if at_a == at_b:
            groups.append(f"{','.join(a)}|{','.join(b)}"); a, b = [], []
    return len(ids_a), len(ids_b), groups, [(ids_a[i], ids_b[j]) for i, j in links]


def test_documents_against_plain_loops(spark, tmp_path):
    texts = [*odd_texts(), "▁", "a▁b", "plain text", "plain text"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice int").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_alignments(spark, str(tmp_path)).collect()}
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    tokenizer.encode_special_tokens = True
    processor = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    bytes_a = byte_level_tokens(read_vocabulary(VOCABULARY))
    plain = {i: one_text(t, tokenizer, processor, bytes_a) for i, t in enumerate(texts)}
    counts = Counter(p for found in plain.values() if found for p in found[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(texts) and sum(p is None for p in plain.values()) > 2
    for i, found in plain.items():
        if found is None:
            assert got[i] == (0, 0, 0, 0, 0, 0, ""), repr(texts[i])[:60]
            continue
        n_a, n_b, groups, links = found
        best = sum(counts[p] == highest[p[1]] for p in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        assert got[i] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest), repr(texts[i])[:60]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignments(spark, str(tmp_path)).collect() == []
