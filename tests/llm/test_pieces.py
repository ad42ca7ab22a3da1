"""The vectorised piece splitter against the tokenizers' own pattern."""

import numpy as np
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from viewlens.llm.pieces import split_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

characters = st.one_of(st.sampled_from("'strevmlld  \n\t .1é 　 日𝒳😀٣"), st.characters(exclude_categories=["Cs", "Cn"]))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text(characters, max_size=14), max_size=6))
@example(["it's", "'", "s", " 's", "''s", "\n'd", "'re", "'r", "e", "a'lll 'v", "  ", " a"])
def test_pieces_match_the_pattern(texts):
    raw = [t.encode() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in raw]))).astype(np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = split_pieces(data, offsets)
    got = [data[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(data)])]
    assert got == [p for t in texts for p in regex.findall(PATTERN, t)]
