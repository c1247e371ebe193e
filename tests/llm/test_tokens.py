import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.packing import best_fit
from riskframe.llm.tokens import TextEncoder
from riskframe.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = TextEncoder(PATH, cache_bytes=20_000)  # small, so that it is emptied on the way
WORDS = ["the", "it's", "don't,", "x9", "9²", "-", "…", "...", "'s", "été", "",
         "\n", "\t", " ", " ", "\x1c", "\xa0", "日本", "<|endoftext|>", "a" * 50, "'", "!'", "\r\n"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(["", " ", "  ", "\n"])))
                 .map(lambda x: "".join(a + b for a, b in x))))
def test_word_by_word_equals_the_whole_text(text):
    want = ENCODER._tokenizer.encode(text, add_special_tokens=False).ids
    assert ENCODER.encode(text).tolist() == want


def test_frequent_words_are_encoded_once_though_the_cache_is_full():
    encoder, seen = TextEncoder(PATH, cache_bytes=100_000), []
    whole = encoder._whole
    encoder._whole = lambda text: (seen.append(text), whole(text))[1]
    for i in range(200):
        encoder.encode(f"so frequently {' '.join(f'word{i}x{j}' for j in range(10))}")
    assert sum("frequently" in text for text in seen) == 1


def test_new_words_of_many_texts_are_encoded_in_one_call():
    encoder, calls = TextEncoder(PATH), []
    whole = encoder._whole
    encoder._whole = lambda text: (calls.append(text), whole(text))[1]
    texts = [f"text{i} has\nword{i}, and word{i + 1}" for i in range(500)] + [None, "", "\nfirst", " then"]
    found = [ids.tolist() for ids in encoder.encode_all(pa.array(texts), 7)]
    assert found == [[*encoder._tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
    assert len(calls) == 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_best_fit_takes_the_tightest_open_sequence(sizes):
    sequence, offset, used = best_fit(sizes, 64)
    room = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[i]]
        if not fits:
            room.append(64)
        fits = min(fits or [64])
        assert offset[i] == 64 - fits
        room[room.index(fits)] -= sizes[i]
    assert used == len(room) == len(set(sequence))


@pytest.mark.parametrize("ids", [[], [0], [5] * 1500, list(range(700)) * 3, [70_000, 1, 70_000]])
def test_wavelet_matrix_answers_like_an_array(ids):
    ids = np.array(ids, np.uint32)
    m = WaveletMatrix.build(ids)
    assert m.to_array().tolist() == ids.tolist()
    for i in range(0, len(ids), 41):
        assert m.access(i) == ids[i] and m.rank(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
    for token in set(ids[:9].tolist()) | {1 << 20}:
        at = np.flatnonzero(ids == token)
        assert m.rank(token) == len(at) and [m.select(token, k) for k in range(len(at))] == at.tolist()
        with pytest.raises(IndexError):
            m.select(token, len(at))
