"""Token ids of whole texts by a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that the tokenizers library takes for white space.
_OTHER_SPACE = "\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = f"\t\n {_OTHER_SPACE}"
_SEGMENT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Texts with other white space than one space or line end before a word.
_ODD_SPACE = f"[\t{_OTHER_SPACE}]|[ \n][ \n]|[ \n]$"
# Bytes of text whose words are looked up at once, and of new words that are encoded at once.
SLICE_BYTES = 8 << 20
CALL_BYTES = 1 << 18


def _joined(first: str, texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.scalar(first, texts.type), texts, pa.scalar("", texts.type))


class TextEncoder:
    """Encodes texts without adding special tokens, remembering words.

    A byte-level vocabulary never joins the end of a word with white space after it,
    so a text's ids are those of its words in a row, each with the space or line end
    before it. Corpora repeat most words, so each different word of many texts is looked
    up once and encoded only if it was not met before. New words are encoded many in one
    call and told apart by byte length. Texts with other white space go by segments of
    white space and word. ``cache_bytes`` bounds what is remembered between texts.
    Vocabularies of another kind, and texts that spell out a special token, are encoded whole.
    """

    def __init__(self, path: str, cache_bytes: int = 24_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self._by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not spec.get("normalizer")
                         and spec["model"].get("type") == "BPE")
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        vocab = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self._n_bytes[i] = len(token)  # one character stands for one byte
        self._words = pa.array([], pa.large_string())      # met before; a single space before a word is left out
        self._word_ids = pa.array([], pa.large_binary())
        self._segments: dict[str, bytes] = {}
        self._held, self._most = 0, cache_bytes

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        return next(self.encode_all(pa.array([text]), 0))[:-1]

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, with ``end_id`` after them. A null
        text is that id alone."""
        if not len(texts):
            return
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for begin, end in zip(cuts, cuts[1:]):
            yield from self._encode_slice(texts.slice(begin, end - begin), end_id)

    def _encode_slice(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        whole = np.full(len(texts), not self._by_word)
        for special in self._special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        apart = whole | pc.match_substring_regex(texts, _ODD_SPACE).to_numpy(zero_copy_only=False)
        ids, ends = self._by_words(pc.if_else(pa.array(apart), "", texts) if apart.any() else texts, end_id)
        begin = 0
        for i, end in enumerate(ends.tolist()):
            if apart[i]:
                text = texts[i].as_py()
                found = self._whole(text) if whole[i] else b"".join(map(self._segment, _SEGMENT.findall(text)))
                yield np.append(np.frombuffer(found, "<u4"), np.uint32(end_id))
            else:
                yield ids[begin:end]
            begin = end

    def _by_words(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends."""
        # A line end before a text is one id more. Those ids leave room for the end ids.
        lines = _joined("\n", texts)
        split = pc.split_pattern(pc.replace_substring(lines, "\n", " \n"), " ")
        coded = split.flatten().dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, self._words), -1).to_numpy().copy()
        new = coded.dictionary.filter(pa.array(place < 0))
        place[place < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new)])
        found = self._word_ids.take(pa.array(place[coded.indices.to_numpy()]))
        if self._words.nbytes + self._word_ids.nbytes > self._most:  # frequent words stay
            self._words, self._word_ids = coded.dictionary, self._word_ids.take(pa.array(place))
        ends = np.frombuffer(found.buffers()[1], "<i8")[split.offsets.to_numpy()[1:]] // 4
        ids = np.append(np.frombuffer(found.buffers()[2], "<u4", ends[-1])[1:], np.uint32(end_id))
        ids[ends - 1] = end_id
        return ids, ends

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space before it, unless it begins with a line end. The
        empty word has none."""
        begun = pc.or_(pc.starts_with(words, "\n"), pc.equal(words, ""))
        spaced = pc.if_else(begun, words, _joined(" ", words))
        ends = np.cumsum(pc.binary_length(spaced).to_numpy())
        text = memoryview(spaced.buffers()[2] or b"")
        ids, cuts, at, done, size = [], [np.zeros(1, np.int64)], 0, 0, 0
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(ends, done + CALL_BYTES, "right")))
            packed = self._whole(str(text[done:ends[to - 1]], "utf-8"))
            found = np.cumsum(self._n_bytes[np.frombuffer(packed, "<u4")])
            cuts.append(size + 4 * np.searchsorted(found, ends[at:to] - done, "right"))
            ids.append(packed)
            at, done, size = to, int(ends[to - 1]), size + len(packed)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(np.concatenate(cuts).astype("<i8")),
                                                                     pa.py_buffer(b"".join(ids))])

    def _whole(self, text: str) -> bytes:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without character offsets
        return np.array(encoded.ids, "<u4").tobytes()

    def _segment(self, text: str) -> bytes:
        if (ids := self._segments.get(text)) is None:
            if self._held > self._most:
                self._segments, self._held = {}, 0
            ids = self._segments[text] = self._whole(text)
            self._held += 200 + 2 * len(text) + len(ids)
        return ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for a Python worker, which keeps it from task to task."""
    return TextEncoder(path)
