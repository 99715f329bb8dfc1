"""Token ids of whole texts under a byte-level BPE tokenizer file.

Most words of a batch occur many times. Texts are cut before each blank, the
distinct words are encoded once, and every occurrence takes its ids from
there. A cut before a single blank never changes the ids, because the
tokenizer's own pre-splitting starts a new token there. Texts where white
space stands in runs, other white space than blank and line feed occurs, or a
special token is spelled out go through the tokenizer file's own library.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The pre-splitting of byte-level BPE for text without runs of white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"

# White space other than blank and line feed.
OTHER_SPACE = "\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Text encoded at once, unless one text alone is longer: lists and arrays of its
# words take many times its size.
ENCODED_BYTES = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level BPE
    vocabularies: printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes lists of texts with the ids of one tokenizer file."""

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = [t["content"] for t in spec["added_tokens"]]
        self.unusual = "|".join([r"[ \n][ \n]", f"[{OTHER_SPACE}]", *map(re.escape, special)])
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The file's own library, loaded for the first text that needs it."""
        return Tokenizer.from_file(self.path)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's end among them."""
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        column = pa.array(texts, pa.large_string())
        match = pc.match_substring_regex(column, self.unusual)
        unusual = np.flatnonzero(match.to_numpy(zero_copy_only=False)).tolist()
        if not unusual:
            return self._encode_words(column)
        ids, ends = self._encode_words(pc.if_else(match, "", column))
        parts = np.split(ids, ends[:-1])
        for i in unusual:
            parts[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.cumsum([len(p) for p in parts], dtype=np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if texts.nbytes > ENCODED_BYTES and len(texts) > 1:
            half = len(texts) // 2
            (ids, ends), (more, later) = self._encode_words(texts[:half]), self._encode_words(texts[half:])
            return np.concatenate([ids, more]), np.concatenate([ends, later + len(ids)])
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        words, use = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        # A text's first word has no blank before it; it stands after a line
        # feed here, whose one token is left out again.
        first, position = np.unique(use[bounds[:-1]], return_inverse=True)
        use[bounds[:-1]] = len(words) + position
        ids = np.array(
            self.words.encode_ordinary(" " + " ".join(words) + "".join("\n" + words[i] for i in first)), np.int32
        )
        sizes = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        word_ends = np.cumsum(np.concatenate([sizes, sizes[first]]))
        end = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
        begin = np.concatenate([[0], end[:-1]])
        begin[len(words) :] += 1
        count = (end - begin)[use]
        done = np.cumsum(count)
        at = np.repeat((begin[use] - (done - count)).astype(np.int32), count)
        at += np.arange(done[-1], dtype=np.int32)
        return ids[at], done[bounds[1:] - 1]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and worker process."""
    return TextEncoder(path)
