"""SentencePiece ids of whole texts and back, by Viterbi over shared prefixes.

A text is normalised and cut into marked words, each a run of blank marks with
what follows it; no piece reaches across such a cut. The distinct words of a
slice of texts are sorted, which puts them in the order of a depth-first walk
over their trie: a word keeps the forward scores of the prefix it shares with
the one before and computes only the rest.

In a BPE model, the pieces of a text are those left after merging. A sequence
of pieces is such a result exactly if every two neighbours, taken alone, are
what merging makes of their joined text. The forward step therefore admits a
piece only behind one that it stays apart from; one way remains for each
prefix. A unigram model has no such condition and takes the best sum of scores.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from recurring_revenue.llm.batches import carried, text_slices, texts_of

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
# Score of a character that no piece covers.
UNKNOWN = -1e10
# The same in a unigram model, below the score of its least likely piece.
UNIGRAM_PENALTY = 10.0
# Neighbours whose merging is remembered in a worker.
MOST_PAIRS = 300_000
# Words whose ids are remembered from one slice of texts to the next.
MOST_WORDS = 400_000


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a message in the format of model files."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at : at + size]
        at += size


def is_bpe(model: bytes) -> bool:
    """Whether a model file holds a BPE model. The training settings are its
    field 2; in them, field 3 is the type: 1 for unigram, the default, 2 for BPE."""
    settings = [value for field, value in fields(model) if field == 2]
    kind = dict(fields(settings[-1])).get(3, 1) if settings else 1
    if kind not in (1, 2):
        raise ValueError("only unigram and BPE models are supported")
    return kind == 2


class Segmenter:
    """Splits words into pieces by their scores; `merges` for BPE models."""

    def __init__(self, scores: dict[str, float], merges: bool = True) -> None:
        self.scores, self.merges = scores, merges
        # In a unigram model, an uncovered character competes with other ways.
        self.unknown = UNKNOWN if merges else min(scores.values(), default=0.0) - UNIGRAM_PENALTY
        # Every ending of a piece, with its score if it is a piece itself; a
        # text with another ending has no longer piece at its end either.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(len(p))} | scores
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-scored and then leftmost pair first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        key = (left, right)
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) >= MOST_PAIRS:
                self.apart.clear()
            known = self.apart[key] = self.merged(left + right) == [p for p in key if p]
        return known

    def segment(self, words: list[str]) -> list[list[str]]:
        """The pieces of each of the sorted words."""
        ending, apart, merges, unknown = self.endings.get, self.apart.get, self.merges, self.unknown
        # For each prefix of the current word: its score, where its last piece
        # starts, and that piece.
        forward: list[tuple[float, int, str]] = [(0.0, 0, "")]
        found, before = [], ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best = (-np.inf, end - 1, word[end - 1])
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    score = ending(piece, 0.5)
                    if score == 0.5:
                        if end - start > 1:
                            break
                        score = unknown
                    elif score is None:
                        if end - start > 1:
                            continue
                        score = unknown
                    so_far, _, last = forward[start]
                    if merges:
                        known = apart((last, piece))
                        if known or (known is None and self.stay_apart(last, piece)):
                            best = (so_far + score, start, piece)
                            break
                    elif so_far + score > best[0]:
                        best = (so_far + score, start, piece)
                forward.append(best)
            pieces, end = [], len(word)
            while end:
                _, end, piece = forward[end]
                pieces.append(piece)
            found.append(pieces[::-1])
            before = word
        return found


class PieceEncoder:
    """Ids of a SentencePiece model file with byte fallback."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        everything = range(self.model.get_piece_size())
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in everything if self.model.is_byte(i)}
        special = {i for i in everything if self.model.is_control(i) or self.model.is_unknown(i)}
        self.ids = {self.model.id_to_piece(i): i for i in everything if i not in special and not self.model.is_byte(i)}
        self.text = [b""] * len(everything)
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.segmenter = Segmenter({p: self.model.get_score(i) for p, i in self.ids.items()}, is_bpe(self.model.serialized_model_proto()))
        self.forget()

    def forget(self) -> None:
        """Drop the ids of earlier words."""
        self.place: dict[str, int] = {}
        self.word_ids = np.zeros(0, np.int32)
        self.word_ends = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words, given in the order of their places."""
        order = sorted(range(len(words)), key=words.__getitem__)
        pieces = self.segmenter.segment([words[i] for i in order])
        ids: list[list[int]] = [[]] * len(words)
        for i, found in zip(order, pieces):
            ids[i] = [x for p in found for x in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]
        ends = self.word_ends[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        self.word_ends = np.concatenate([self.word_ends, ends])
        self.word_ids = np.concatenate([self.word_ids, np.fromiter(chain.from_iterable(ids), np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's end among them."""
        if len(self.place) > MOST_WORDS:
            self.forget()
        marked = pa.array([self.model.normalize(t) for t in texts], pa.large_string())
        # Where each mark starts a word of its own, Arrow can split the text.
        simple = pc.and_(pc.invert(pc.match_substring(marked, MARK * 2)), pc.starts_with(marked, MARK))
        split = pc.split_pattern(pc.if_else(simple, marked, ""), MARK)
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        places = self.places_of([MARK + w for w in coded.dictionary.to_pylist()])
        begin, count = self.spans_of(places[coded.indices.to_numpy()])
        count[bounds[:-1]] = 0  # what stands before the first mark
        ids, ends = self.gather(begin, count)
        ends = ends[bounds[1:]]
        others = np.flatnonzero(~simple.to_numpy(zero_copy_only=False))
        if not len(others):
            return ids, ends
        parts = np.split(ids, ends[:-1])
        for i in others.tolist():
            words = MARKED_WORD.findall(marked[i].as_py())
            parts[i] = self.gather(*self.spans_of(self.places_of(words)))[0]
        return np.concatenate(parts), np.cumsum([len(p) for p in parts], dtype=np.int64)

    def places_of(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word are held; new words are segmented."""
        place, known = self.place, len(self.place)
        found = np.array([place.setdefault(w, len(place)) for w in words], np.int64)
        if len(place) > known:
            self.learn(list(islice(place, known, None)))
        return found

    def spans_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin = self.word_ends[places]
        return begin, self.word_ends[places + 1] - begin

    def gather(self, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The held ids from each begin on, in a row, and where each span
        starts among them, with the end of all at last."""
        done = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat((begin - done[:-1]).astype(np.int32), count)
        at += np.arange(done[-1], dtype=np.int32)
        return self.word_ids[at], done

    def decode(self, ids: list[int]) -> str:
        """The normalised text that the ids stand for, without the blank put
        before its first word."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each file and worker process."""
    return PieceEncoder(path)


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", verify: bool = False
) -> DataFrame:
    """The id column and ids (array of int) of every whole text. With `verify`,
    restored follows: whether the ids decode to exactly that text, which they
    do unless the model's normalisation changes it. A missing or empty text has
    no ids. Other columns are not read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            ids, ends = encoder.encode(texts)
            bounds = np.concatenate([[0], ends]).astype(np.int32)
            columns, names = [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))], [id_col, "ids"]
            if verify:
                spans = zip(texts, bounds[:-1].tolist(), bounds[1:].tolist())
                columns.append(pa.array([encoder.decode(ids[a:b].tolist()) == t for t, a, b in spans], pa.bool_()))
                names.append("restored")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = carried(docs, [id_col]) + ", ids array<int>" + (", restored boolean" if verify else "")
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that each row's ids stand for; missing ids give an empty
    text. A column already named `text_col` is replaced."""
    kept = [c for c in encoded.columns if c != text_col]
    at = kept.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [encoder.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, text_col])

    return encoded.select(*kept).mapInArrow(decode, carried(encoded, kept) + f", `{text_col}` string")
