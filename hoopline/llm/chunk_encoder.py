"""Token ids of whole texts, encoding each recurring word once per worker.

A BPE tokenizer of the ``tokenizers`` library never joins characters across a space between two visible
characters, so texts may be cut there and their pieces encoded on their own. Most pieces are words seen
before, whose ids are remembered. Texts are worked on many at a time: Arrow lists their distinct words,
the new ones are encoded in one call, and the ids are put back in the order of the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Remembered words per worker; at about 200 bytes each this bounds the memory to 100 MB.
REMEMBERED = 500_000
#: Characters of text to work on at once; a longer text is worked on alone.
AT_ONCE = 3_000_000

#: A control character that parts the new words of a text; no other character's ids hold its id.
MARK = "\x01"
#: Signs that often follow a word.
SIGNS = ".,;:!?%*$#)"
#: The spaces between two visible characters, which no token crosses.
CUT = re.compile(r"(?<=\S) (?=\S)")

_encoders: dict[str, ChunkEncoder] = {}


class ChunkEncoder:
    """Ids as little-endian unsigned 32-bit bytes, by a tokenizer file.

    ``known`` maps a word (without the space before it) to its ids. The ids of a word whose edges are
    white space depend on its neighbours; it maps to None.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes | None] = {}
        self.mark = self.ids(f" {MARK}")
        tokens = self.tokenizer.get_vocab()
        having = lambda mark: np.isin(np.arange(max(tokens.values()) + 1), [i for token, i in tokens.items() if mark(token)])
        self.opens = having(lambda token: token[0] == "Ġ")  # tokens that begin with a space
        self.closes = having(lambda token: token.endswith("</w>"))  # and those that end a run of letters or of signs

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        They are encoded side by side. Where their ids part is seen from tokens that begin with a space, or,
        if the tokenizer drops spaces, from those that end a run: a word of letters has one run, and one with
        signs behind them two. If the numbers don't agree, and for other words, marks are put between them.
        """
        spaced = self.closes.sum() == 0
        whole: dict[int, list[str]] = {1: [], 2: []}
        marked = []
        for word in words:
            letters = word.rstrip(SIGNS)
            if not word or word[0].isspace() or word[-1].isspace():
                self.known[word] = None
            elif MARK in word:
                self.known[word] = self.ids(f" {word}").tobytes()
            elif spaced and " " not in word:
                whole[1].append(word)
            elif not spaced and letters.isalpha():
                whole[1 if letters == word else 2].append(word)
            else:
                marked.append(word)
        for runs, group in whole.items():
            if not group:
                continue
            ids = self.ids("".join(f" {word}" for word in group))
            ends = np.append(np.flatnonzero(self.opens[ids])[1:], len(ids)) if spaced else np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == runs * len(group):
                ends = ends[runs - 1 :: runs] * 4
                self.remember(group, ids, np.append(0, ends[:-1]), ends)
            else:
                marked += group
        if marked:
            ids = self.ids("".join(f" {word} {MARK}" for word in marked))
            ends = (np.flatnonzero(ids == self.mark[-1]) + 1) * 4
            self.remember(marked, ids, np.append(0, ends[:-1]), ends - 4 * len(self.mark))

    def remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        joined = ids.tobytes()
        self.known.update((w, joined[a:b]) for w, a, b in zip(words, starts.tolist(), ends.tolist(), strict=True))

    def later_words(self, words: pa.ListArray) -> list[bytes | None]:
        """Ids of each list's words but the first, or None if they depend on one another."""
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        found = pa.array([self.known[w] for w in distinct], pa.binary()).take(coded.indices)
        held = np.frombuffer(found.buffers()[1], np.int32)
        joined = memoryview(found.buffers()[2] or b"")
        starts = np.append(0, np.cumsum(np.asarray(words.value_lengths())))
        blank = np.append(0, np.cumsum(np.asarray(found.is_null()))) if found.null_count else np.zeros(len(found) + 1, int)
        places = zip((starts[:-1] + 1).tolist(), starts[1:].tolist())
        return [None if blank[b] > blank[a] else joined[held[a] : held[b]] for a, b in places]

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, bytes]:
        """The number of ids of each text, and all ids one behind the other, exactly as the tokenizer gives
        them for whole texts. A null text is empty. ``end`` is put behind each text's ids."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        later = self.later_words(words)
        blank = [i for i, ids in enumerate(later) if ids is None]
        first = pc.list_element(words, 0).to_pylist()
        if blank:  # cut these texts only between visible characters
            pieces = [CUT.split(texts[i].as_py()) for i in blank]
            for i, piece, ids in zip(blank, pieces, self.later_words(pa.array(pieces, pa.list_(pa.string())))):
                first[i], later[i] = (piece[0], ids) if ids is not None else (texts[i].as_py(), b"")
        opening = self.tokenizer.encode_batch_fast(first, add_special_tokens=False)
        opening = [np.array(e.ids, "<u4").tobytes() for e in opening]
        sizes = np.array([len(a) + len(b) for a, b in zip(opening, later)], np.int64) // 4 + len(end) // 4
        return sizes, b"".join(part for a, b in zip(opening, later) for part in (a, b, end))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[1]


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the same order, in batches whose texts are short enough to encode at once."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0)).astype(np.int64)
        group = np.cumsum(sizes) // AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)
        pa.default_memory_pool().release_unused()  # the worker shares its executor's memory
