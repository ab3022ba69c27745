"""Exact, cached token ids and token counts for whole texts.

No token of the supported vocabularies spans the boundary between a character
and a following space. A text may therefore be cut there and each chunk be
encoded by itself. Chunks repeat, so most are answered by a cache.

The caches live in the Python worker, hold a bounded number of chunks and
start anew when full; they change the speed, never the result.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np

_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
_CUT_SPACE_ONLY = re.compile(r"(?<=[^ ]) ")
CACHED_CHUNKS = 600_000


class _Chunks(dict):
    """Chunk -> encoded value, filled on demand.

    When full, the entries become the old generation, from which those still
    in use are taken over.
    """

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit, self.old = encode, limit // 2, {}

    def __missing__(self, chunk):
        value = self.old.get(chunk)
        if value is None:
            value = self.encode(chunk)
            if len(chunk) > 64:  # long chunks hardly repeat
                return value
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[chunk] = value
        return value


def _lines(chunk: str) -> list[str]:
    """The chunk's lines, or [] if white space stands at the edge of one."""
    lines = chunk.split("\n")
    return lines if all([x and not (x[0].isspace() or x[-1].isspace()) for x in lines]) else []


class IdEncoder:
    """Token ids of whole texts by a ``tokenizers`` file, without added special tokens."""

    def __init__(self, path: str, limit: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = (
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.pieces = _Chunks(self._piece, limit)
        self.after_space = _Chunks(lambda chunk: self._chunk(chunk, " "), limit)
        self.after_line = _Chunks(lambda chunk: self._chunk(chunk, ""), limit // 4)
        self.line_feed = self._general("\n")
        # How the file spells common letters once normalised, and a space before a word.
        spelled = {c: self._split(c) for c in map(chr, range(0x41, 0x250)) if c.isalpha()}
        self.letters = {ord(c): p[0] for c, p in spelled.items() if len(p) == 1}
        self.letter_set = frozenset(map(chr, self.letters))
        self.space = self._split(" a")[0].removesuffix("a")
        # Marks that may end a word; an apostrophe can belong to it, and a special token's marks to that.
        self.marks = "".join(set(punctuation).difference("'", *self.special))
        self.endings = _Chunks(lambda marks: b"".join([self.pieces[p] for p in self._split("a" + marks)[1:]]), limit // 4)

    def _split(self, chunk: str) -> list[str]:
        if self.normalizer is not None:
            chunk = self.normalizer.normalize_str(chunk)
        return [p for p, _ in self.splitter.pre_tokenize_str(chunk)]

    def _piece(self, piece: str) -> bytes:
        return array(self.code, [t.id for t in self.model.tokenize(piece)]).tobytes()

    def _general(self, chunk: str) -> bytes:
        if any(s in chunk for s in self.special):
            return array(self.code, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        return b"".join([self.pieces[p] for p in self._split(chunk)])

    def _chunk(self, chunk: str, before: str) -> bytes:
        word = chunk.rstrip(self.marks)
        if word and self.letter_set.issuperset(word):  # letters, then at most punctuation marks
            ids = self.pieces[(self.space if before else "") + word.translate(self.letters)]
            return ids + self.endings[chunk[len(word):]] if len(word) < len(chunk) else ids
        if "\n" in chunk and (lines := _lines(chunk)):
            first = (self.after_space if before else self.after_line)[lines[0]]
            return self.line_feed.join([first, *map(self.after_line.__getitem__, lines[1:])])
        return self._general(before + chunk)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for NULL or empty text."""
        if not text:
            return np.empty(0, self.dtype)
        cut = _CUT.split(text) if _AFTER_SPACE.search(text) else text.split(" ")
        first = self._chunk(cut[0], "")
        return np.frombuffer(first + b"".join(map(self.after_space.__getitem__, cut[1:])), self.dtype)


class PieceCounter:
    """Token counts of whole texts by a ``sentencepiece`` model.

    Lookups go first to ``frequent``, a table of the corpus's common chunks,
    then to the worker's cache; only what both lack is encoded.
    """

    def __init__(self, path: str, limit: int = CACHED_CHUNKS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.seen = _Chunks(self._chunk, limit)
        self.line_feed = len(self.model.encode("\n"))
        self.after_line = _Chunks(lambda line: len(self.model.encode("\n" + line)) - self.line_feed, limit // 4)

    def _chunk(self, chunk: str) -> int:
        if "\n" in chunk and (lines := _lines(chunk)):  # no token holds a line feed and more
            return self.seen[lines[0]] + sum([1 + self.after_line[x] for x in lines[1:]])
        return len(self.model.encode(chunk))

    def count(self, text: str | None, frequent: dict[str, int]) -> int:
        """Number of tokens of ``text``; 0 for NULL or empty text."""
        if not text:
            return 0
        if "▁" in text or "\0" in text:  # the model's own space mark, or a byte that ends a string
            return len(self.model.encode(text))
        chunks = self.split(text)
        known = list(map(frequent.get, chunks))
        if None not in known:
            return sum(known)
        seen = self.seen
        return sum([seen[c] if n is None else n for c, n in zip(chunks, known)])

    @staticmethod
    def split(text: str) -> list[str]:
        """Chunks whose token counts add up to that of the text."""
        if "  " in text or text[0] == " " or text[-1] == " ":
            return _cut_with_spaces(text)
        return text.split(" ")


def _cut_with_spaces(text: str) -> list[str]:
    """As ``split(" ")``, but runs of spaces stay whole, before the word or after the last one."""
    tail = len(text) - len(text.rstrip(" "))
    body = text[:len(text) - tail]
    if not body:
        return [text]
    chunks = _CUT_SPACE_ONLY.split(body)
    # A chunk carries one implied leading space, so a tail of n spaces is n - 1 spaces.
    return [*chunks[:-1], chunks[-1] + " " * tail] if tail else chunks


@lru_cache(maxsize=4)
def id_encoder(path: str) -> IdEncoder:
    """This worker's encoder for a tokenizer file."""
    return IdEncoder(path)


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    """This worker's counter for a sentencepiece model."""
    return PieceCounter(path)
