"""Encoding text with a tokenizer file, each distinct piece of text once per worker."""

from __future__ import annotations

import gc
import re
import string
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces that a worker remembers, about 200 bytes each and as much again for their text; when half
# as many are new, it forgets those not met since the last time.
REMEMBERED = 700_000
# No token of a split-at-words tokenizer reaches over a single space between two visible characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space other than the space and the line end.
_ODD_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
# Marks a piece without a space before it; no text holds this code point.
_BARE = "\ud800"
# Stand for the cut and the mark above where Arrow holds the text; texts that have them are encoded by themselves.
_ARROW_CUT, _ARROW_BARE = "\x1e", "\x1f"


def pieces(text: str, bare: bool = True) -> list[str]:
    """``text`` cut where no token can reach over: at single spaces and line ends between words.

    A piece stands for itself with a space before it, or without one if it is marked. ``bare``:
    whether there is no space before the text.
    """
    if not text:
        return []
    found = []
    if not any(map(text.__contains__, _ODD_SPACES)):
        for line in text.split("\n"):
            words = line.split(" ")
            if "" in words:
                break
            if found:
                found.append(_BARE + "\n")
            words[0] = _BARE + words[0]
            found += words
        else:
            return found if bare else [found[0][1:], *found[1:]]
    first, *rest = _CUT.split(text)
    return [_BARE + first if bare else first, *rest]


def _joined_pieces(text: str) -> str:
    """The pieces of ``text`` as one string that Arrow can hold and cut."""
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text.strip(" \n") != text \
            or any(map(text.__contains__, _ODD_SPACES)):
        return _ARROW_CUT.join(pieces(text)).replace(_BARE, _ARROW_BARE)
    line_end = f"{_ARROW_CUT}{_ARROW_BARE}\n{_ARROW_CUT}{_ARROW_BARE}"
    return _ARROW_BARE + text.replace(" ", _ARROW_CUT).replace("\n", line_end)


class PieceEncoder:
    """Encodes as the tokenizer does, for tokenizers that split text at white space first."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Without a decoder, tokens are joined by spaces; a byte-level decoder joins them directly.
        self.joint = b" " if self.tokenizer.decoder is None else b""
        # How the model sees each common letter, and the space before a word.
        self.letters = {ord(c): self._seen(c) for c in map(chr, range(256)) if c.isalpha()}
        self.plain_stays = all(seen == chr(c) for c, seen in self.letters.items() if c < 128)
        self.packed = [token.to_bytes(4, "little") for token in range(1 + max(self.tokenizer.get_vocab().values()))]
        self.space = self._seen(" a")[:-len(self._seen("a"))]
        # Marks that may end a word; those of special tokens stay with what stands before them.
        special = {c for token in self.tokenizer.get_added_tokens_decoder().values() for c in token.content}
        self.marks = "".join(c for c in string.punctuation if c not in special)
        self.last: dict[str, bool] = {"": False}
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def _seen(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def _ends_word(self, letter: str) -> bool:
        """Whether a word that ends so still ends in a letter for the model, and not in a mark that joins what follows."""
        if letter not in self.last:
            seen = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            self.last[letter] = letter.isalpha() and seen[-1:].isalpha()
        return self.last[letter]

    def _encode(self, some: Iterable[str]) -> None:
        """Remember the ids of pieces; a word of common letters goes straight to the model, which is faster."""
        ids, tokenize, packed, others = self.ids, self.tokenizer.model.tokenize, self.packed, []
        for piece in some:
            word, space = (piece[1:], "") if piece[:1] == _BARE else (piece, self.space)
            plain = word.isascii()
            if word.isalpha() and (plain or max(word) <= "\xff"):
                if not (plain and self.plain_stays):
                    word = word.translate(self.letters)
                ids[piece] = b"".join([packed[token.id] for token in tokenize(space + word)])
            else:
                others.append(piece)
        encoded = self.tokenizer.encode_batch_fast(
            [piece[1:] if piece[:1] == _BARE else " " + piece for piece in others], add_special_tokens=False)
        for piece, found in zip(others, encoded):
            ids[piece] = b"".join([packed[token] for token in found.ids])

    def learn(self, texts: Iterable[list[str]], decode: bool = False) -> None:
        """Encode the pieces of some texts that aren't known yet."""
        gc.disable()  # nothing below is cyclic, and there are millions of small objects to look through
        try:
            self._learn(texts, decode)
        finally:
            gc.enable()

    def _learn(self, texts: Iterable[list[str]], decode: bool) -> None:
        if 2 * (len(self.ids) + len(self.decoded)) > self.remembered:
            self.older, self.ids, self.decoded = (self.ids, self.decoded), {}, {}
        new = set().union(*texts).difference(self.ids)
        # What is still in use moves on from the older half.
        again = [piece for piece in new if piece in self.older[0]]
        for known, older in zip((self.ids, self.decoded), self.older):
            if older:
                known.update((piece, older[piece]) for piece in again)
        new.difference_update(again)
        # Letters and the marks after them never share a token, so a word is encoded once for all endings.
        ends = {}
        for piece in new:
            stem = piece.rstrip(self.marks)
            if stem != piece and self._ends_word(stem[-1:]):
                ends[piece] = (stem, _BARE + piece[len(stem):])
        whole = {part for parts in ends.values() for part in parts if part not in self.ids}
        whole.update(piece for piece in new if piece not in ends)
        whole = list(whole)
        self._encode(whole)
        for piece, (stem, end) in ends.items():
            self.ids[piece] = self.ids[stem] + self.ids[end]
        if decode:
            ids = [memoryview(self.ids[piece]).cast("I").tolist() for piece in whole]
            for piece, text in zip(whole, self.tokenizer.decode_batch(ids, skip_special_tokens=False)):
                self.decoded[piece] = text.encode()
            for piece, (stem, end) in ends.items():
                self.decoded[piece] = self.decoded[stem] + self.joint + self.decoded[end]

    def encoded_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers.

        Arrow cuts the texts and numbers their pieces, so only distinct ones are looked up.
        """
        alone = [at for at, text in enumerate(texts) if _ARROW_CUT in text or _ARROW_BARE in text]
        joined = [_joined_pieces(text) for text in texts]
        for at in alone:
            joined[at] = _ARROW_BARE
        cut = pc.split_pattern(pa.array(joined, pa.string()), _ARROW_CUT)
        numbered = cut.flatten().dictionary_encode()
        found = [_BARE + piece[1:] if piece[:1] == _ARROW_BARE else piece
                 for piece in numbered.dictionary.to_numpy(zero_copy_only=False).tolist()]
        self.learn([found])
        ids = pa.array([self.ids[piece] for piece in found], pa.large_binary()).take(numbered.indices)
        every = pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        for at in alone:
            own = self.tokenizer.encode_batch_fast([texts[at]], add_special_tokens=False)[0].ids
            every[at] = np.array(own, "<u4").tobytes()
        return every

    def encoded(self, found: list[str]) -> bytes:
        """Ids of learned pieces, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, found))

    def text(self, found: list[str]) -> bytes:
        """What the ids of pieces learned with ``decode`` stand for, in UTF-8."""
        return self.joint.join(filter(None, map(self.decoded.__getitem__, found)))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it stays for later tasks."""
    return PieceEncoder(path)
