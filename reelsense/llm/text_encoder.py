"""Token ids of many texts at once, with each distinct stretch of text encoded once.

Texts are cut where no token of the given tokenizers can reach over: before a
space that starts a word, around a single line feed, and between a letter and
a stop after it, which is a full stop or comma, or more.  A stretch between two cuts then has the same
ids wherever it stands.  A tokenizer sees only stretches that are new to its
worker; all others are looked up, many at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from reelsense.llm.wordscan import WHITESPACE, fold_ascii, span_hashes

_SLOTS = 1 << 20
_MOST_IDS = 8 << 20
_JOINED = 8192
_CUT_OVER = re.compile(r"[A-Za-z][.,]|\n|[^▁]▁")
_BYTE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What the lower-case vocabulary takes for a word, and the texts for which that is enough: those of ASCII and
# of Latin and Cyrillic letters that are one character in either case.
_SMALL_LETTERS = "a-zß-öø-žа-џ"
_WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_SMALL_LETTERS}]+|[0-9]|[^\t-\r 0-9{_SMALL_LETTERS}]+")
_PLAIN = re.compile(r"(?: \x1e |[\t-\r -~À-ÖØ-öø-įı-žЀ-џ])*")


def _table(values) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_SPACES = set(WHITESPACE)
_VISIBLE = _table(set(range(128)) - _SPACES)
# First bytes of no white space: those of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000 are left out.
_STARTS_WORD = _VISIBLE | _table(set(range(0xC3, 0x100)) - {0xE1, 0xE2, 0xE3})
_LETTER = _table([*range(65, 91), *range(97, 123)])
# Bytes that may be white space or control characters: stretches with one inside are encoded alone.
_PARTS = _table({*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3})


def _kinds(stops) -> bytes:
    """For each byte value, one bit each for: starts a word, is visible ASCII, is a letter, is a stop."""
    return (_STARTS_WORD | _VISIBLE * np.uint8(2) | _LETTER * np.uint8(4) | _table(stops) * np.uint8(8)).tobytes()


_FEW_STOPS = _kinds(b".,")
_ALL_STOPS = _kinds(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")


def cut_places(data: np.ndarray, offsets: np.ndarray, kinds: bytes = _FEW_STOPS) -> np.ndarray:
    """Where the stretches of the texts begin; each text that is not empty begins one."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    space, feed = data == 32, data == 10
    kind = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
    word = (kind[1:] & 1).view(bool)
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    word[bounds - 1] = False
    cut[1:-2] |= space[1:-1] & ~space[:-2] & word[1:]
    visible = (kind >> 1 & 1).view(bool)
    cut[1:-1] |= feed[1:] & visible[:-1]
    cut[2:-1] |= feed[1:-1] & visible[:-2] & visible[2:]
    cut[1:-1] |= (kind[:-1] >> 2 & kind[1:] >> 3 & 1).view(bool)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces ``pool[start : start + size]`` one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Encodes texts with ``encode``, which gives the ids of one text.

    ``joint`` parts stretches that are encoded together; it must give one id of
    its own, whatever stands around it.  ``specials`` are strings that the
    tokenizer takes for special tokens; a text that holds one in any case is
    encoded whole.  With ``fold``, A-Z count as a-z.  If ``token_bytes`` lists
    every token's bytes, texts that don't give their own bytes are marked as
    changed.  A text is cut between a letter and a stop, as ``kinds`` has them.
    Known stretches are held in a table of ``slots``, a power of two, where a
    new one may take an old one's place.
    """

    def __init__(
        self,
        encode: Callable[[str], np.ndarray],
        joint: str = "\n",
        specials: tuple[str, ...] = (),
        fold: bool = False,
        token_bytes: list[bytes] | None = None,
        kinds: bytes = _FEW_STOPS,
        slots: int = _SLOTS,
    ):
        self.encode_text, self.joint, self.fold, self.token_bytes = encode, joint.encode(), fold, token_bytes
        self.kinds, self.slots = kinds, slots
        self.joint_id = int(encode(joint)[0])
        self.specials = [x.lower().encode() for x in specials]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.places = np.zeros(self.slots, np.int64)  # start << 32 | size << 1 | changed
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> None:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def _bytes(self, ids: np.ndarray) -> bytes:
        return b"".join([self.token_bytes[t] for t in ids.tolist()])

    def _learn(self, stretches: list[bytes], plain: np.ndarray) -> np.ndarray:
        """Where the ids of new stretches are kept, how many there are, and which stretches were changed, as in ``places``."""
        starts, sizes = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
        changed = np.zeros(len(plain), bool)
        ascii_ = np.fromiter((x.isascii() for x in stretches), bool, len(stretches))
        groups = [np.flatnonzero(plain & ascii_), np.flatnonzero(plain & ~ascii_)]
        for part in [own[i : i + _JOINED] for own in groups for i in range(0, len(own), _JOINED)]:
            text = self.joint.join([stretches[i] for i in part.tolist()])
            ids = self.encode_text(text.decode())
            ends = np.append(np.flatnonzero(ids == self.joint_id), len(ids))
            if len(ends) != len(part):
                raise ValueError("the tokenizer doesn't part words at the joint")
            begins = np.append(0, ends[:-1] + 1)
            starts[part], sizes[part] = self.used + begins, ends - begins
            self._keep(ids)
            if self.token_bytes is not None and self._bytes(ids) != text:
                for i, a, b in zip(part.tolist(), begins.tolist(), ends.tolist(), strict=True):
                    changed[i] = self._bytes(ids[a:b]) != stretches[i]
        for i in np.flatnonzero(~plain).tolist():
            ids = self.encode_text(stretches[i].decode())
            starts[i], sizes[i] = self.used, len(ids)
            self._keep(ids)
            changed[i] = self.token_bytes is not None and self._bytes(ids) != stretches[i]
        return starts << 32 | sizes << 1 | changed

    def _whole_texts(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Which texts hold the string of a special token."""
        lower = raw.lower()
        held = np.zeros(len(offsets) - 1, bool)
        for x in self.specials:
            at = lower.find(x)
            while at >= 0:
                held[np.searchsorted(offsets, at, side="right") - 1] = True
                at = lower.find(x, at + 1)
        return held

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of consecutive texts, how many each has, and which texts were changed."""
        starts = cut_places(data, offsets, self.kinds)
        raw = data.tobytes()
        whole = self._whole_texts(raw, offsets)
        if whole.any():
            text = np.searchsorted(offsets, starts, side="right") - 1
            starts = starts[~whole[text] | (starts == offsets[text])]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = span_hashes(fold_ascii(data) if self.fold and not whole.any() else data, starts, ends)
        if self.used > _MOST_IDS:
            self._forget()
        slots = (keys & np.uint64(self.slots - 1)).view(np.int64)
        places = self.places.take(slots)
        missing = np.flatnonzero(self.keys.take(slots) != keys)
        if len(missing):
            new, first, place = np.unique(keys[missing], return_index=True, return_inverse=True)
            first = missing[first]
            a, b = starts[first], ends[first]
            odd = np.append(np.flatnonzero(_PARTS[data]), len(data))
            plain = odd[np.searchsorted(odd, a + (data[a] == 32))] >= b
            plain &= (b - a > 1) | (data[a] != 32)
            learned = self._learn([raw[i:j] for i, j in zip(a.tolist(), b.tolist(), strict=True)], plain)
            places[missing] = learned[place]
            self.places[slots[first]] = learned
            self.keys[slots[first]] = new
        sizes = (places & 0xFFFFFFFF) >> 1
        ids = gather(self.pool, places >> 32, sizes)
        first_of_text = np.searchsorted(starts, offsets)
        counts = np.diff(np.append(0, np.cumsum(sizes))[first_of_text])
        return ids, counts, np.diff(np.append(0, np.cumsum(places & 1))[first_of_text]) > 0


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_file: str, plain_specials: bool = False) -> tuple[TextEncoder, list[bytes]]:
    """An encoder for a byte-level BPE file of the tokenizers library, and every token's bytes.

    With ``plain_specials``, the strings of special tokens are ordinary text.
    The ids equal those of the tokenizers library, in a quarter of its time.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    of_char = byte_characters()
    ranks = {bytes(of_char[c] for c in x): i for x, i in described["model"]["vocab"].items() if x not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=_BYTE_WORDS, mergeable_ranks=ranks, special_tokens=special)
    allowed = set() if plain_specials else set(special)

    def one(text: str) -> np.ndarray:
        return np.array(coder.encode(text, allowed_special=allowed, disallowed_special=()), np.uint32)

    token_bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
    for x, i in [*ranks.items(), *((x.encode(), i) for x, i in special.items())]:
        token_bytes[i] = x
    specials = () if plain_specials else tuple(special)
    return TextEncoder(one, specials=specials), token_bytes


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> tuple[TextEncoder, list[bytes]]:
    """An encoder for a sentencepiece model with byte fallback, and every piece's bytes.

    It takes texts with the space that the model itself would put before them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(_CUT_OVER.search(x) for x in pieces):
        raise ValueError("this model has pieces that reach over the places where texts are cut")
    token_bytes = [
        bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)
    ]
    feed = model.encode("\n")

    def one(text: str) -> np.ndarray:
        """Behind a line feed, which no piece holds, the text starts without a space of the model's own."""
        return np.array(model.encode("\n" + text)[len(feed) :], np.uint32)

    return TextEncoder(one, token_bytes=token_bytes), token_bytes


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> TextEncoder:
    """An encoder for a file of the tokenizers library whose tokens drop white space and capitals."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task: Spark fills the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenize = tokenizer.model.tokenize
    characters = {b: c for c, b in byte_characters().items() if b != 32}

    def one(text: str) -> np.ndarray:
        """Plain text is cut into words here, as that takes the library longer than finding their ids."""
        if _PLAIN.fullmatch(text) and "<|" not in text:
            words = " ".join(_WORDS.findall(text.lower())).encode().decode("latin-1").translate(characters)
            return np.array([t.id for word in words.split() for t in tokenize(word)], np.uint32)
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    with open(tokenizer_file, encoding="utf-8") as file:
        specials = tuple(t["content"] for t in json.load(file)["added_tokens"])
    return TextEncoder(one, " \x1e ", specials, fold=True, kinds=_ALL_STOPS, slots=4 * _SLOTS)
