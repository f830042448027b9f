"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Encoding costs about a microsecond a byte, and most words repeat. Texts are
therefore cut where white space begins and where an ASCII letter or digit meets
an ASCII mark, each distinct piece of a batch is encoded once, and the ids are
put together again. The vocabularies' own split
rules never join characters across such a cut, so the ids equal those of the
whole text; texts with white space beyond ASCII or an added token's string are
not cut at all."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leavewise.llm.words import PUNCTUATION, WHITE_SPACE, string_array, text_bytes

ALPHANUMERIC = ~PUNCTUATION & (np.arange(256) < 128)
#: Visible ASCII characters other than letters and digits.
MARKS = PUNCTUATION & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)

#: White space beyond ASCII, which the vocabularies' split rules also know.
WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: How a vocabulary may spell a word of ASCII letters and the space before it.
SPELLINGS = (lambda word: word.replace(" ", "\u0120"), lambda word: word.strip().lower())
SAMPLE_WORDS = ("Over", " Over", " unthinkably", " I", "x", " THE", " Zyqx")
#: How ``sentencepiece`` models write a space.
SPACE_MARK = "\u2581"
#: Distinct pieces remembered by each Python worker: the first ones, among which the frequent ones are.
MEMORY_PIECES = 400_000


def model_bytes(file_name: str, folder: str | None = None) -> bytes:
    """Content of a binary model file, from the same folder as vocabularies."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


def vocabulary(file_name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file, to send along with a job; executors need
    no copy of the folder, which defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes each distinct piece of a batch once. A tokenizer says where texts
    may be cut and what ids a piece has."""

    def __init__(self, memory: int):
        self.memory = memory
        self.known: dict[str, bytes] = {}

    def cuts(self, texts: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the text may be cut before each byte."""
        raise NotImplementedError

    def new_pieces(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def pieces(self, texts: list[str]) -> list[bytes]:
        found = list(map(self.known.get, texts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        names = [texts[i] for i in missing]
        new = self.new_pieces(names)
        for i, ids in zip(missing, new):
            found[i] = ids
        room = self.memory - len(self.known)
        self.known.update(zip(names[:room], new[:room]))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one unsigned 32-bit array, and each text's offset in it."""
        data, at = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        cuts = self.cuts(texts, data, at)
        cuts[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(cuts)
        pieces = string_array(data, np.append(starts, len(data))).dictionary_encode()
        which = pieces.indices.to_numpy(zero_copy_only=False)
        ids = self.pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, firsts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        each = sizes[which]
        ends = np.cumsum(each)
        gathered = flat[np.repeat(firsts[which] - (ends - each), each) + np.arange(ends[-1])]
        return gathered, np.concatenate(([0], ends))[np.searchsorted(starts, at)]


class Encoder(WordEncoder):
    """A vocabulary of the ``tokenizers`` library. Strings of its added tokens
    inside a text become those tokens, as the library does by itself, or
    ordinary text if ``added_as_text``."""

    def __init__(self, content: str, added_as_text: bool = False, memory: int = MEMORY_PIECES):
        super().__init__(memory)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = added_as_text
        self.added = [] if added_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelled = next((f for f in SPELLINGS if self._agrees(f)), None)

    def _agrees(self, spelled: Callable[[str], str]) -> bool:
        return all(self._word_ids(spelled(w)) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in SAMPLE_WORDS)

    def _word_ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def new_pieces(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Words of ASCII letters go straight to the vocabulary's merges."""
        out: list = [None] * len(texts)
        others = []
        for i, text in enumerate(texts):
            if self.spelled and text.isascii() and text[text[:1] == " ":].isalpha():
                out[i] = array("I", self._word_ids(self.spelled(text))).tobytes()
            else:
                others.append(i)
        found = self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, found):
            out[i] = array("I", encoding.ids).tobytes()
        return out

    def cuts(self, texts: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        white = WHITE_SPACE[data]
        cuts = white.copy()
        cuts[1:] &= ~white[:-1]
        cuts[1:] |= ALPHANUMERIC[data[:-1]] & MARKS[data[1:]]
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, WIDE_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token, ignore_case=True))
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            cuts[at[i]:at[i + 1]] = False
        return cuts


class SpacedPieceEncoder(WordEncoder):
    """A ``sentencepiece`` model for texts that begin with a space, the one that
    such a model puts before a text by itself. None of its pieces may continue
    past a space, so texts are cut where spaces begin."""

    def __init__(self, model: bytes, memory: int = MEMORY_PIECES):
        super().__init__(memory)
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        names = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.cuttable = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names)

    def new_pieces(self, texts: list[str]) -> list[bytes]:
        # The library adds no space to an empty text, so a space at a text's end is looked up.
        last = [self.processor.piece_to_id(SPACE_MARK)]
        found = self.processor.encode([t[1:] for t in texts], num_threads=1)
        return [array("I", last if t == " " else ids).tobytes() for t, ids in zip(texts, found)]

    def cuts(self, texts: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        cuts = (data == 0x20) & self.cuttable
        cuts[1:] &= data[:-1] != 0x20
        return cuts


def byte_level_tokens(content: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which spells a visible
    Latin-1 byte as itself and the others, in order, as characters from U+0100."""
    from tokenizers import Tokenizer

    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    values = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    names = sorted((i, name) for name, i in Tokenizer.from_str(content).get_vocab().items())
    return [bytes(values.get(c, 0x3F) for c in name) for _, name in names]


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each id of a ``sentencepiece`` model."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [(i, processor.id_to_piece(i)) for i in range(processor.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(SPACE_MARK, " ").encode() for i, name in names]


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(content)


def encode_with_end(content: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``Encoder.encode``, with ``end_id`` after each text."""
    ids, at = encoder(content).encode(texts)
    return np.insert(ids, at[1:], end_id).astype(np.uint32), at + np.arange(len(at))
