"""Tokens per document without materialising token ids.

Byte-level tokenizers split a text into pre-tokens (words with their leading blank, numbers, punctuation) and
merge bytes within each of them only. A blank before a visible character always begins a pre-token, and so does a
sign after a letter. A text falls apart at such places, and each part has as many tokens wherever it occurs. Parts
are told apart by 64-bit hashes, worked out for many texts at once; a table of fixed size in each worker process
keeps the counts of the latest ones, and only parts that are not in it are tokenised. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellmetrics.llm.hashing import LONGEST, RangeHash
from wellmetrics.llm.similar_sets import long_word_hash

# Letters of the Latin script up to U+024F, and the signs that the splitter below treats as punctuation. Texts
# with any other character are split by the tokenizer itself.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_SIGNS = "¡-©«¬®-±´¶-¸»¿×÷‐-‧‰-⁞€™"
_PRE_TOKENS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?(?:[^\s{_LETTERS}0-9])+|\s+(?!\S)|\s+"
)
_OTHER = re.compile(rf"[^\t\n\r -~{_LETTERS}{_SIGNS}]")
# Texts of known characters have no other blanks.
_BLANKS = np.isin(np.arange(256), [9, 10, 13, 32])
# ASCII signs that begin a pre-token after a letter or digit; an apostrophe may belong to what follows.
_BREAKS = np.array([33 <= b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# First bytes of the letters above, from U+00C0 on. Two signs, × and ÷, begin like them.
_LETTER_STARTS = np.array([0xC3 <= b <= 0xC9 for b in range(256)])
_SIGN_ENDS = np.isin(np.arange(256), [0x97, 0xB7])

# The printable character that stands for each byte in a byte-level vocabulary: itself where it is printable,
# else the next free one from U+0100.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_LETTERS = {b: chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256)}
_BLANK = _BYTE_LETTERS[32]

#: Pre-tokens remembered by a worker process before it starts afresh, and parts of texts whose counts it keeps (as a
#: power of two). They bound its memory, not what is counted.
DICTIONARY_SIZE = 100_000
TABLE_BITS = 21
#: Bytes of texts whose parts are looked up together.
COUNTED_TOGETHER = 1 << 16


class Remembered(dict):
    """Values of a function by argument, each worked out when it is first asked for."""

    def __init__(self, function: Callable[[str], int]):
        super().__init__()
        self.function = function

    def __missing__(self, argument: str) -> int:
        value = self[argument] = self.function(argument)
        return value


def parts_of(data: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of joined, non-empty texts of these lengths begin, and the number of each text's first part.

    A part begins at the last blank before a visible character, at the first of several blanks, at a sign after a
    letter or digit, and with a text.
    """
    blank = _BLANKS[data]
    first = np.cumsum([0, *lengths])
    # Blanks at the end of a text stay together.
    begins = np.append(~blank[1:], False)
    begins[first[1:] - 1] = False
    begins[1:] |= ~blank[:-1]
    begins &= blank
    word = _ALPHANUMERIC[data]
    # Whichever letter ends in one of the signs' last bytes is left with what follows it.
    word[1:] |= _LETTER_STARTS[data[:-1]] & ~_SIGN_ENDS[data[1:]]
    begins[1:] |= _BREAKS[data[1:]] & word[:-1]
    begins[first[:-1]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, first[:-1])


def part_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each part, never 0."""
    hashes = np.zeros(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = int(np.searchsorted(ends, base + LONGEST, "right"))
        if high > low:
            window = np.frombuffer(data, np.uint8, ends[high - 1] - base, base)
            hashes[low:high] = RangeHash(window).ranges(starts[low:high] - base, ends[low:high] - base)
        else:
            high = low + 1
            hashes[low] = long_word_hash(data[base : ends[low]])[0]
        low = high
    return hashes | np.uint64(1)


class PieceCounter:
    """Counts the tokens of texts as a byte-level ``tokenizers`` file gives them, special strings included."""

    def __init__(self, definition: str, dictionary_size: int = DICTIONARY_SIZE, table_bits: int = TABLE_BITS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Remembered(self.piece)
        self.dictionary_size = dictionary_size
        # A part's place in the table is given by the first bits of its hash; a later part may take it over.
        self.shift = np.uint64(64 - table_bits)
        self.hashes = np.zeros(1 << table_bits, np.uint64)
        self.tokens = np.zeros(1 << table_bits, np.int32)

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def piece(self, piece: str) -> int:
        """Tokens of one pre-token."""
        return len(self.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_LETTERS)))

    def part(self, part: str) -> int:
        """Tokens of a part of a text."""
        if part[0] == " " and part[1:].isalpha():
            # Most parts are one word. ASCII letters stand for themselves.
            return len(self.model.tokenize(_BLANK + part[1:])) if part.isascii() else self.piece(part)
        return self.pre_tokens(part)

    def pre_tokens(self, text: str) -> int:
        """Tokens of a text of known characters: each distinct pre-token is tokenised once."""
        if len(self.pieces) > self.dictionary_size:
            self.pieces.clear()
        return sum(map(self.pieces.__getitem__, _PRE_TOKENS.findall(text)))

    def splits(self, text: str) -> bool:
        """Whether the text has known characters only and no special string."""
        plain = text.isascii() and text.replace("\n", " ").isprintable()
        return (plain or not _OTHER.search(text)) and not any(s in text for s in self.special)

    def count(self, text: str) -> int:
        """Tokens of the text."""
        return int(self.counts([text])[0])

    def counts(self, texts: Iterable[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        found, waiting, length = [], {}, 0
        for number, text in enumerate(texts):
            if not text or not self.splits(text):
                found.append(self.whole(text) if text else 0)
                continue
            found.append(0)
            waiting[number] = text.encode()
            length += len(waiting[number])
            if length >= COUNTED_TOGETHER:
                self.count_waiting(waiting, found)
                length = 0
        self.count_waiting(waiting, found)
        return np.array(found, np.int64)

    def count_waiting(self, waiting: dict[int, bytes], found: list[int]) -> None:
        """Moves texts of known characters, by their place in ``found``, out of ``waiting`` and enters their tokens."""
        if waiting:
            for number, tokens in zip(waiting, self.counts_together([*waiting.values()]).tolist(), strict=True):
                found[number] = tokens
            waiting.clear()

    def counts_together(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each of some non-empty texts of known characters."""
        data = b"".join(texts)
        starts, first = parts_of(np.frombuffer(data, np.uint8), [*map(len, texts)])
        ends = np.append(starts[1:], len(data))
        hashes = part_hashes(data, starts, ends)
        places = (hashes >> self.shift).view(np.int64)
        tokens = self.tokens[places].astype(np.int64)
        new = np.flatnonzero(self.hashes[places] != hashes)
        _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        one = new[one]
        spans = zip(starts[one].tolist(), ends[one].tolist(), strict=True)
        counted = np.array([self.part(data[start:end].decode()) for start, end in spans], np.int64)
        tokens[new] = counted[which]
        self.hashes[places[one]] = hashes[one]
        self.tokens[places[one]] = counted
        return np.add.reduceat(tokens, first)


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> PieceCounter:
    """One counter for all tasks that a worker process runs, with the words that it has met."""
    return PieceCounter(definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(<id>, n_bytes, n_tokens)`` for every row of ``docs``: UTF-8 bytes and tokens of the whole text.

    ``tokenizer_path`` names a byte-level ``tokenizers`` JSON file. It is read once here and sent to the tasks,
    which need no access to it. A null text counts as empty; repeated rows each give a row.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)[id_column]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(definition.value)
        for batch in batches:
            sizes = pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)], pa.int64())
            tokens = pa.array(counter.counts(t.as_py() for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, tokens], [id_column, "n_bytes", "n_tokens"])

    return docs.select(id_column, text_column).mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
