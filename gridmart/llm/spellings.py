"""Vectorised whitespace tokenisation and Unicode normalisation of words."""

import zlib
from itertools import repeat
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from gridmart.llm.arrays import byte_buffer

# There are no whitespace code points above U+3000.
_IS_WHITESPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([n])) ^ zlib.crc32(b"\0") for n in range(256)], np.uint32
)
# At this many bytes or more, one zlib call per phrase is cheaper than the vectorised bytewise CRC.
_LONG_PHRASE = 32


class NormalisedWords(NamedTuple):
    """The normalised words of a text and their original positions.

    `starts` holds each word's start offset in code points, and `finals` its last code point.
    `spaced` is a UTF-8 buffer of the normalised words, each followed by one space, and `offsets`
    holds the word boundaries in that buffer.
    """

    starts: np.ndarray
    finals: np.ndarray
    spaced: np.ndarray
    offsets: np.ndarray


def find_word_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and the interleaved start/end offsets of words in `text.split()`."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = _IS_WHITESPACE.take(code_points, mode="clip")
    return code_points[1:-1], np.flatnonzero(is_space[:-1] != is_space[1:])


def split_and_normalise(text: str) -> NormalisedWords:
    """Split like `text.split()`, then apply NFKC normalisation and case folding to each word."""
    code_points, char_bounds = find_word_boundaries(text)
    data = np.frombuffer(bytearray(f"{text} ", "utf-8").lower(), np.uint8)
    byte_bounds = np.flatnonzero(data & 0xC0 != 0x80)[char_bounds]
    non_ascii = np.flatnonzero(np.diff(byte_bounds - char_bounds)[::2])
    data[byte_bounds[1::2]] = ord(" ")
    byte_bounds[1::2] += 1
    # Odd indices hold a word plus one space; even indices hold any extra whitespace before it.
    slices = _binary_array_from_offsets(data, np.append(0, byte_bounds))
    word_indices = np.arange(1, len(slices), 2)
    normalised = _normalise_array(slices.take(word_indices[non_ascii]))
    word_indices[non_ascii] = len(slices) + np.arange(len(normalised))
    words = pa.concat_arrays([slices, normalised]).take(word_indices)
    return NormalisedWords(
        char_bounds[::2].copy(), code_points[char_bounds[1::2] - 1], *byte_buffer(words)
    )


def extract_phrases(
    words: NormalisedWords, word_starts: np.ndarray, word_ends: np.ndarray
) -> list[bytes]:
    """Return the space-separated phrase for each word index range [`word_starts`, `word_ends`)."""
    data = words.spaced.tobytes()
    starts = words.offsets[word_starts]
    ends = words.offsets[word_ends] - 1
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def phrase_checksums(
    words: NormalisedWords, word_starts: np.ndarray, num_words: int = 1
) -> np.ndarray:
    """Return the CRC-32 of the `num_words`-word phrase at each word index in `word_starts`."""
    starts = words.offsets[word_starts]
    lengths = np.minimum(
        words.offsets[word_starts + num_words] - 1 - starts, _LONG_PHRASE
    ).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    starts = starts[order]
    states = np.full(len(word_starts), 2**32 - 1, np.uint32)
    for byte_pos, num_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
        state = states[num_finished:]
        byte = words.spaced[byte_pos:].take(starts[num_finished:])
        state[:] = _CRC_TABLE.take(state.astype(np.uint8) ^ byte) ^ state >> 8
    checksums = np.empty_like(states)
    is_long = lengths == _LONG_PHRASE
    checksums[order] = ~states
    checksums[is_long] = list(
        map(
            zlib.crc32,
            extract_phrases(
                words, word_starts[is_long], word_starts[is_long] + num_words
            ),
        )
    )
    return checksums


def _normalise_array(word_array: pa.Array) -> pa.Array:
    words = byte_buffer(word_array)[0].tobytes().decode().split()
    normalised = map(str.strip, map(normalize, repeat("NFKC"), words))
    # Delimit with newlines: normalisation can insert a space into a word, but never a newline.
    lines = "\n".join([*normalised, ""]).casefold().encode()
    ends = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
    return _binary_array_from_offsets(lines.replace(b"\n", b" "), np.append(0, ends))


def _binary_array_from_offsets(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
