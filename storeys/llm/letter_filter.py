"""Blocked Bloom filters over words, one shard per word length, for probing all
edits of many words at once.

Words are rows of a byte matrix (Latin-1, one byte per letter).  A word's hash
is a sum of one number per (position, letter), so the hash of every word that
differs in one letter follows from two of those numbers, without building it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bits a word gets: 24 keep false positives below one in a hundred.
WORD_BITS = 24
BLOCK_BITS = 64
BITS_SET = 4

# Hashes held at once while edits are generated.
AT_ONCE = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _at(positions: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The number of each letter at its position."""
    return _mixed((positions.astype(np.uint64) * np.uint64(256) + letters.astype(np.uint64) + np.uint64(1)) * _ODD)


def matrix(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def hashes(letters: np.ndarray) -> np.ndarray:
    """The hash of each row."""
    return _at(np.arange(letters.shape[1]), letters).sum(axis=1, dtype=np.uint64)


def blocks_for(words: int) -> int:
    """Blocks that a shard of so many words takes."""
    return -(-words * WORD_BITS // BLOCK_BITS)


def turn(hashed: np.ndarray, turns: int) -> np.ndarray:
    """In which of ``turns`` equal filters a word stands, where one would be too large."""
    return (_mixed(hashed * _ODD) >> np.uint64(32)) % np.uint64(turns)


def places(hashed: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word within its shard, and the bits it sets there."""
    hashed = _mixed(hashed)
    bits = np.zeros(hashed.shape, np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << ((hashed >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _held(hashed: np.ndarray, shard: np.ndarray, number: int, turns: int) -> np.ndarray:
    """Whether the filter may hold each word."""
    block, bits = places(hashed, len(shard))
    found = (shard[block] & bits) == bits
    return found if turns == 1 else found & (turn(hashed, turns) == number)


def shorter(letters: np.ndarray, shard: np.ndarray, number: int, turns: int) -> Iterator[tuple[int, bytes]]:
    """(row, edit) of the words without one letter that the filter may hold.

    Taking out either of two equal neighbours gives one edit, which comes once.
    """
    width = letters.shape[1]
    positions = np.arange(width)
    step = max(1, AT_ONCE // width)
    for first in range(0, len(letters), step):
        rows = letters[first:first + step]
        here = _at(positions, rows)
        moved = np.zeros_like(here)
        moved[:, 1:] = _at(positions[:-1], rows[:, 1:])
        before = np.cumsum(here, axis=1, dtype=np.uint64) - here
        after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
        found = _held(before + after, shard, number, turns)
        found[:, :-1] &= rows[:, :-1] != rows[:, 1:]
        for row, at in zip(*(x.tolist() for x in np.nonzero(found))):
            word = rows[row].tobytes()
            yield first + row, word[:at] + word[at + 1:]


def replaced(letters: np.ndarray, alphabet: np.ndarray, shard: np.ndarray, number: int,
             turns: int) -> Iterator[tuple[int, bytes]]:
    """(row, edit) of the words with one letter replaced by a later one of the
    alphabet that the filter may hold.

    Of two words that differ in one letter, the one with the earlier letter
    finds the other.
    """
    width = letters.shape[1]
    whole = hashes(letters)
    step = max(1, AT_ONCE // len(alphabet))
    for position in range(width):
        put = _at(np.array(position), alphabet)
        for first in range(0, len(letters), step):
            old = letters[first:first + step, position]
            edits = (whole[first:first + step] - _at(np.array(position), old))[:, None] + put
            found = _held(edits, shard, number, turns) & (alphabet > old[:, None])
            for row, letter in zip(*(x.tolist() for x in np.nonzero(found))):
                word = bytearray(letters[first + row].tobytes())
                word[position] = alphabet[letter]
                yield first + row, bytes(word)
