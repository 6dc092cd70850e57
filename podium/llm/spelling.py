"""How likely a word is by its spelling: logistic mixing of hashed-context bit predictors.

A word is a run of bytes with an end mark, and every byte is eight binary
decisions.  For each decision, several predictors look up how often a 1 and a
0 followed their context (the last 0 to 4 bytes and the bits so far, hashed to
a slot).  Their log-odds are combined by weights that are gated by the place of
the bit, and the weights are learned online, word after word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ORDERS = (0, 2, 3, 4)
SLOT_BITS = 19
GATES = 8 * 4  # bit of the byte, place in the word (0, 1, 2, later)
_BLOCK = 20_000
_PRIOR = 0.4


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with end marks, the place of each in its word, and where words start.

    The empty word stands for the end of a text and has an end mark of its own.
    """
    marked = [word + b" " if word else b"\n" for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    return data, np.arange(len(data)) - np.repeat(starts, sizes), starts


def _contexts(data: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """A 32-bit hash of the last bytes of the word, one array per order."""
    out, code = [np.minimum(place, 3).astype(np.uint32)], np.zeros(len(data), np.uint32)
    for back in range(1, max(ORDERS) + 1):
        earlier = np.concatenate([np.zeros(min(back, len(data)), np.uint32), data[:-back]])
        code = code * np.uint32(0x2C9277B5) + np.where(place >= back, earlier + np.uint32(1), np.uint32(0))
        if back in ORDERS:
            out.append(code * np.uint32(0x9E3779B1) + np.uint32(back))
    return out


def _decisions(data: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each bit of all bytes: its number, its values, and the slot in every predictor's table."""
    contexts = _contexts(data, place)
    for i in range(8):
        node = (np.uint32(1 << i) | data >> np.uint32(8 - i)) * np.uint32(0x85EBCA6B)
        slots = [
            ((context ^ node) * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
            for context in contexts
        ]
        yield i, (data >> np.uint32(7 - i)) & np.uint32(1), slots


def count_bits(words: list[bytes], counts: np.ndarray) -> None:
    """Add the bits of ``words`` to ``counts`` (predictor, slot and bit)."""
    for first in range(0, len(words), _BLOCK):
        data, place, _ = _spelled(words[first : first + _BLOCK])
        cells = [[slot * 2 + bits for slot in slots] for _, bits, slots in _decisions(data, place)]
        for table, parts in zip(counts, zip(*cells, strict=True), strict=True):
            table += np.bincount(np.concatenate(parts), minlength=len(table)).astype(np.int32)


def empty_counts() -> np.ndarray:
    return np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int32)


def start_weights() -> np.ndarray:
    return np.full((GATES, len(ORDERS)), 1 / len(ORDERS))


def learn_weights(words: list[bytes], odds: np.ndarray, weights: np.ndarray, rate: float = 0.02) -> None:
    """Online steps of logistic loss on ``words``, a few hundred words at a time.

    ``odds`` come from other words, so the weights suit words that are new.
    """
    for first in range(0, len(words), 500):
        data, place, _ = _spelled(words[first : first + 500])
        late = np.minimum(place, 3)
        for i, bits, slots in _decisions(data, place):
            stated = np.stack([table[slot] for table, slot in zip(odds, slots, strict=True)], axis=1)
            gate = i * 4 + late
            chance = 1 / (1 + np.exp(-np.einsum("ij,ij->i", stated, weights[gate])))
            pull = stated * (bits - chance)[:, None]
            for g in range(i * 4, i * 4 + 4):
                if (chosen := gate == g).any():
                    weights[g] += rate * pull[chosen].mean(axis=0)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """What each predictor says in each slot: the log-odds of a 1."""
    pairs = counts.reshape(-1, 2)
    odds = np.zeros(len(pairs), np.float32)
    for first in range(0, len(pairs), _BLOCK):  # few enough at once to stay in the cache
        part = pairs[first : first + _BLOCK]
        if part.any():
            part = part.astype(np.float32) + np.float32(_PRIOR)
            np.log(part[:, 1] / part[:, 0], out=odds[first : first + _BLOCK])
    return odds.reshape(*counts.shape[:-1], -1)


@dataclass(frozen=True)
class Speller:
    odds: np.ndarray
    weights: np.ndarray

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability; all words together have at most 1."""
        out = []
        for first in range(0, len(words), _BLOCK):
            data, place, starts = _spelled(words[first : first + _BLOCK])
            # The product of eight chances of at least e**-30 each is no smaller than a double can be.
            late, odds_against = np.minimum(place, 3), np.ones(len(data))
            for i, bits, slots in _decisions(data, place):
                mixed = np.zeros(len(data), np.float32)
                weights = self.weights[i * 4 + late].astype(np.float32)
                for k, slot in enumerate(slots):
                    mixed += self.odds[k][slot] * weights[:, k]
                odds_against *= 1 + np.exp(np.minimum(np.where(bits == 1, -mixed, mixed), 30))
            out.append(-np.add.reduceat(np.log(odds_against), starts))
        return np.concatenate(out) if out else np.zeros(0)
