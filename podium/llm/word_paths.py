"""How likely running text is, bit by bit: logistic mixing of hashed-context predictors.

Every word is a path of binary decisions, short for frequent words.  For each
decision, several predictors look up how often a 1 and a 0 followed their
context: nothing, the kind of text by its last telling word, the word before,
the two words before (the last two hashed to a slot together with the path so
far), and the word that came next when the text last had the word before.  Their log-odds
are combined by gated weights learned online, and the result is refined by how
often such results came true.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from podium.llm.spelling import log_odds

HASHED = 4
PREDICTORS = HASHED + 1
SLOT_BITS = 21
_CODE_BITS = 30
_BANDS = (3, 9)  # decisions near the start of a path, in its middle and after it are weighed apart
GATES = 4 * (len(_BANDS) + 1)
_STEPS = 41  # of log-odds from -10 to 10, for the refinement
_REPEAT_SLOTS = 3 * (_CODE_BITS + 1)
_BLOCK = 1 << 15
_ONE = np.int32(1)
_STEP_GATES = np.arange(4, dtype=np.int8)[:, None]
_PAIRS = np.triu_indices(PREDICTORS)
_MIX = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]


def make_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A prefix code for words of these counts: bits from the left of 30, and how many.

    However rare a word is, its path stays below 27 steps.
    """
    shares = counts / counts.sum() + 2.0**-25
    exact = -np.log2(shares / shares.sum())
    # Round down as many lengths as there is room for.
    for spare in np.arange(63, -1, -1) / 64:
        sizes = np.maximum(np.ceil(exact - spare), 1).astype(np.int64)
        if (2.0**-sizes).sum() <= 1:
            break
    order = np.argsort(sizes, kind="stable")
    widths = 1 << (_CODE_BITS - sizes[order])
    codes = np.empty(len(counts), np.int32)
    codes[order] = np.cumsum(widths) - widths
    return codes, sizes.astype(np.uint8)


@dataclass(frozen=True)
class Paths:
    """Code, its length and kind of text (0: none in particular) by word number."""

    codes: np.ndarray
    sizes: np.ndarray
    kinds: np.ndarray

    @cached_property
    def forks(self) -> tuple[np.ndarray, int]:
        """What to add to the path before each step to number the forks of all paths without gaps, and how many there are.

        Codes are dealt in order of their length, so the paths that go on at a step lie side by side.
        """
        shifts, found = np.zeros(_CODE_BITS, np.int32), 0
        for step in range(self.sizes.max(initial=0)):
            ahead = self.codes[self.sizes > step] >> (_CODE_BITS - step)
            shifts[step] = found - ahead.min()
            found += int(ahead.max() - ahead.min()) + 1
        return shifts, found

    def contexts(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each predictor knows before each word, for texts of these ``sizes`` one after the other."""
        n, text = len(words), np.repeat(np.arange(len(sizes)), sizes)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(n)
        last = np.where(at > start, np.roll(words, 1) + 1, 0)
        second = np.where(at > start + 1, np.roll(words, 2) + 1, 0)
        kinds = self.kinds[words]
        telling = np.roll(np.maximum.accumulate(np.where(kinds > 0, at, 0)), 1)
        kind = np.where((at > start) & (telling >= start), kinds[telling], 0)
        key = text * (len(self.codes) + 1) + last
        order = np.argsort(key, kind="stable")
        again = key[order[1:]] == key[order[:-1]]
        expected = np.full(n, -1)
        expected[order[1:][again]] = words[order[:-1][again]]
        return np.stack([kind, last, second, expected]).astype(np.int32)

    def decisions(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, Iterator[tuple]]:
        """Words by length of path, longest first, and for each step of the paths those that take it.

        A step is its number, the bits taken and the slot in every predictor's table.
        """
        # Longer paths have higher codes; equal steps side by side also find their counts in the cache.
        order = np.argsort(-self.codes[words])
        return order, self._steps(words[order], contexts[:, order])

    def _steps(self, words: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        codes = self.codes[words]
        kind, last, second, expected = contexts
        # How many bits from the right may differ from the expected path; all, if none is expected.
        agreed = np.frexp((codes ^ self.codes[expected]).astype(np.float64))[1].astype(np.int8)
        agreed[expected < 0] = _CODE_BITS + 1
        before = last.view(np.uint32) * _MIX[2]
        both = _spread(second.view(np.uint32) * _MIX[3]) + before
        shifts, forks = self.forks
        # Every kind has slots of its own, until there are more than the table holds.
        of_kind = kind * np.intp(forks)
        going = len(words) - np.cumsum(np.bincount(self.sizes[words], minlength=_CODE_BITS + 1))
        shift = np.uint32(32 - SLOT_BITS)
        for step, n in enumerate(going):
            if not n:
                return
            left = _CODE_BITS - 1 - step
            ahead = codes[:n] >> left
            bits = ahead & 1
            fork = (ahead >> 1) + shifts[step]
            slots = np.empty((PREDICTORS, n), np.intp)
            slots[0] = fork
            np.add(fork, of_kind[:n], out=slots[1])
            slots[:2] &= (1 << SLOT_BITS) - 1
            node = fork.view(np.uint32) * _MIX[0]
            np.right_shift(_spread(node ^ before[:n]), shift, out=slots[2])
            np.right_shift(_spread(node ^ both[:n]), shift, out=slots[3])
            # As expected so far: expects a 1 or a 0, which is this bit or the other.
            same, here = agreed[:n] <= left + 1, agreed[:n] <= left
            slots[HASHED] = np.uint8(step * 3) + same * (np.uint8(1) + (bits == here))
            yield step, bits, slots


def _spread(code: np.ndarray) -> np.ndarray:
    """Let the lower bits of a hash count in its upper ones."""
    return (code ^ (code >> np.uint32(15))) * _MIX[1]


def _mixed(
    step: int, slots: np.ndarray, tables: list, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the predictors say, the gate of each decision, 1 at its gate and 0 at the step's others, and their weighted sum."""
    stated = np.empty((PREDICTORS, len(slots[0])), np.float32)
    for said, table, slot in zip(stated, tables, slots, strict=True):
        np.take(table, slot, out=said, mode="clip")
    # Whether the two words before were seen here, and whether the path is as expected.
    gate = (stated[3] != 0).view(np.int8) + 2 * (slots[4] != 3 * step).view(np.int8)
    at_gate = (gate == _STEP_GATES).astype(np.float32)
    sums = weights[_gates(step)].astype(np.float32) @ stated
    sums *= at_gate
    return stated, gate + np.int8(_gates(step).start), at_gate, sums.sum(axis=0)


def _gates(step: int) -> slice:
    first = 4 * int(np.searchsorted(_BANDS, step))
    return slice(first, first + 4)


def _bucket(gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    return (np.clip(mixed, -10, 10) * 2 + 20.5).astype(np.int32) + gate * np.int32(_STEPS)


class Learner:
    """Counts what follows each context and learns weights and refinement on the way.

    Each stretch of text is predicted from the counts of the stretches before it, which
    teaches the weights by Newton steps of logistic loss, one for every block.  Then
    the stretch is counted.
    """

    def __init__(self) -> None:
        self.counts = np.zeros((HASHED, 2 << SLOT_BITS), np.int32)
        self.repeats = np.zeros(2 * _REPEAT_SLOTS)
        self.curves = np.tile(np.eye(PREDICTORS) * 200, (GATES, 1, 1))
        self.weights = np.tile([0.2, 0.4, 0.2, 0.3, 0.3], (GATES, 1))
        self.came_true = np.zeros(2 * GATES * _STEPS)

    def read(self, paths: Paths, words: np.ndarray, sizes: np.ndarray) -> None:
        contexts = paths.contexts(words, sizes)
        tables = [*map(log_odds, self.counts), log_odds(self.repeats)]  # one at a time, for less memory
        for first in range(0, len(words), _BLOCK):
            part = slice(first, first + _BLOCK)
            self._teach(paths.decisions(words[part], contexts[:, part])[1], tables)

    def _teach(self, steps: Iterator[tuple], tables: list) -> None:
        """Count the ``steps`` of a block, and learn from how well ``tables`` foresaw them."""
        pulls, curves = np.zeros_like(self.weights), np.zeros_like(self.curves)
        for step, bits, slots in steps:
            stated, gates, at_gate, mixed = _mixed(step, slots, tables, self.weights)
            chance = 1 / (1 + np.exp(-np.clip(mixed, -20, 20)))
            # Each pair of predictors once, then each with what was wrong.
            taught = np.empty((len(_PAIRS[0]) + PREDICTORS, len(bits)), np.float32)
            for i, scaled in enumerate(stated * (chance * (1 - chance))):
                first = i * PREDICTORS - i * (i - 1) // 2
                np.multiply(stated[i:], scaled, out=taught[first : first + PREDICTORS - i])
            np.multiply(stated, (bits - chance).astype(np.float32), out=taught[-PREDICTORS:])
            for curve, pull, here in zip(curves[_gates(step)], pulls[_gates(step)], at_gate, strict=True):
                sums = taught @ here
                curve[_PAIRS] += sums[:-PREDICTORS]
                pull += sums[-PREDICTORS:]
            self.came_true += np.bincount(_bucket(gates, mixed) * 2 + bits, minlength=len(self.came_true))
            slots += slots
            slots += bits
            for table, cells in zip(self.counts, slots, strict=False):
                np.add.at(table, cells, _ONE)
            self.repeats += np.bincount(slots[HASHED], minlength=len(self.repeats))
        self.curves += np.triu(curves) + np.triu(curves, 1).transpose(0, 2, 1)
        self.weights += np.linalg.solve(self.curves, pulls[:, :, None])[:, :, 0]

    def learned(self) -> np.ndarray:
        """All but the counts, as numbers that can be added to those of other learners."""
        pulled = self.curves @ self.weights[:, :, None]
        return np.concatenate([part.reshape(-1) for part in (self.repeats, self.came_true, self.curves, pulled)])


@dataclass(frozen=True)
class Reader:
    tables: list[np.ndarray]
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def of(cls, odds: np.ndarray, learned: np.ndarray) -> Reader:
        """``odds`` are those of the counts of all learners, ``learned`` is the sum of what else they learned."""
        ends = np.cumsum([2 * _REPEAT_SLOTS, 2 * GATES * _STEPS, GATES * PREDICTORS**2])
        repeats, came_true, curves, pulled = np.split(learned, ends)
        weights = np.linalg.solve(curves.reshape(GATES, PREDICTORS, PREDICTORS), pulled.reshape(GATES, PREDICTORS, 1))
        # What was stated counts as much as 50 decisions.
        stated = 1 / (1 + np.exp(-(np.arange(_STEPS) - 20) / 2))
        ones = came_true[1::2].reshape(GATES, -1) + 50 * stated
        zeros = came_true[::2].reshape(GATES, -1) + 50 * (1 - stated)
        return cls([*odds, log_odds(repeats)], weights[:, :, 0], np.log(ones / zeros).reshape(-1).astype(np.float32))

    def log_probability(self, paths: Paths, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability after those before it in its text."""
        contexts, out = paths.contexts(words, sizes), np.zeros(len(words))
        for first in range(0, len(words), _BLOCK):
            part = slice(first, first + _BLOCK)
            order, steps = paths.decisions(words[part], contexts[:, part])
            # Kept as a product: at most 30 factors, none above 1 + e**12.
            against = np.ones(len(order))
            for step, bits, slots in steps:
                _, gates, _, mixed = _mixed(step, slots, self.tables, self.weights)
                final = np.clip(mixed, -11, 11) + np.take(self.refined, _bucket(gates, mixed))
                against[: len(bits)] *= 1 + np.exp(final * (0.5 - bits.astype(np.float32)))
            out[first + order] = -np.log(against)
        return out
