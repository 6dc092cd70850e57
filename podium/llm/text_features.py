"""Numbers that describe how a text is written, for quality models."""

from __future__ import annotations

import zlib

import numpy as np

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@/",
    "mark": b"!?",
    "stop": b".,;:",
    "quote": b"\"'()-",
    "space": b" \t\x0b\x0c\r",
    "line": b"\n",
}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_chars)] = _i
_CLASS_OF[128:] = len(_CLASSES) + 1

FEATURES = [
    *_CLASSES, "letter", "non_ascii", "log_words", "word_length", "distinct_words", "next_word_equal",
    "top_word", "dup_lines", "line_words", "one_char_words", "long_words", "bare_numbers", "packed_size",
    "ending",
]


def describe(text: str | None) -> np.ndarray:
    """The ``FEATURES`` of a whole text; null and empty texts give zeros."""
    out = np.zeros(len(FEATURES), np.float64)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return out
    classes = len(_CLASSES) + 2
    out[:classes] = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=classes) / len(raw)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    codes = np.fromiter(map(hash, words), np.int64, n)
    _, counts = np.unique(codes, return_counts=True)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    out[classes:] = [
        np.log1p(n),
        sizes.mean(),
        # Heaps' law: distinct words grow slower than words.
        len(counts) / n**0.9,
        (codes[1:] == codes[:-1]).mean() if n > 1 else 0.0,
        counts.max() / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        (sizes == 1).mean(),
        (sizes > 15).mean(),
        sum(map(bytes.isdigit, words)) / n,
        len(zlib.compress(raw, 1)) / (len(raw) + 20),
        float(raw.rstrip()[-1:] in b".!?\"'"),
    ]
    return out
