"""Plain restatements of what the text operators compute, one text or pair at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(doc_id, buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % buckets


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def rule_counts(text: str | None) -> dict:
    """Word, symbol and repetition counts of a text, and the basic verdict."""
    found, text = words(text), text or ""
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    earlier, dup_lines = set(), 0
    for line in text.split("\n"):
        if _WORD.search(line):
            dup_lines += line in earlier
            earlier.add(line)
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": dup_lines,
        "n_repeat_words": len(repeated),
        "base_failed": len(found) < 10 or 100 * len(repeated) > 20 * len(found),
    }


def shingles(text: str | None, n: int) -> frozenset:
    found = words((text or "").translate(_LOWER))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1)))


def components(sets: dict, top: int, bottom: int) -> dict:
    """Smallest id reachable over links, by comparing all pairs."""
    ids = sorted(sets)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    filled = [i for i in ids if sets[i]]
    for k, a in enumerate(filled):
        for b in filled[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and bottom * both >= top * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def benchmark_windows(items: list[tuple], n: int = 13) -> dict[tuple, set]:
    """Every window of every item, with the items that have it."""
    found: dict[tuple, set] = {}
    for item, text in items:
        tokens = _PLAIN_WORD.findall((text or "").translate(_LOWER))
        for i in range(max(1, len(tokens) - n + 1) if tokens else 0):
            found.setdefault(tuple(tokens[i : i + n]), set()).add(item)
    return found


def contamination(text: str | None, windows: dict[tuple, set]) -> dict:
    tokens = _PLAIN_WORD.findall((text or "").translate(_LOWER))
    hit, items = set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(tokens) - n + 1):
            if found := windows.get(tuple(tokens[i : i + n])):
                hit.update(range(i, i + n))
                items |= found
    return {
        "n_words": len(tokens),
        "n_hit": len(hit),
        "n_items": len(items),
        "items_sha256": hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
        "contaminated": bool(hit) and 20 * len(hit) >= len(tokens),
    }


def tokens(text: str | None) -> list[str]:
    return [*words((text or "").translate(_LOWER)), ""]


def unigram_scores(texts: list[str | None], train: list[str | None]) -> list[tuple[int, int, float]]:
    """(tokens, known tokens, smoothed log10 probability) of each text."""
    counts = Counter(t for text in train for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    scores = []
    for text in texts:
        found = [counts[t] for t in tokens(text)]
        score = math.fsum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in found)
        scores.append((len(found), sum(c > 0 for c in found), score))
    return scores


_SECRETS = {
    "assign": re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def secret_spans(text: str | None) -> dict:
    spans, counts = [], Counter()
    for rank, (kind, pattern) in enumerate(_SECRETS.items()):
        for m in pattern.finditer(text or ""):
            long_enough = {"assign": len(m[m.re.groups]) >= 6, "access": len(m[0]) >= 20, "hex": len(m[0]) >= 24}
            if long_enough[kind]:
                counts[kind] += 1
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    listed = ",".join(s for _, _, s in sorted(spans))
    return {f"n_{kind}": counts[kind] for kind in _SECRETS} | {
        "base_sha256": hashlib.sha256(listed.encode()).hexdigest(),
        "base": listed,
    }


def vector_codes(vectors, parts: int, size: int, rounds: int):
    """Codes, errors and codebooks of vectors in id order, comparing every part with every entry."""
    cut = np.floor(np.asarray(vectors, np.float64) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cut[:size].transpose(1, 0, 2).copy()

    def assign():
        apart = ((cut[:, :, None, :] - books[None]) ** 2).sum(3)
        return apart.argmin(2), apart.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for entry in set(codes[:, p].tolist()):
                members = cut[codes[:, p] == entry, p]
                books[p, entry] = members.sum(0) // len(members)
    return *assign(), books


def ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """(item, rank, document, score) of the best documents, by scoring all of them."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))

    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms(text)) if t in held}
        scores = []
        for i, c, n in counted:
            m = 100 - 90 + (90 * n * n_docs) // n_terms
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items())
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def mix_targets(sizes: dict, weights: tuple, most: int) -> dict:
    """Target size per source: shares by weight, what is above the limit shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in targets]
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if shares[s] > most * sizes[s]]
        if not full:
            return targets | shares
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
