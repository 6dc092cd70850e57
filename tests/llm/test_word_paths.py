"""The bit model of running text against what any model of texts must fulfil."""

import tracemalloc

import numpy as np
import pytest

from podium.llm import word_paths
from podium.llm.spelling import log_odds

WORDS = 60


@pytest.fixture(scope="module")
def trained():
    # Made-up texts: every word is mostly followed by the next higher one, in two kinds of text.
    draw = np.random.default_rng(3)
    texts = []
    for i in range(400):
        words = [int(draw.integers(WORDS // 2)) + i % 2 * WORDS // 2]
        while len(words) < 50:
            start = i % 2 * WORDS // 2
            after = (words[-1] - start + 1) % (WORDS // 2) + start
            words.append(after if draw.random() < 0.8 else int(draw.integers(WORDS // 2)) + start)
        texts.append(words)
    counts = np.bincount(np.concatenate(texts), minlength=WORDS)
    codes, sizes = word_paths.make_codes(counts)
    paths = word_paths.Paths(codes, sizes, np.arange(WORDS) // (WORDS // 2) + 1)
    learner = word_paths.Learner()
    for first in range(0, 360, 40):
        part = texts[first : first + 40]
        learner.read(paths, np.concatenate(part), np.full(len(part), 50))
    reader = word_paths.Reader.of(log_odds(learner.counts), learner.learned())
    return paths, reader, texts[360:], counts / counts.sum()


def test_paths_are_a_prefix_code():
    codes, sizes = word_paths.make_codes(np.array([10**12, 5, 1, 1, 10**6, 300, 2]))
    assert sizes.max() < 27
    written = [f"{code:030b}"[:size] for code, size in zip(codes.tolist(), sizes.tolist(), strict=True)]
    assert not any(a != b and b.startswith(a) for a in written for b in written)
    assert len(set(written)) == len(written)


def test_paths_are_hardly_longer_than_they_must_be():
    counts = 10**6 // np.arange(1, 5000)  # made-up counts, as uneven as those of words
    codes, sizes = word_paths.make_codes(counts)
    shares = counts / counts.sum()
    assert (shares * sizes).sum() < -(shares * np.log2(shares)).sum() + 0.15


def test_forks_have_numbers_of_their_own_without_gaps():
    codes, sizes = word_paths.make_codes(np.array([900, 5, 1, 1, 400, 300, 2]))
    shifts, forks = word_paths.Paths(codes, sizes, np.zeros(7, np.int64)).forks
    met = {
        (step, code >> (30 - step)): (code >> (30 - step)) + int(shifts[step])
        for code, size in zip(codes.tolist(), sizes.tolist(), strict=True)
        for step in range(size)
    }
    assert sorted(met.values()) == list(range(forks))


def test_chances_of_all_next_words_add_up_to_at_most_one(trained):
    paths, reader, held_out, _ = trained
    for before in (held_out[0][:1], held_out[1][:7], held_out[2][:30] + held_out[2][:9], []):
        each = np.array([[*before, word] for word in range(WORDS)])
        found = reader.log_probability(paths, each.reshape(-1), np.full(WORDS, each.shape[1]))
        total = np.exp(found.reshape(each.shape)[:, -1]).sum()
        assert 0.7 < total < 1 + 1e-5


def test_order_of_words_counts(trained):
    paths, reader, held_out, shares = trained
    words, sizes = np.concatenate(held_out), np.full(len(held_out), 50)
    in_order = reader.log_probability(paths, words, sizes).mean()
    shuffled = np.random.default_rng(1).permuted(np.array(held_out), axis=1).reshape(-1)
    assert in_order > np.log(shares[words]).mean() + 1
    assert in_order > reader.log_probability(paths, shuffled, sizes).mean() + 1


def test_texts_do_not_see_each_other(trained):
    paths, reader, held_out, _ = trained
    together = reader.log_probability(paths, np.concatenate(held_out[:2]), np.array([50, 50]))
    alone = [reader.log_probability(paths, np.array(text), np.array([50])) for text in held_out[:2]]
    assert np.allclose(together, np.concatenate(alone), atol=1e-5)


def test_every_decision_teaches():
    words = np.arange(5 * word_paths._BLOCK) % WORDS  # made-up text of several blocks
    paths = word_paths.Paths(*word_paths.make_codes(np.ones(WORDS)), np.zeros(WORDS, np.int64))
    learner = word_paths.Learner()
    learner.read(paths, words, np.array([len(words)]))
    assert learner.came_true.sum() == learner.counts[0].sum() == paths.sizes[words].sum(dtype=np.int64)


def test_decisions_are_counted_without_being_kept():
    paths = word_paths.Paths(*word_paths.make_codes(np.ones(1 << 16)), np.zeros(1 << 16, np.int64))
    learner, most = word_paths.Learner(), []
    for blocks in (1, 5):
        words = np.random.default_rng(blocks).integers(1 << 16, size=blocks * word_paths._BLOCK)  # made-up text
        tracemalloc.start()
        learner.read(paths, words, np.array([len(words)]))
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    # A word takes 16 decisions or more, each with a cell in every predictor's table.
    assert most[1] - most[0] < 4 * word_paths._BLOCK * 16 * word_paths.PREDICTORS * 4 / 2
