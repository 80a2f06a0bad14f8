"""The recurrent network against plain loops and numerical derivatives."""

import numpy as np
import pytest

from sunfold.llm.language_model import CLASS_WORDS, END, VOCABULARY, RecurrentModel


@pytest.fixture
def network():
    return RecurrentModel(np.random.default_rng(1).integers(1, 50, VOCABULARY), units=6)


def plain_score(network, text):
    """One text, one word at a time, in double precision."""
    n, p = network.units, {k: v.astype(float) for k, v in network.parts(network.values).items()}
    h, total, word = np.zeros(n), 0.0, END
    for target in [*text, END]:
        x, a = p["inputs"][word], h @ p["state"]
        z, r = 1 / (1 + np.exp(-(x[:n] + a[:n]))), 1 / (1 + np.exp(-(x[n : 2 * n] + a[n : 2 * n])))
        c = np.tanh(x[2 * n :] + r * a[2 * n :])
        h = z * h + (1 - z) * c
        for layer, at in ((p["classes"], target // CLASS_WORDS), (p["words"][target // CLASS_WORDS], target % CLASS_WORDS)):
            outputs = np.append(h, 1) @ layer
            total += outputs[at] - outputs.max() - np.log(np.exp(outputs - outputs.max()).sum())
        word = target
    return total


@pytest.mark.parametrize("scale", [1, 300])  # the second has outputs that overflow unless they are shifted
def test_scores_equal_a_plain_loop(network, scale):
    network.parts(network.values)["words"][:, :-1] = scale * np.random.default_rng(2).normal(0, 1, (VOCABULARY // CLASS_WORDS, 6, CLASS_WORDS))
    source = np.random.default_rng(3)
    texts = [source.integers(0, VOCABULARY, size) for size in (0, 1, 5, 70, 200)]
    np.testing.assert_allclose(network.score(texts), [plain_score(network, t) for t in texts], rtol=1e-4)


def test_training_follows_the_gradient(network):
    """After one window the first moments are a tenth of the gradients, which are cut off at 1."""
    texts = [np.array([5, 900, 5, 2000, 7, 5, 900, 64, 65, 3]), np.arange(100, 120)]  # 32 words and ends
    start = network.values.copy()
    network.train(np.concatenate(texts), np.array([0, 10, 30]))
    slopes = network.moments[0] * 10
    for seed in range(5):
        step = np.random.default_rng(seed).normal(0, 1e-3, len(start)) * ((slopes != 0) & (np.abs(slopes) < 0.99))
        ends = []
        for sign in (1, -1):
            network.values = (start + sign * step).astype(np.float32)
            ends.append(-sum(plain_score(network, t) for t in texts))
        assert ends[0] - ends[1] == pytest.approx(2 * slopes @ step, rel=0.02, abs=1e-4)
