"""The recurrent model's likelihoods against a plain version that reads word by word."""

from __future__ import annotations

import math

import numpy as np

from leadtime.llm.recurrent import END, RecurrentModel, train


def plain_log_likelihood(model: RecurrentModel, ids: list[int]) -> float:
    """Read one word after another, with the whole softmax written out."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    size = w["state"].shape[1]
    state, last, total = [0.0] * size, END, 0.0
    sigmoid = lambda x: 1 / (1 + math.exp(-x))
    for word in ids:
        given = w["input"][:, last]
        kept = [sum(state[i] * w["state"][j][i] for i in range(size)) for j in range(3 * size)]
        after = []
        for j in range(size):
            reset, hold = sigmoid(given[j] + kept[j]), sigmoid(given[size + j] + kept[size + j])
            new = math.tanh(given[2 * size + j] + reset * kept[2 * size + j])
            after.append(hold * state[j] + (1 - hold) * new)
        state, last = after, word
        by_class = [math.exp(sum(s * x for s, x in zip(state, w["class"][c])) + w["class_bias"][c]) for c in range(len(w["class_bias"]))]
        by_word = [math.exp(sum(s * x for s, x in zip(state, own)) + bias) for own, bias in zip(w["word"], w["word_bias"])]
        group = max(c for c in range(len(by_class)) if model.bounds[c] <= word)
        own_class = by_word[model.bounds[group] : model.bounds[group + 1]]
        total += math.log(by_class[group] / sum(by_class) * by_word[word] / sum(own_class))
    return total


def test_likelihoods_of_whole_texts():
    rng = np.random.default_rng(6)
    model = RecurrentModel.start(np.arange(30, 0, -1), state=4, classes=5)
    texts = [[*rng.integers(1, 30, n).tolist(), END] for n in (0, 1, 7, 40, 3)]
    assert train(model, [np.concatenate(texts * 20)], streams=8, window=5) == 20 * sum(map(len, texts))
    offsets = np.cumsum([0, *map(len, texts)])
    for block in (1, 9, 1000):
        found = model.log_likelihoods(np.concatenate(texts), offsets, block)
        assert np.allclose(found, [plain_log_likelihood(model, t) for t in texts], rtol=1e-4)
