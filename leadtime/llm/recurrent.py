"""A gated recurrent word model in numpy, with a class-factored output.

Word ids are ordered by frequency and cut into classes of consecutive ids, so
the probability of a word is that of its class times its own within the class,
and no step touches the whole vocabulary. Id 0 ends a text and starts the next.
States, gates and scores hold a column for each word read, so numpy works along
whole rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

END = 0
STATE = 24
CLASSES = 40
STREAMS = 256
WINDOW = 24
RATE = 0.06
BLOCK = 1 << 15
COLUMNS = 2048  # words scored at a time, so that their scores stay in a core's own cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _pick(scores: np.ndarray, targets: np.ndarray, wrong: bool) -> np.ndarray:
    """The log-softmax of one target in each column of ``scores``.

    With ``wrong``, ``scores`` becomes the probabilities less 1 at the targets.
    """
    at = targets, np.arange(len(targets))
    scores -= scores.max(axis=0)
    found = scores[at]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    if wrong:
        scores /= total
        scores[at] -= 1
    return found - np.log(total)


def _softmax(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, targets: np.ndarray, gradients: tuple | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-likelihood of each target among the rows of ``weights``.

    With ``gradients`` of the weights and the bias, add to them and return that of the states too.
    """
    found = np.empty(len(targets), states.dtype)
    back = np.empty_like(states) if gradients else None
    for at in range(0, len(targets), COLUMNS):
        part = slice(at, at + COLUMNS)
        own = states[:, part]
        scores = weights @ own + bias[:, None]
        found[part] = _pick(scores, targets[part], gradients is not None)
        if gradients:
            for_weights, for_bias = gradients
            back[:, part] = weights.T @ scores
            for_weights += scores @ own.T
            for_bias += scores.sum(axis=1)
    return found, back


@dataclass
class RecurrentModel:
    """Parameters by name, and the first id of every class (and the last one's end)."""

    weights: dict[str, np.ndarray]
    bounds: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, state: int = STATE, classes: int = CLASSES) -> RecurrentModel:
        """A model that begins with the words' frequencies, in falling order after id 0."""
        mass = np.cumsum(np.sqrt(counts + 1.0))
        cuts = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
        bounds = np.unique(np.concatenate([[0], np.minimum(cuts, len(counts)), [len(counts)]]))
        totals = np.add.reduceat(counts + 1.0, bounds[:-1])
        small = np.random.default_rng(0)
        draw = lambda *shape: (small.standard_normal(shape) * 0.1).astype(np.float32)
        weights = {
            "input": draw(3 * state, len(counts)), "state": draw(3 * state, state),
            "class": draw(len(totals), state) * 0, "class_bias": np.log(totals / totals.sum()).astype(np.float32),
            "word": draw(len(counts), state) * 0, "word_bias": np.log(counts + 1.0).astype(np.float32),
        }
        return cls(weights, bounds)

    def step(self, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after reading ``ids``, and what the backward pass needs."""
        n = len(state)
        given, kept = self.weights["input"][:, ids], self.weights["state"] @ state
        gates = _sigmoid(given[: 2 * n] + kept[: 2 * n])
        reset, hold = gates[:n], gates[n:]
        new = np.tanh(given[2 * n :] + reset * kept[2 * n :])
        return new + hold * (state - new), (ids, state, reset, hold, new, kept[2 * n :])

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-likelihood of each target; with ``gradient``, add to it and return that of the states."""
        w, part = self.weights, lambda name, words=slice(None): gradient and (gradient[name][words], gradient[f"{name}_bias"][words])
        group = np.searchsorted(self.bounds, targets, side="right") - 1
        found, back = _softmax(w["class"], w["class_bias"], states, group, part("class"))
        # Words of one class are put side by side, so that each class is a slice.
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.bounds)))
        states, targets = states[:, order], targets[order]
        within, within_back = np.zeros_like(found), np.zeros_like(states)
        for c in np.flatnonzero(np.diff(ends)):
            at, words = slice(ends[c], ends[c + 1]), slice(self.bounds[c], self.bounds[c + 1])
            if words.stop - words.start > 1:
                within[at], own = _softmax(w["word"][words], w["word_bias"][words], states[:, at], targets[at] - words.start, part("word", words))
                if gradient:
                    within_back[:, at] = own
        found[order] += within
        if gradient:
            back[:, order] += within_back
        return found, back

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray, block: int = BLOCK) -> np.ndarray:
        """The log-likelihood of every text ``ids[offsets[i]:offsets[i + 1]]``, each ending in ``END``.

        Texts are read side by side, longest first. Outputs are worked out for about
        ``block`` words at a time, but the states carry over, so a text counts as
        a whole whatever its length.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, falling = offsets[:-1][order], -lengths[order]
        total = np.zeros(len(lengths))
        state = np.zeros((self.weights["state"].shape[1], len(lengths)), np.float32)
        last = np.full(len(lengths), END)
        states, targets, owners, held = [], [], [], 0
        for at in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -at))  # texts with a word at this place
            state, _ = self.step(last[:n], state[:, :n])
            last = ids[starts[:n] + at]
            states.append(state)
            targets.append(last)
            owners.append(n)
            held += n
            if held >= block or at + 1 == -falling[0]:
                found, _ = self.outputs(np.concatenate(states, axis=1), np.concatenate(targets))
                place = np.concatenate([np.arange(n) for n in owners])
                total[: owners[0]] += np.bincount(place, weights=found, minlength=owners[0])
                states, targets, owners, held = [], [], [], 0
        back = np.empty_like(total)
        back[order] = total
        return back


def train(model: RecurrentModel, parts: Iterable[np.ndarray], rate: float = RATE, streams: int = STREAMS, window: int = WINDOW) -> int:
    """Fit ``model`` in place to all words of ``parts``, and return how many there are.

    A part holds texts that follow each other, each ending in ``END``. It is read
    as up to ``streams`` equal pieces side by side; the last one is filled up with
    the part's first words. Back-propagation is truncated to ``window`` words; the
    state itself carries over, and starts anew with each text. Adam updates the
    weights.
    """
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    updates = words = 0
    for ids in parts:
        if not len(ids):
            continue
        words += len(ids)
        rows = min(max(len(ids) // window, 1), streams)
        shape = rows, -(-len(ids) // rows)
        read, targets = np.resize(np.concatenate([[END], ids[:-1]]), shape), np.resize(ids, shape)
        state = np.zeros((model.weights["state"].shape[1], rows), np.float32)
        for at in range(0, shape[1], window):
            steps, states = [], []
            for given in read[:, at : at + window].T:
                state, kept = model.step(given, state * (given != END))
                steps.append(kept)
                states.append(state)
            gradient = {k: np.zeros_like(v) for k, v in model.weights.items()}
            _, back = model.outputs(np.concatenate(states, axis=1), targets[:, at : at + window].T.ravel(), gradient)
            _backward(model, steps, back.reshape(-1, len(steps), rows), gradient)
            updates += 1
            for k, g in gradient.items():
                g /= rows
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                size = np.sqrt(second[k] / (1 - 0.999**updates)) + 1e-6
                model.weights[k] -= (rate / (1 - 0.9**updates)) * first[k] / size
    return words


def _backward(model: RecurrentModel, steps: list[tuple], back: np.ndarray, gradient: dict) -> None:
    """Carry the states' gradients back through the steps of a window."""
    n, later = len(back), np.zeros_like(back[:, 0])
    found = np.empty((3 * n, *back.shape[1:]), back.dtype)
    for at in reversed(range(len(steps))):
        ids, state, reset, hold, new, kept = steps[at]
        later = later + back[:, at]
        for_new = later * (1 - hold) * (1 - new * new)
        for_reset = for_new * kept * reset * (1 - reset)
        for_hold = later * (state - new) * hold * (1 - hold)
        for_state = np.concatenate([for_reset, for_hold, for_new * reset])
        gradient["state"] += for_state @ state.T
        found[: 2 * n, at], found[2 * n :, at] = for_state[: 2 * n], for_new
        later = (later * hold + model.weights["state"].T @ for_state) * (ids != END)
    read = np.concatenate([ids for ids, *_ in steps])
    for own, values in zip(gradient["input"], found.reshape(3 * n, -1)):
        own += np.bincount(read, values, minlength=len(own))
