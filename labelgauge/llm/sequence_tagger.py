"""A small bidirectional LSTM with CRF transitions over characters, in numpy.

``train`` fits it to labelled windows by Adam; ``scores`` gives tag scores for
a batch of windows; ``decode`` finds the best tag path of one long sequence.
"""

from __future__ import annotations

import string

import numpy as np

#: Character classes: 0 stands for padding, 1 for all not listed, 2 for digits, 3 for capitals.
_CLASSES = {c: i for i, c in enumerate(string.ascii_lowercase + " \n@.+-()_%:/,#", 4)}
_CLASSES |= dict.fromkeys(string.digits, 2) | dict.fromkeys(string.ascii_uppercase, 3)
N_CLASSES = 4 + len(string.ascii_lowercase) + 14


def encode(text: str) -> np.ndarray:
    """Character classes of a text."""
    return np.array([_CLASSES.get(c, 1) for c in text], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceTagger:
    """Parameters: embedding, per direction input, state and bias weights, output, transitions."""

    def __init__(self, n_tags: int, width: int = 12, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.p = {"embed": draw(N_CLASSES, width) * 3, "out": draw(2 * hidden, n_tags)}
        self.p |= {"bias": np.zeros(n_tags, np.float32), "move": np.zeros((n_tags, n_tags), np.float32)}
        for side in "fb":
            self.p |= {f"x{side}": draw(width, 4 * hidden), f"h{side}": draw(hidden, 4 * hidden)}
            self.p[f"b{side}"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States of one direction; ``x`` is (time, windows, width)."""
        n = self.hidden
        gates = x @ self.p[f"x{side}"] + self.p[f"b{side}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            z = gates[t] + h @ self.p[f"h{side}"]
            s, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, last = c, h
            c = s[:, n : 2 * n] * c + s[:, :n] * g
            y = np.tanh(c)
            h = states[t] = s[:, 2 * n :] * y
            kept.append((s, g, before, y, last))
        return states, kept

    def _back(self, x: np.ndarray, side: str, kept: list, d_states: np.ndarray, grad: dict) -> np.ndarray:
        n = self.hidden
        d_gates = np.empty((*x.shape[:2], 4 * n), np.float32)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            s, g, before, y, last = kept[t]
            i, f, o = s[:, :n], s[:, n : 2 * n], s[:, 2 * n :]
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - y * y)
            d = d_gates[t]
            d[:, :n], d[:, n : 2 * n] = dc * g * i * (1 - i), dc * before * f * (1 - f)
            d[:, 2 * n : 3 * n], d[:, 3 * n :] = dh * y * o * (1 - o), dc * i * (1 - g * g)
            grad[f"h{side}"] += last.T @ d
            dh, dc = d @ self.p[f"h{side}"].T, dc * f
        flat = d_gates.reshape(-1, 4 * n)
        grad[f"x{side}"] += x.reshape(-1, x.shape[2]).T @ flat
        grad[f"b{side}"] += flat.sum(0)
        return d_gates @ self.p[f"x{side}"].T

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (windows, time, tags) of equally long windows of character classes."""
        x = self.p["embed"][windows.T]
        forward, backward = self._run(x, "f")[0], self._run(x[::-1], "b")[0][::-1]
        both = np.concatenate([forward, backward], axis=2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def _gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict:
        """Gradient of the mean negative log-likelihood of the tag paths."""
        move, grad = self.p["move"], {k: np.zeros_like(v) for k, v in self.p.items()}
        x = self.p["embed"][windows.T]
        (forward, kept_f), (backward, kept_b) = self._run(x, "f"), self._run(x[::-1], "b")
        both = np.concatenate([forward, backward[::-1]], axis=2)
        score, tags = both @ self.p["out"] + self.p["bias"], tags.T
        steps, n, _ = score.shape

        def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)

        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, steps):
            ahead[t] += log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(move + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        d = np.exp(ahead + behind - total[:, None])
        row = np.arange(n)
        for t in range(steps):
            d[t, row, tags[t]] -= 1
        later = score[1:] + behind[1:]
        pair = ahead[:-1, :, :, None] + move + later[:, :, None, :] - total[:, None, None]
        grad["move"] = np.exp(pair).sum((0, 1))
        np.subtract.at(grad["move"], (tags[:-1], tags[1:]), 1)
        grad["move"] /= n
        d /= n
        grad["out"] = both.reshape(-1, both.shape[2]).T @ d.reshape(-1, d.shape[2])
        grad["bias"] = d.sum((0, 1))
        d_both = d @ self.p["out"].T
        d_x = self._back(x, "f", kept_f, d_both[:, :, : self.hidden], grad)
        d_x = d_x + self._back(x[::-1], "b", kept_b, d_both[::-1, :, self.hidden :], grad)[::-1]
        np.add.at(grad["embed"], windows.T, d_x)
        return grad

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02) -> None:
        rng, step = np.random.default_rng(11), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                grad = self._gradient(windows[rows], tags[rows])
                size = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
                for k, g in grad.items():
                    g = g * min(1, 5 / (size + 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * (1 - epoch / epochs) * change).astype(np.float32)

    def decode(self, score: np.ndarray) -> np.ndarray:
        """The best tag path for the scores (time, tags) of one sequence."""
        best, back = score[0], []
        for row in score[1:]:
            paths = best[:, None] + self.p["move"]
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        tags = [int(best.argmax())]
        for pointer in reversed(back):
            tags.append(int(pointer[tags[-1]]))
        return np.array(tags[::-1])
