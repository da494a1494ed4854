"""A character-level bidirectional LSTM with CRF transitions in numpy, to tag spans of text."""

from __future__ import annotations

import numpy as np

ALPHABET = 98


def char_ids(text: str) -> np.ndarray:
    """0 for padding, 1 to 95 for printable ASCII, 96 for white space and 97 for all other characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where((codes >= 9) & (codes <= 13), 96, 97))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SpanTagger:
    """Tags every character of equally long windows; ``weights`` holds all parameters by name."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.tags, self.hidden, self.weights = tags, hidden, {}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (ALPHABET, 4 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.weights["out"] = rng.normal(0, 0.1, (2 * hidden, tags))
        self.weights["bias"] = np.zeros(tags)
        self.weights["moves"] = np.zeros((tags, tags))

    def _pass(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States (time, window, hidden) of one direction, with what its gradient needs."""
        size, h = len(chars[0]), self.hidden
        state, cell = np.zeros((size, h)), np.zeros((size, h))
        states, kept = np.empty((len(chars), size, h)), []
        for t in range(len(chars)) if way == "forward" else range(len(chars) - 1, -1, -1):
            gates = self.weights[f"{way}_in"][chars[t]] + state @ self.weights[f"{way}_state"]
            opened, new = _sigmoid(gates[:, : 3 * h]), np.tanh(gates[:, 3 * h :])
            before, last = cell, state
            cell = opened[:, h : 2 * h] * cell + opened[:, :h] * new
            squashed = np.tanh(cell)
            state = opened[:, 2 * h :] * squashed
            states[t] = state
            kept.append((t, opened, new, before, last, squashed))
        return states, kept

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of windows given as (time, window) character ids."""
        both = np.concatenate([self._pass(chars, way)[0] for way in ("forward", "backward")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradient(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags under the CRF, and its gradient."""
        passes = {way: self._pass(chars, way) for way in ("forward", "backward")}
        both = np.concatenate([passes[way][0] for way in passes], axis=2)
        scores, moves = both @ self.weights["out"] + self.weights["bias"], self.weights["moves"]
        steps, size, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        row, time = np.arange(size), np.arange(steps)[:, None]
        loss = (total - scores[time, row, tags].sum(0) - moves[tags[:-1], tags[1:]].sum(0)).mean()

        d_scores = np.exp(ahead + behind - total[:, None])
        d_scores[time, row, tags] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.add.at(pairs, (tags[:-1], tags[1:]), -1)
        d_scores /= size
        grads = {"moves": pairs / size, "bias": d_scores.sum((0, 1)), "out": np.einsum("tnh,tnk->hk", both, d_scores)}
        d_both, h = d_scores @ self.weights["out"].T, self.hidden
        for k, way in enumerate(passes):
            all_gates, lasts = np.empty((steps, size, 4 * h)), np.empty((steps, size, h))
            carried, cell = np.zeros((size, h)), np.zeros((size, h))
            for t, opened, new, before, last, squashed in reversed(passes[way][1]):
                d_out = d_both[t][:, k * h : (k + 1) * h] + carried
                cell = cell + d_out * opened[:, 2 * h :] * (1 - squashed**2)
                d_open = np.concatenate([cell * new, cell * before, d_out * squashed], axis=1) * opened * (1 - opened)
                d_gates = np.concatenate([d_open, cell * opened[:, :h] * (1 - new**2)], axis=1)
                all_gates[t], lasts[t] = d_gates, last
                carried, cell = d_gates @ self.weights[f"{way}_state"].T, cell * opened[:, h : 2 * h]
            flat = all_gates.reshape(-1, 4 * h)
            grads[f"{way}_in"] = (chars.reshape(-1) == np.arange(ALPHABET)[:, None]).astype(float) @ flat
            grads[f"{way}_state"] = lasts.reshape(-1, h).T @ flat
        return float(loss), grads

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int, batch: int = 32, rate: float = 0.02, seed: int = 5) -> list[float]:
        """Adam on random batches of (time, window) arrays; returns the loss of every step."""
        rng, losses = np.random.default_rng(seed), []
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, chars.shape[1], batch)
            loss, grads = self.gradient(chars[:, chosen], tags[:, chosen])
            losses.append(loss)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                fast = rate * (1 - step / (steps + 1))
                self.weights[k] -= fast * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return losses

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tag sequence for scores of shape (time, tag)."""
        moves, back = self.weights["moves"], np.empty(scores.shape, np.int64)
        best = scores[0]
        for t in range(1, len(scores)):
            ways = best[:, None] + moves
            back[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        path = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(back[t, path[-1]]))
        return np.array(path[::-1])
