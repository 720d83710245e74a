"""A bidirectional gated recurrent network that labels every byte of a text.

Texts are cut into segments, and many segments run side by side: arrays are
(units, segments), one step for each byte place. Training is backpropagation
through time with Adam, on segments cut the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 64
UNITS = 8
PADDING = 0



@dataclass
class Direction:
    """One reading direction; rows are update, reset and candidate units."""

    of_byte: np.ndarray
    of_state: np.ndarray

    def run(self, segments: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States (places, units, segments) after every byte of (places, segments)."""
        units = self.of_state.shape[1]
        states = np.empty((len(segments), units, segments.shape[1]), np.float32)
        state = np.zeros((units, segments.shape[1]), np.float32)
        kept = []
        for place, letters in enumerate(segments):
            own = np.take(self.of_byte, letters, axis=1, mode="clip")
            before = self.of_state @ state
            gates = own[:2 * units]
            gates += before[:2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:units], gates[units:]
            candidate = own[2 * units:]
            candidate += reset * before[2 * units:]
            np.tanh(candidate, out=candidate)
            if keep:
                kept.append((state, update, reset, candidate, before[2 * units:]))
            state = np.subtract(state, candidate, out=states[place])
            state *= update
            state += candidate
        return states, kept

    def gradients(self, segments: np.ndarray, kept: list, loss_of_states: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight arrays, from the last place back to the first."""
        of_byte, of_state = np.zeros_like(self.of_byte), np.zeros_like(self.of_state)
        after = np.zeros_like(loss_of_states[0])
        for place in range(len(segments) - 1, -1, -1):
            state, update, reset, candidate, inner = kept[place]
            after = after + loss_of_states[place]
            raw_candidate = after * (1 - update) * (1 - candidate ** 2)
            raw_update = after * (state - candidate) * update * (1 - update)
            raw_reset = raw_candidate * inner * reset * (1 - reset)
            raw = np.concatenate([raw_update, raw_reset, raw_candidate])
            hidden = np.concatenate([raw_update, raw_reset, raw_candidate * reset])
            of_state += hidden @ state.T
            for unit, values in enumerate(raw):
                of_byte[unit] += np.bincount(segments[place], values, 256).astype(np.float32)
            after = after * update + self.of_state.T @ hidden
        return [of_byte, of_state]


@dataclass
class ByteNetwork:
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.forward.of_byte, self.forward.of_state, self.backward.of_byte, self.backward.of_state, self.output, self.bias,
        ]

    def _scores(self, segments: np.ndarray, keep: bool = False):
        ahead, kept_ahead = self.forward.run(segments, keep)
        back, kept_back = self.backward.run(segments[::-1], keep)
        back = back[::-1]
        units = ahead.shape[1]
        scores = self.output[:, :units] @ ahead
        scores += self.output[:, units:] @ back
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back, kept_ahead, kept_back

    def label(self, segments: np.ndarray) -> np.ndarray:
        """Class probabilities (places, classes, segments) of every byte."""
        return self._scores(segments)[0]

    def loss(self, segments: np.ndarray, classes: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes but padding, with its gradients."""
        scores, ahead, back, kept_ahead, kept_back = self._scores(segments, keep=True)
        real = (segments != PADDING).astype(np.float32)
        total = max(1.0, float(real.sum()))
        own = scores[:, classes, np.arange(len(classes))]
        value = float(-(np.log(np.maximum(own, 1e-12)) * real).sum() / total)
        scores[:, classes, np.arange(len(classes))] -= 1
        scores *= real[:, None] / np.float32(total)
        units = ahead.shape[1]
        output = np.concatenate([np.einsum("tcs,tus->cu", scores, ahead), np.einsum("tcs,tus->cu", scores, back)], axis=1)
        to_ahead = self.output[:, :units].T @ scores
        to_back = self.output[:, units:].T @ scores
        return value, [
            *self.forward.gradients(segments, kept_ahead, to_ahead),
            *self.backward.gradients(segments[::-1], kept_back, to_back[::-1]),
            output.astype(np.float32), scores.sum(axis=(0, 2)),
        ]


def new_network(classes: int, units: int = UNITS, seed: int = 1) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    sides = [Direction(draw(3 * units, 256), draw(3 * units, units)) for _ in range(2)]
    return ByteNetwork(*sides, draw(classes, 2 * units), np.zeros(classes, np.float32))


def train_network(
    segments: np.ndarray, classes: np.ndarray, number: int, steps: int = 240, batch: int = 256, rate: float = 0.02, seed: int = 1
) -> ByteNetwork:
    """Fit to (places, segments) with one class each; classes count alike."""
    network, rng = new_network(number, seed=seed), np.random.default_rng(seed)
    by_class = [np.flatnonzero(classes == c) for c in range(number)]
    mean = [np.zeros_like(w) for w in network.weights]
    square = [np.zeros_like(w) for w in network.weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(own, -(-batch // number)) for own in by_class])
        _, slopes = network.loss(segments[:, chosen], classes[chosen])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, m, s in zip(network.weights, slopes, mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            weight -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return network


def cut_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """((places, segments), first segment of every text and the end)."""
    counts = np.array([-(-len(t) // SEGMENT) for t in texts], np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    line = np.full(int(ends[-1]) * SEGMENT, PADDING, np.uint8)
    for text, start in zip(texts, ends * SEGMENT):
        line[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return np.ascontiguousarray(line.reshape(-1, SEGMENT).T), ends
