"""A semi-Markov conditional random field over the words of a short stretch of text.

Segments of up to ``longest`` words carry one label each. The score of a
segmentation is the sum over its segments of the weights of the segment's features (of the
whole span, not word by word) and of the step from one label to the next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

OUTSIDE = 0
# (start, stop) in words -> indices of the features that hold for this span.
Spans = dict[tuple[int, int], np.ndarray]


class SemiMarkov:
    """Weights (labels x features) and label steps, trained by stochastic gradient ascent on the
    conditional log-likelihood. Label 0 is text outside all entities, always one word long."""

    def __init__(self, labels: int, features: int):
        self.weights = np.zeros((labels, features))
        self.steps = np.zeros((labels, labels))

    def _scores(self, spans: Spans) -> dict[tuple[int, int], np.ndarray]:
        out = {}
        for (a, b), on in spans.items():
            s = self.weights[:, on].sum(axis=1)
            if b - a > 1:
                s[OUTSIDE] = -np.inf
            out[a, b] = s
        return out

    def best(self, n: int, spans: Spans) -> list[tuple[int, int, int]]:
        """The segmentation (start, stop, label) of ``n`` words with the highest score.

        Every word needs its one-word span; other spans are only tried where given, so the
        work is linear in the number of words for a bounded length of entities.
        """
        top = np.full((n + 1, len(self.steps)), -np.inf)
        top[0, OUTSIDE] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for (a, b), s in sorted(self._scores(spans).items(), key=lambda x: x[0][1]):
            via = top[a][:, None] + self.steps
            total = via.max(axis=0) + s
            for y in np.flatnonzero(total > top[b]):
                top[b, y] = total[y]
                back[b, int(y)] = (a, int(via[:, y].argmax()))
        found, b, y = [], n, int(top[n].argmax())
        while b:
            a, before = back[b, y]
            found.append((a, b, y))
            b, y = a, before
        return found[::-1]

    def _gradient(self, n: int, spans: Spans, truth: list[tuple[int, int, int]], rate: float) -> None:
        scores = self._scores(spans)
        ahead = np.full((n + 1, len(self.steps)), -np.inf)
        behind = ahead.copy()
        ahead[0, OUTSIDE], behind[n] = 0, 0
        by_end = sorted(scores, key=lambda x: x[1])
        for a, b in by_end:
            into = np.logaddexp.reduce(ahead[a][:, None] + self.steps, axis=0)
            ahead[b] = np.logaddexp(ahead[b], into + scores[a, b])
        for a, b in sorted(scores, key=lambda x: -x[0]):
            out = np.logaddexp.reduce(self.steps + (scores[a, b] + behind[b])[None, :], axis=1)
            behind[a] = np.logaddexp(behind[a], out)
        norm = np.logaddexp.reduce(ahead[n])
        steps = np.zeros_like(self.steps)
        for a, b in by_end:
            joint = np.exp(ahead[a][:, None] + self.steps + (scores[a, b] + behind[b])[None, :] - norm)
            steps -= joint
            self.weights[:, spans[a, b]] -= rate * joint.sum(axis=0)[:, None]
        before = OUTSIDE
        for a, b, y in truth:
            self.weights[y, spans[a, b]] += rate
            steps[before, y] += 1
            before = y
        self.steps += rate * steps

    def fit(self, examples: list[tuple[int, Spans, list[tuple[int, int, int]]]], rounds: int = 6,
            rate: float = 0.3, seed: int = 7) -> SemiMarkov:
        """Train on (number of words, spans, true segments)."""
        rng = np.random.default_rng(seed)
        for k in range(rounds):
            for i in rng.permutation(len(examples)):
                self._gradient(*examples[i], rate / (1 + k))
        return self


def spans_of(words: list[str], longest: int, features: Callable[[list[str], int, int], list[int]],
             core: Callable[[str], bool]) -> Spans:
    """One-word spans of all words, and longer ones up to ``longest`` words with a core word."""
    upto = np.append(0, np.cumsum([core(w) for w in words]))
    return {(a, b): np.array(features(words, a, b))
            for a in range(len(words)) for b in range(a + 1, min(a + longest, len(words)) + 1)
            if b == a + 1 or upto[b] > upto[a]}
