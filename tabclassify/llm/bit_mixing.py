"""A language model of whole texts that predicts bit by bit and mixes several contexts.

A text is coded as its UTF-8 bytes and an end, each byte from its highest bit
down. Seven contexts, from none to the six bytes before, each know how often
every byte followed them. They reach across words, spaces and lines, back to
the text's start. Their predictions are combined in the logistic domain by
weights that depend on how often the longest and a middle context were seen,
and a last table corrects the mixed probability by what happened when it was
predicted before.

All that the contexts see of a place is the run of seven bytes that ends
there, so equal runs cost the same and each distinct one is coded once. The
counts of runs are no part of the model: they grow with the corpus and are
handed in for the runs at hand. All learning takes a run out of the counts
before it is predicted, so runs seen once teach the model what new ones are
like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

CONTEXTS = 7
# Contexts of up to two bytes, with the byte after them: so few that their counts fit anywhere.
SHORT_RUN = 3
LEVELS = 6
GATES = LEVELS * LEVELS
STEPS = 33  # of the correcting table, between predictions of -8 and 8
RATE = 0.2
BATCH_RUNS = 10_000
RUNS_AT_ONCE = 250_000
# Ends every text and fills the contexts before its start; no byte of UTF-8.
_END = b"\xff"

# Runs, and how often each was seen.
Counts = tuple[np.ndarray, np.ndarray]


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class MixedModel:
    """Mixing weights, and corrections of what they give."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, CONTEXTS), 0.2))
    hits: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS)))
    tries: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS)))


def last_bytes(runs: np.ndarray, n: int) -> np.ndarray:
    return runs & ((1 << 8 * n) - 1)


def text_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The run that ends at each byte and at the end of every text, as a number, and the text it
    belongs to; in pieces, so that a text may be long."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    between = _END * (CONTEXTS - 1)
    data = _END * 7 + between.join(raw) + between
    starts = np.cumsum([0] + [len(r) + len(between) for r in raw])
    padding = (starts[1:, None] - np.arange(1, len(between))).ravel()
    for a in range(0, starts[-1], RUNS_AT_ONCE):
        b = min(a + RUNS_AT_ONCE, starts[-1])
        runs = np.ndarray((b - a,), ">i8", data, a, (1,)).astype(np.int64)
        real = np.ones(b - a, bool)
        real[padding[(padding >= a) & (padding < b)] - a] = False
        owner = np.repeat(np.arange(len(raw)), np.diff(np.clip(starts, a, b)))
        yield last_bytes(runs[real], CONTEXTS), owner[real]


def count(texts: list[str], times: np.ndarray) -> Counts:
    """How often each run occurs in texts seen ``times`` times."""
    runs, owner = (np.concatenate(parts) for parts in zip(*text_runs(texts)))
    distinct, place = np.unique(runs, return_inverse=True)
    return distinct, np.bincount(place, times[owner], len(distinct)).astype(np.int64)


class Predictions:
    """What each context predicts for the bits of the last byte of ``runs``.

    ``counts`` holds all runs seen that agree with one of ``runs`` in more than ``SHORT_RUN`` last bytes,
    ``short`` all runs of that length. ``left_out`` predicts each bit as if it had been seen once less.
    """

    def __init__(self, runs: np.ndarray, counts: Counts, short: Counts, left_out: bool = False):
        self.byte = last_bytes(runs, 1)
        self.places, self.odds, self.seen = [], [], []
        less = 1 if left_out else 0
        for size in range(1, CONTEXTS + 1):
            known, n = short if size <= SHORT_RUN else counts
            own = last_bytes(runs, size)
            distinct, place = np.unique(np.concatenate([own, last_bytes(known, size)]), return_inverse=True)
            times = np.bincount(place[len(own):], n, len(distinct))
            # Runs are in order, so those that agree up to the first k bits of the last byte are neighbours.
            agree = []
            for k in range(9):
                starts = np.flatnonzero(np.diff(distinct >> (8 - k), prepend=-1))
                agree.append(np.repeat(np.add.reduceat(times, starts), np.diff(starts, append=len(distinct))) if len(distinct) else times)
            self.places.append(place[:len(own)])
            # The log odds of the byte's own next bit against the other one.
            self.odds.append([np.log((np.maximum(same - less, 0) + 0.05) / (seen - same + 0.05)).astype(np.float32)
                              for seen, same in zip(agree, agree[1:])])
            self.seen.append([np.clip(np.log2(np.maximum(seen - less, 0) + 1), 0, LEVELS - 1).astype(np.int8) for seen in agree[:8]])

    def mix(self, model: MixedModel, part: slice):
        """(bit, inputs, gate, mixed prediction of a one) for each of the eight bits of every last byte."""
        places, middle = [p[part] for p in self.places], CONTEXTS // 2 + 1
        for k in range(8):
            bit = (self.byte[part] >> (7 - k)) & 1
            gate = self.seen[-1][k][places[-1]].astype(np.int64) * LEVELS + self.seen[middle][k][places[middle]]
            sign = np.where(bit == 1, np.float32(1), np.float32(-1))
            inputs = [odds[k][place] * sign for odds, place in zip(self.odds, places)]
            yield bit, inputs, gate, sum(x * weights[gate] for x, weights in zip(inputs, model.weights.T))


def _corrected(model: MixedModel, mixed: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of a one after correction, and the step of the table that gave it."""
    step = np.clip(np.rint((mixed + 8) * (STEPS - 1) / 16), 0, STEPS - 1).astype(np.int64)
    plain, tries = squash(np.clip(mixed, -14, 14)), model.tries[gate, step]
    trust = tries / (tries + 1000)
    known = (model.hits[gate, step] + 0.05) / (tries + 0.1)
    return np.clip((1 - trust / 2) * plain + trust / 2 * known, 1e-7, 1 - 1e-7), step


def learn_runs(model: MixedModel, seen: Counts, counts: Counts, short: Counts) -> None:
    """One pass over the runs ``seen`` that refines the weights and then, with these, the corrections."""
    runs, times = seen
    # Mixed up, always in the same way: neighbours are too much alike to learn from in turn.
    order = np.argsort(runs)[np.random.default_rng(0).permutation(len(runs))]
    runs, times = runs[order], times[order]
    predictions = Predictions(runs, counts, short, left_out=True)
    # A frequent run teaches more, but not in proportion: one batch must not be all its own.
    weight = np.sqrt(times)
    for a in range(0, len(runs), BATCH_RUNS):
        part = slice(a, a + BATCH_RUNS)
        for bit, inputs, gate, mixed in predictions.mix(model, part):
            error = (bit - squash(np.clip(mixed, -14, 14))) * weight[part]
            size = np.bincount(gate, weight[part], GATES) + 50
            for c in range(CONTEXTS):
                model.weights[:, c] += RATE * np.bincount(gate, error * inputs[c], GATES) / size
            _, step = _corrected(model, mixed, gate)
            flat = gate * STEPS + step
            model.tries += np.bincount(flat, times[part], GATES * STEPS).reshape(GATES, STEPS)
            model.hits += np.bincount(flat, times[part] * bit, GATES * STEPS).reshape(GATES, STEPS)


def score_runs(model: MixedModel, runs: np.ndarray, counts: Counts, short: Counts) -> np.ndarray:
    """The model's log10 probability of each run's last byte after the others."""
    predictions, total = Predictions(runs, counts, short), np.zeros(len(runs))
    for a in range(0, len(runs), BATCH_RUNS):
        part = slice(a, a + BATCH_RUNS)
        for bit, _, gate, mixed in predictions.mix(model, part):
            one, _ = _corrected(model, mixed, gate)
            total[part] += np.log10(np.where(bit == 1, one, 1 - one))
    return total


def learn(model: MixedModel, texts: list[str], times: np.ndarray, counts: Counts) -> None:
    """Learns from a few texts, each seen ``times`` times; ``counts`` are those of all texts."""
    learn_runs(model, count(texts, times), counts, counts)


def log10_probabilities(model: MixedModel, texts: list[str], counts: Counts) -> np.ndarray:
    """The model's log10 probability of each of a few texts."""
    total = np.zeros(len(texts))
    for runs, owner in text_runs(texts):
        total += np.bincount(owner, score_runs(model, runs, counts, counts), len(texts))
    return total
