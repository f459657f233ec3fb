"""A small gated recurrent language model in numpy, with a class-factored output.

A word's chance is that of its class times its own within the class, both from the state
after the words before it. Texts are laid one after another in lanes that run side by side.
Lanes are read in windows: the state goes on from window to window, so a text's likelihood
covers all of it, while gradients stay within a window.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

WINDOW = 32
LANES = 256
# Rows of one class of words that are multiplied together.
BLOCK = 24


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and text numbers by (step, lane); -1 where a lane has ended.

    The longest texts are placed first, each in the lane that is shortest so far. Lanes are
    ordered by length, so those that go on at a step are the first ones.
    """
    lengths = np.array([len(t) for t in texts])
    n = int(min(most, len(texts), max(1, 2 * lengths.sum() // lengths.max())))
    held: list[tuple] = [(0, k, []) for k in range(n)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, k, own = held[0]
        own.append(i)
        heapq.heapreplace(held, (size + len(texts[i]), k, own))
    held.sort(reverse=True)
    steps = -(-held[0][0] // WINDOW) * WINDOW
    ids, owner = np.full((n, steps), -1, np.int32), np.full((n, steps), -1, np.int32)
    for lane, (size, _, own) in enumerate(held):
        ids[lane, :size] = np.concatenate([texts[i] for i in own])
        owner[lane, :size] = np.repeat(own, lengths[own])
    return np.ascontiguousarray(ids.T), np.ascontiguousarray(owner.T)


def reuse_memory() -> None:
    """Have the C library keep up to 60 MB of freed memory for the next arrays.

    It does so once a large array has been freed. Otherwise every window gets its memory from
    the system again, page by page, which takes a quarter of the time.
    """
    np.empty(30 << 20, np.uint8)


@dataclass
class RecurrentModel:
    """Weights of the network. Ids below ``words`` are words; then follow "other" and "end".

    Words are dealt in order to classes of ``size``; "other" and "end" are classes of their own.
    """

    words: int
    size: int
    inputs: np.ndarray  # (words + 2, 3 * states)
    gates: np.ndarray  # (states, 2 * states)
    candidate: np.ndarray  # (states, states)
    classes: np.ndarray  # (states + 1, classes)
    members: np.ndarray  # (classes - 2, states + 1, size)

    @classmethod
    def start(cls, counts: np.ndarray, states: int, seed: int = 3) -> RecurrentModel:
        """A model that knows how often each id occurs, and nothing of order yet."""
        rng, words = np.random.default_rng(seed), len(counts) - 2
        size = max(1, int(np.ceil(words**0.5)))
        full = -(-words // size)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        counts = np.maximum(counts, 0.5)
        own = np.full(full * size, 1e-30)
        own[:words] = counts[:words]
        own = own.reshape(full, size)
        classes, members = weights(states + 1, full + 2), weights(full, states + 1, size)
        total = np.concatenate([own.sum(1), counts[words:]])
        classes[-1] = np.log(total / total.sum())
        members[:, -1] = np.log(own / own.sum(1, keepdims=True))
        inputs = weights(words + 2, 3 * states), weights(states, 2 * states), weights(states, states)
        return cls(words, size, *inputs, classes, members)

    @cached_property
    def groups(self) -> np.ndarray:
        """The class of each id, in as few bytes as it needs: short numbers are sorted several times faster."""
        ids = np.arange(self.words + 2)
        found = np.where(ids < self.words, ids // self.size, len(self.members) + ids - self.words)
        return found.astype(np.min_scalar_type(len(self.members) + 2))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.candidate, self.classes, self.members]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def with_weights(self, flat: np.ndarray) -> RecurrentModel:
        """The same model with other weights, as ``flat`` lists them."""
        new, at = [], 0
        for w in self.weights():
            new.append(flat[at : at + w.size].reshape(w.shape).astype(np.float32))
            at += w.size
        return RecurrentModel(self.words, self.size, *new)

    def run(self, before: np.ndarray, first: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The states after each id of ``before``; a text's first step starts from zeros.

        Arrays by step have a row per state and a column per lane, so each gate is one run of memory.
        """
        n, h = h.shape[1], h.T
        x, keep = self.inputs.take(before, 0).transpose(0, 2, 1).copy(), (~first).astype(np.float32)[:, None]
        old, out = (np.empty((len(before), *h.shape), np.float32) for _ in range(2))
        # The logistic function is 0.5 + 0.5 * tanh(x / 2); both terms of x are halved beforehand.
        x[:, : 2 * n] *= 0.5
        half, candidate = (self.gates * np.float32(0.5)).T.copy(), self.candidate.T.copy()
        for was, now, kept, gates, inner in zip(old, out, keep, x[:, : 2 * n], x[:, 2 * n :], strict=True):
            np.multiply(h, kept, out=was)
            gates += half @ was
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            inner += candidate @ (gates[n:] * was)
            np.tanh(inner, out=inner)
            h = np.subtract(inner, was, out=now)
            h *= gates[:n]
            h += was
        return out, (old, x[:, :n], x[:, n : 2 * n], x[:, 2 * n :], keep)

    def likelihood(self, states: np.ndarray, ids: np.ndarray, learn: bool = False) -> tuple[np.ndarray, tuple]:
        """The log chance of each id after its state, and the gradients of their negative sum."""
        group = self.groups.take(ids)
        ones = np.ones((len(ids), states.shape[1] + 1), np.float32)
        ones[:, :-1] = states
        chances, raw = self._chosen(ones @ self.classes, group, learn)
        # Words of one class lie together, in blocks of equal height that are multiplied at once.
        order = np.argsort(group, kind="stable")[: np.count_nonzero(ids < self.words)]
        own = group.take(order).astype(np.int64)
        sizes = np.bincount(own, minlength=len(self.members))
        blocks = -(-sizes // BLOCK)
        ends = np.cumsum(blocks)
        place = np.arange(len(own)) + ((ends - blocks) * BLOCK - np.cumsum(sizes) + sizes)[own]
        # The rows that fill a block up are zero and add nothing to the gradients.
        rows = np.zeros((blocks.sum(), BLOCK, ones.shape[1]), np.float32)
        column = np.zeros(len(rows) * BLOCK, np.int64)
        rows.reshape(-1, ones.shape[1])[place] = ones.take(order, 0)
        column[place] = ids.take(order) - own * self.size
        members = self.members.take(np.repeat(np.arange(len(blocks)), blocks), 0)
        chance, inner = self._chosen((rows @ members).reshape(-1, self.size), column, learn)
        chances[order] += chance[place]
        if not learn:
            return chances, ()
        slopes, inner = raw @ self.classes.T, inner.reshape(-1, BLOCK, self.size)
        slopes[order] += (inner @ members.transpose(0, 2, 1)).reshape(-1, ones.shape[1]).take(place, 0)
        found, used = np.zeros_like(self.members), np.flatnonzero(blocks)
        if len(used):
            found[used] = np.add.reduceat(rows.transpose(0, 2, 1) @ inner, (ends - blocks)[used])
        return chances, (slopes[:, :-1], ones.T @ raw, found)

    @staticmethod
    def _chosen(raw: np.ndarray, at: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """The log chance at one column of each row of raw scores; to learn, also the slopes of all scores."""
        np.clip(raw, np.float32(-80), np.float32(80), out=raw)
        at = np.arange(0, raw.size, raw.shape[1]) + at
        own = raw.reshape(-1).take(at)
        np.exp(raw, out=raw)
        total = raw @ np.ones(raw.shape[1], np.float32)
        if learn:
            raw *= (1 / total)[:, None]
            raw.reshape(-1)[at] -= 1
        return own - np.log(total), raw

    def windows(self, texts: list[np.ndarray], most: int = LANES):
        """Previous ids, first steps, ids and text numbers of each window over ``texts``."""
        ids, owner = lanes(texts, most)
        end = np.full((1, ids.shape[1]), self.words + 1, np.int32)
        before = np.concatenate([end, np.where(ids < 0, end, ids)[:-1]])
        first = np.concatenate([np.ones_like(end, bool), owner[1:] != owner[:-1]])
        for at in range(0, len(ids), WINDOW):
            part = slice(at, at + WINDOW), slice(np.count_nonzero(ids[at] >= 0))
            yield before[part], first[part], ids[part], owner[part]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log of each text's probability; every text ends with "end"."""
        out, h = np.zeros(len(texts)), None
        reuse_memory()
        for before, first, ids, owner in self.windows(texts) if texts else ():
            h = np.zeros((ids.shape[1], len(self.gates)), np.float32) if h is None else h[: ids.shape[1]]
            states, _ = self.run(before, first, h)
            h, used = states[-1].T, ids >= 0
            chances, _ = self.likelihood(states.transpose(0, 2, 1)[used], ids[used])
            out += np.bincount(owner[used], chances, len(texts))
        return out

    def gradients(self, before: np.ndarray, first: np.ndarray, ids: np.ndarray, h: np.ndarray) -> tuple:
        """Gradients of the mean loss over one window, and the state that the next one starts from."""
        states, (old, z, r, c, keep) = self.run(before, first, h)
        used, n = ids >= 0, h.shape[1]
        share = np.float32(1 / max(1, used.sum()))
        _, (slopes, classes, members) = self.likelihood(states.transpose(0, 2, 1)[used], ids[used], learn=True)
        outer = np.zeros((*ids.shape, n), np.float32)
        outer[used] = slopes
        outer = outer.transpose(0, 2, 1).copy()
        moved = np.empty((len(ids), 3 * n, ids.shape[1]), np.float32)
        stay, back = 1 - z, np.zeros_like(outer[0])
        to_candidate, to_update, to_reset = z * (1 - c * c), (c - old) * z * stay, old * r * (1 - r)
        for t in reversed(range(len(before))):
            dh, own = outer[t], moved[t]
            dh += back
            np.multiply(dh, to_candidate[t], out=own[2 * n :])
            inner = self.candidate @ own[2 * n :]
            np.multiply(dh, to_update[t], out=own[:n])
            np.multiply(inner, to_reset[t], out=own[n : 2 * n])
            back = self.gates @ own[: 2 * n]
            inner *= r[t]
            back += inner
            dh *= stay[t]
            back += dh
            back *= keep[t]
        moved, old, reset = (a.transpose(0, 2, 1).reshape(-1, a.shape[1]) for a in (moved, old, r * old))
        read = before.ravel().astype(np.min_scalar_type(self.words + 2))
        order = np.argsort(read, kind="stable")
        read = read.take(order)
        starts = np.flatnonzero(np.append(True, read[1:] != read[:-1]))
        return states[-1].T, [
            (self.inputs, read[starts], np.add.reduceat(moved.take(order, 0), starts) * share),
            (self.gates, ..., old.T @ moved[:, : 2 * n] * share),
            (self.candidate, ..., reset.T @ moved[:, 2 * n :] * share),
            (self.classes, ..., classes * share),
            (self.members, ..., members * share),
        ]

    def learn(self, texts: list[np.ndarray], sizes: list[np.ndarray], rate: float, most: int) -> None:
        """One pass over ``texts``. ``sizes`` adds up the squares of each weight's gradients."""
        h = None
        reuse_memory()
        kept = {id(w): s for w, s in zip(self.weights(), sizes, strict=True)}
        for before, first, ids, _ in self.windows(texts, most):
            h = np.zeros((ids.shape[1], len(self.gates)), np.float32) if h is None else h[: ids.shape[1]]
            h, found = self.gradients(before, first, ids, h)
            for weights, at, slope in found:
                size = kept[id(weights)]
                size[at] += slope * slope
                weights[at] -= rate * slope / np.sqrt(size[at] + 1e-8)
