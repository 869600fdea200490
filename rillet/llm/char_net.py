"""A small character convolutional network in NumPy: is a run of characters a secret, by its look and surroundings?"""

from __future__ import annotations

from string import ascii_letters, digits

import numpy as np

BEFORE, INSIDE, AFTER = 32, 48, 16
WINDOW = BEFORE + INSIDE + AFTER
FIELD = 5
#: The most that the surroundings can add to or take from a run's own score.
REACH = 6.0
SHAPE = str.maketrans(dict.fromkeys(ascii_letters, "a") | dict.fromkeys(digits, "0"))


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """A run as overlapping parts of at most ``INSIDE`` characters; every half of a part is whole in one."""
    if end - start <= INSIDE:
        return [(start, end)]
    return [(at, at + INSIDE) for at in (*range(start, end - INSIDE, INSIDE // 2), end - INSIDE)]


def around(text: str, start: int, end: int) -> str:
    """The shape of a run's surroundings, at fixed places: signs as they are, but all letters and all digits alike.

    The secrets learned from stand after names that rules know, those looked for never do.
    """
    near = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")
    return near.translate(SHAPE)


def encode(texts: list[str], width: int) -> np.ndarray:
    codes = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes.reshape(len(texts), width), 127).astype(np.int64)


class Features:
    """Embedding, one convolution, maximum over all places, linear output."""

    def __init__(self, rng: np.random.Generator, filters: int, width: int):
        self.weights = [
            rng.normal(0, 0.5, (128, width)), rng.normal(0, 0.2, (FIELD, width, filters)), np.zeros(filters),
            rng.normal(0, 0.3, filters), np.zeros(1),
        ]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embed, conv, bias, out, last = self.weights
        places = codes.shape[1] - FIELD + 1
        table = np.einsum("cw,kwf->kcf", embed, conv)
        maps = sum(table[k][codes[:, k : k + places]] for k in range(FIELD)) + bias
        best = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, best[:, None], 1)[:, 0], 0)
        return pooled @ out + last[0], pooled, best

    def gradients(self, codes: np.ndarray, error: np.ndarray, pooled: np.ndarray, best: np.ndarray) -> list[np.ndarray]:
        embed, conv, _, out, _ = self.weights
        back = error[:, None] * out * (pooled > 0)
        d_embed, d_conv = np.zeros_like(embed), np.zeros_like(conv)
        for k in range(FIELD):
            chars = np.take_along_axis(codes, best + k, 1)
            d_conv[k] = np.einsum("bfw,bf->wf", embed[chars], back)
            np.add.at(d_embed, chars, back[:, :, None] * conv[k].T)
        return [d_embed, d_conv, back.sum(0), error @ pooled, np.array([error.sum()])]

    def scores(self, texts: list[str], width: int, most: int = 2048) -> np.ndarray:
        """The outputs for ``texts`` padded to ``width``, by length, as more than one empty place changes no maximum."""
        order, found = sorted(range(len(texts)), key=lambda i: len(texts[i])), np.zeros(len(texts))
        for at in range(0, len(order), most):
            rows = order[at : at + most]
            found[rows] = self.forward(encode([texts[i] for i in rows], min(width, len(texts[rows[-1]]) + FIELD)))[0]
        return found


class CharNet:
    """A run's own score, plus a bounded one of its surroundings; then a calibrated threshold."""

    def __init__(self, filters: int = 24, width: int = 12, seed: int = 11):
        self.rng = np.random.default_rng(seed)
        self.own, self.place = Features(self.rng, filters, width), Features(self.rng, filters, width)
        self.threshold = np.inf

    def _step(self, own: np.ndarray, place: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        (inner, *seen), (outer, *felt) = self.own.forward(own), self.place.forward(place)
        bounded = np.tanh(outer / REACH)
        chance = 1 / (1 + np.exp(-np.clip(inner + REACH * bounded, -30, 30)))
        # A run that looks just like a secret may be one that no rule knows: it teaches the less, the surer the network is.
        error = np.where(labels == 1, chance - 1, chance * np.minimum(1, 2 * (1 - chance))) / len(labels)
        return self.own.gradients(own, error, *seen) + self.place.gradients(place, error * (1 - bounded**2), *felt)

    def fit(self, runs: list[tuple[str, str]], labels: list[bool], odds: float = 1.0, steps: int = 400) -> CharNet:
        """Learn from three quarters of each kind of (run, surroundings), calibrate on the rest.

        In half of the examples the surroundings are blanked, so that a secret is also
        known by its own look.  ``odds`` is how many secrets there are to a harmless run where
        the network is used.  The threshold is an even chance at these odds; no share of the
        secrets is promised.
        """
        labels = np.array(labels, float)
        test = np.zeros(len(labels), bool)
        for kind in (0, 1):
            test[np.flatnonzero(labels == kind)[3::4]] = True
        if min(labels[test].sum(), (1 - labels[test]).sum()) < 1:
            return self
        own, place = encode([r[0] for r in runs], INSIDE), encode([r[1] for r in runs], BEFORE + AFTER)
        yes, no = np.flatnonzero(~test & (labels == 1)), np.flatnonzero(~test & (labels == 0))
        weights = self.own.weights + self.place.weights
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            rows = np.concatenate([self.rng.choice(yes, 32), self.rng.choice(no, 32)])
            near = place[rows] * (self.rng.random(len(rows)) < 0.5)[:, None]
            for i, grad in enumerate(self._step(own[rows], near, labels[rows])):
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.99 * second[i] + 0.01 * grad**2
                weights[i] -= 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        truth = labels[test]
        held = [r for r, t in zip(runs, test) if t]
        logits = self.own.scores([r[0] for r in held], INSIDE) + self.surroundings([r[1] for r in held])
        scale, shift = 1.0, 0.0
        for _ in range(200):
            error = 1 / (1 + np.exp(-np.clip(scale * logits + shift, -30, 30))) - truth
            scale = max(scale - 0.1 * float(np.mean(error * logits)), 0.05)
            shift -= 0.1 * float(np.mean(error))
        sampled = truth.sum() / (1 - truth).sum()
        self.threshold = -(shift + float(np.log(odds / sampled))) / scale
        return self

    def surroundings(self, texts: list[str]) -> np.ndarray:
        return REACH * np.tanh(self.place.scores(texts, BEFORE + AFTER) / REACH)

    def secrets(self, text_runs: list[tuple[str, int, int]]) -> list[bool]:
        """Whether each run (text, start, end) is a secret: its best part decides, with the surroundings of the run.

        Equal runs are scored once, and surroundings only where they can still decide.
        """
        if not np.isfinite(self.threshold):
            return [False] * len(text_runs)
        number, pieces, owner = {}, [], []
        which = np.array([number.setdefault(text[start:end], len(number)) for text, start, end in text_runs], np.int64)
        for run, i in number.items():
            for start, end in parts(0, len(run)):
                pieces.append(run[start:end])
                owner.append(i)
        best = np.full(len(number), -np.inf)
        np.maximum.at(best, np.array(owner, np.int64), self.own.scores(pieces, INSIDE))
        scores = best[which]
        open_ = np.flatnonzero(scores + REACH >= self.threshold)
        yes = np.zeros(len(scores), bool)
        yes[open_] = scores[open_] + self.surroundings([around(*text_runs[i]) for i in open_]) >= self.threshold
        return yes.tolist()
