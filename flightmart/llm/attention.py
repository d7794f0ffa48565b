"""A small causal self-attention model of subword ids, in numpy.

One attention layer and one hidden layer predict the next subword in two steps: its class, then the
subword within the class, so that a prediction costs about 130 numbers instead of thousands.  Classes
hold either subwords that begin a word or subwords within one, which makes the chance that a word ends
a sum over classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASS_SIZE = 48
WINDOW = 32
OVERLAP = 8
WIDTH = 16
HIDDEN = 32
WINDOWS_AT_ONCE = 128

SEEN = np.tri(WINDOW, dtype=np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    x /= x.sum(-1, keepdims=True)
    return x


@dataclass
class AttentionModel:
    """``begins`` counts the classes of subwords that begin a word; they come first."""

    weights: dict[str, np.ndarray]
    begins: int

    @staticmethod
    def new(classes: int, begins: int, seed: int = 1) -> AttentionModel:
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        d, h = WIDTH, HIDDEN
        weights = {
            "subwords": normal(classes * CLASS_SIZE, d, scale=0.3),
            "places": normal(WINDOW, d, scale=0.1),
            "query": normal(d, d, scale=d**-0.5),
            "key": normal(d, d, scale=d**-0.5),
            "value": normal(d, d, scale=0.5 * d**-0.5),
            "inner": normal(d, h, scale=d**-0.5),
            "outer": normal(h, d, scale=0.5 * h**-0.5),
            "class": normal(d, classes, scale=0.1),
            "class_bias": np.zeros(classes, np.float32),
            "member": normal(classes, d, CLASS_SIZE, scale=0.1),
            "member_bias": np.zeros((classes, CLASS_SIZE), np.float32),
        }
        return AttentionModel(weights, begins)

    def _attend(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        """State behind each subword of each window, with what leads to it."""
        w = self.weights
        x = w["subwords"][ids] + w["places"][: ids.shape[1]]
        q, k, v = (x @ w[name] for name in ("query", "key", "value"))
        q *= WIDTH**-0.5
        seen = _softmax(q @ k.transpose(0, 2, 1) + np.log(np.maximum(SEEN, 1e-30))[: ids.shape[1], : ids.shape[1]])
        mixed = x + seen @ v
        inner = np.maximum(mixed @ w["inner"], 0)
        return {"x": x, "q": q, "k": k, "v": v, "seen": seen, "mixed": mixed, "inner": inner, "out": mixed + inner @ w["outer"]}

    def predict(self, ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each target, and that a word begins there, for windows of subwords."""
        state, of_class, begin = self.states(ids, targets, np.ones(ids.shape, bool))
        chance = of_class + self.within_class(state, targets.ravel())
        return chance.reshape(ids.shape), begin.reshape(ids.shape)

    def states(self, ids: np.ndarray, targets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State behind each ``wanted`` place, log probability of its target's class, and that a word begins there.

        The other places only lend their context.  Sums run as matrix products, and nothing is divided
        before it is summed: this and ``within_class`` are where texts spend their time.
        """
        w = self.weights
        x = w["subwords"][ids] + w["places"][: ids.shape[1]]
        flat = x.reshape(-1, WIDTH)
        q, k = ((flat @ w[name]).reshape(x.shape) for name in ("query", "key"))
        q *= WIDTH**-0.5
        seen = q @ k.transpose(0, 2, 1)
        np.exp(seen, out=seen)
        seen *= SEEN[: ids.shape[1], : ids.shape[1]]
        # The last column of these values is 1, so that their sum comes out with the mix.
        values = np.ones((*ids.shape, WIDTH + 1), np.float32)
        values[..., :WIDTH] = (flat @ w["value"]).reshape(x.shape)
        mixed = (seen @ values)[wanted]
        state = x[wanted] + mixed[:, :WIDTH] / mixed[:, WIDTH:]
        inner = state @ w["inner"]
        state += np.maximum(inner, 0, out=inner) @ w["outer"]

        classes = np.exp(state @ w["class"] + w["class_bias"])
        sums = classes @ np.stack([np.ones(classes.shape[1]), np.arange(classes.shape[1]) < self.begins], 1, dtype=np.float32)
        of_class = classes[np.arange(len(state)), targets[wanted] // CLASS_SIZE]
        return state, np.log(of_class / sums[:, 0]), np.log(sums[:, 1] / sums[:, 0])

    def within_class(self, state: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probability of each target within its class.  Many at once cost less, as each class is one product."""
        w, chance, one = self.weights, np.empty(len(targets), np.float32), np.ones(CLASS_SIZE, np.float32)
        of_class, place = np.divmod(targets, CLASS_SIZE)
        for number, rows in _groups(of_class):
            members = np.exp(state[rows] @ w["member"][number] + w["member_bias"][number])
            chance[rows] = members[np.arange(len(rows)), place[rows]] / (members @ one)
        return np.log(chance)

    def gradient(self, ids: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean code length in nats of the targets, and its slope for every weight."""
        chance, slopes = self.chances_and_slopes(ids, targets)
        return -float(chance.mean()), slopes

    def chances_and_slopes(self, ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log probability of each target in a row, and the slope of their mean code length for every weight."""
        w, s = self.weights, self._attend(ids)
        state, goals = s["out"].reshape(-1, WIDTH), targets.ravel()
        every, of_class, place = np.arange(len(goals)), goals // CLASS_SIZE, goals % CLASS_SIZE
        slopes = {name: np.zeros_like(value) for name, value in w.items()}

        classes = _softmax(state @ w["class"] + w["class_bias"])
        chance = np.log(np.maximum(classes[every, of_class], 1e-30))
        classes[every, of_class] -= 1
        classes /= len(goals)
        slopes["class"], slopes["class_bias"] = state.T @ classes, classes.sum(0)
        back = classes @ w["class"].T
        for number, rows in _groups(of_class):
            members = _softmax(state[rows] @ w["member"][number] + w["member_bias"][number])
            own = np.arange(len(rows)), place[rows]
            chance[rows] += np.log(np.maximum(members[own], 1e-30))
            members[own] -= 1
            members /= len(goals)
            slopes["member"][number], slopes["member_bias"][number] = state[rows].T @ members, members.sum(0)
            back[rows] += members @ w["member"][number].T

        def flat(a: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1])

        slopes["outer"] = flat(s["inner"]).T @ back
        inner = (back @ w["outer"].T) * (flat(s["inner"]) > 0)
        slopes["inner"] = flat(s["mixed"]).T @ inner
        mixed = (back + inner @ w["inner"].T).reshape(s["x"].shape)
        seen = mixed @ s["v"].transpose(0, 2, 1)
        seen = s["seen"] * (seen - (seen * s["seen"]).sum(-1, keepdims=True))
        parts = {
            "query": seen @ s["k"] * WIDTH**-0.5,
            "key": seen.transpose(0, 2, 1) @ s["q"],
            "value": s["seen"].transpose(0, 2, 1) @ mixed,
        }
        for name, part in parts.items():
            slopes[name] = flat(s["x"]).T @ flat(part)
            mixed = mixed + part @ w[name].T
        slopes["places"][: ids.shape[1]] = mixed.sum(0)
        order = np.argsort(ids.ravel(), kind="stable")
        distinct, starts = np.unique(ids.ravel()[order], return_index=True)
        slopes["subwords"][distinct] = np.add.reduceat(flat(mixed)[order], starts)
        return chance, slopes


def _groups(numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each distinct number with the places where it stands."""
    order = np.argsort(numbers.astype(np.int16), kind="stable")  # sorted by radix
    distinct, starts = np.unique(numbers[order], return_index=True)
    return list(zip(distinct.tolist(), np.split(order, starts[1:])))


class Trainer:
    """Improves a copy of ``model`` by Adam, with a rate that falls from step to step."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model = AttentionModel({name: value.copy() for name, value in model.weights.items()}, model.begins)
        self.rate, self.steps = rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
        self.spread = {name: np.zeros_like(value) for name, value in model.weights.items()}

    def step(self, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Learn from windows of ids; returns the log probability that each target had before."""
        chance, slopes = self.model.chances_and_slopes(ids, targets)
        self.steps += 1
        pace = self.rate * (1 + self.steps / 200) ** -0.5 * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, slope in slopes.items():
            mean, spread = self.mean[name], self.spread[name]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            self.model.weights[name] -= pace * mean / (np.sqrt(spread) + 1e-8)
        return chance


def log_chances(model: AttentionModel, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every subword of ``rows`` but the first: its log probability, and that a word begins there.

    Rows are cut into windows that overlap, so that each subword is predicted once, behind at least
    ``OVERLAP`` others or all that there are.  A value for what follows a row's last subword comes with
    it: rows of n subwords give n values each, of which the last log probability means nothing.
    """
    fresh = WINDOW - OVERLAP
    ids = np.concatenate(rows)
    sizes = np.array([len(row) for row in rows])
    ends = np.cumsum(sizes)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // fresh))
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(ends - sizes, counts) + number * fresh
    chance, begin = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    state = np.empty((len(ids), WIDTH), np.float32)
    offsets, last = np.arange(WINDOW), np.repeat(ends, counts) - 1
    for i in range(0, len(starts), WINDOWS_AT_ONCE):
        part = slice(i, i + WINDOWS_AT_ONCE)
        places = starts[part, None] + offsets
        inside = np.minimum(places, last[part, None])
        following = np.minimum(inside + 1, last[part, None])
        wanted = (places <= last[part, None]) & ((offsets >= OVERLAP) | (number[part, None] == 0))
        at = places[wanted]
        state[at], chance[at], begin[at] = model.states(ids[inside], ids[following], wanted)
    targets = np.append(ids[1:], ids[-1:])
    targets[ends - 1] = ids[ends - 1]
    return chance + model.within_class(state, targets), begin
