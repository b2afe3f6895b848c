"""A gated recurrent language model in numpy.

Words are numbered by frequency; a fixed number of frequent words have entries
of their own, in classes of equal size, and all others share one last class.
The output is factored: first the class, then the word within it.  Texts run
side by side in lanes, in windows; the state passes from window to window and
is reset where a text begins.  Gradients stop at the window's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 24
CLASSES = 64
CLASS_WORDS = 64
#: Number of frequent words; this number stands for any other word.
RARE = CLASSES * CLASS_WORDS
_START = RARE + 1
LANES = 256
WINDOW = 32
RATE = 0.1
_ONES = np.ones(max(CLASSES + 1, CLASS_WORDS), np.float32)

Model = dict[str, np.ndarray]


def new_model(counts: np.ndarray) -> Model:
    """Untrained model; ``counts`` of the frequent words and, last, of all others set its first guess."""
    rng = np.random.default_rng(5)
    shares = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts))).astype(np.float32)
    words = shares[:RARE].reshape(CLASSES, CLASS_WORDS)
    classes = np.append(np.logaddexp.reduce(words, axis=1), shares[RARE]).astype(np.float32)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {
        "input": small(RARE + 2, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, CLASSES + 1) * 0,
        "class_bias": classes,
        "word": small(CLASSES, HIDDEN, CLASS_WORDS) * 0,
        "word_bias": words - classes[:CLASSES, None],
    }


def _windows(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple]:
    """Deal whole texts to lanes and yield windows of (places, inputs, inside, starts, lanes)."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    loads = np.zeros(min(LANES, max(len(order), 1)), np.int64)
    lanes: list[list[np.ndarray]] = [[] for _ in loads]
    for text in order:
        lane = int(loads.argmin())
        lanes[lane].append(np.arange(firsts[text], firsts[text + 1]))
        loads[lane] += sizes[text]
    by_load = np.argsort(-loads, kind="stable")
    loads = loads[by_load]
    places = [np.concatenate(lanes[k]) for k in by_load if lanes[k]]
    flat = np.concatenate(places) if places else np.zeros(0, np.int64)
    begin = np.concatenate([[0], np.cumsum(loads)])[:-1]
    previous = np.concatenate([[_START], words[:-1]])
    is_start = np.zeros(len(words), bool)
    is_start[firsts[:-1][sizes > 0]] = True
    for at in range(0, int(loads[0]) if len(flat) else 0, WINDOW):
        used = int((loads > at).sum())
        steps = at + np.arange(min(WINDOW, int(loads[0]) - at))[:, None]
        inside = steps < loads[:used]
        place = flat[np.where(inside, begin[:used] + steps, 0)]
        starts = is_start[place]
        yield place, np.where(starts, _START, previous[place]), inside, starts, used


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _rows(x: np.ndarray) -> np.ndarray:
    """Swap the last two axes: values by lane to lanes by value, or back."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _run(model: Model, inputs: np.ndarray, live: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States before and after each step, with the gates, the proposed states and their recurrent parts.

    Lanes are on the last axis.  ``live`` is 0 where a text begins, else 1.
    """
    entry, recurrent = _rows(model["input"][inputs]), model["state"].T
    before, after, new, inner = np.empty((4, len(inputs), *state.shape), np.float32)
    gates = np.empty((len(inputs), 2 * HIDDEN, state.shape[1]), np.float32)
    for t in range(len(inputs)):
        np.multiply(state, live[t], out=before[t])
        through = recurrent @ before[t]
        inner[t] = through[2 * HIDDEN :]
        gates[t] = _sigmoid(entry[t, : 2 * HIDDEN] + through[: 2 * HIDDEN])
        reset, keep = gates[t, :HIDDEN], gates[t, HIDDEN:]
        np.tanh(entry[t, 2 * HIDDEN :] + reset * inner[t], out=new[t])
        state = np.add(new[t], keep * (before[t] - new[t]), out=after[t])
    return before, after, gates, new, inner


def _shifts(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """For each softmax, a bound on its scores, or NaN if exponentials below that bound might all vanish."""
    reach = np.abs(weights).sum(axis=-2)  # hidden values lie between -1 and 1
    most = (bias + reach).max(axis=-1)
    return np.where(most - (bias - reach).max(axis=-1) < 60, most, np.nan)


def _exponents(hidden: np.ndarray, weights: np.ndarray, bias: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Scores of all choices, shifted so that their exponentials neither overflow nor all vanish."""
    scores = hidden @ weights
    if np.isnan(shift):
        scores += bias
        scores -= scores.max(axis=1, keepdims=True)
    else:
        scores += bias - shift
    return scores


def _chosen(scores: np.ndarray, wanted: np.ndarray, with_error: bool) -> np.ndarray:
    """Log-softmax of each row's wanted column; ``scores`` becomes its gradient if asked for."""
    rows = np.arange(len(wanted))
    own = scores[rows, wanted]
    np.exp(scores, out=scores)
    total = scores @ _ONES[: scores.shape[1]]
    if with_error:
        scores *= (-1 / total)[:, None]
        scores[rows, wanted] += 1
    return own - np.log(total)


def _output(model: Model, hidden: np.ndarray, words: np.ndarray, grads: Model | None) -> tuple:
    """Log-probability of each word after its hidden state and, if asked for, the gradients."""
    learn = grads is not None
    group = (words // CLASS_WORDS).astype(np.int16)
    order = np.argsort(group, kind="stable")
    hidden, words, group = hidden[order], words[order], group[order]
    error = _exponents(
        hidden, model["class"], model["class_bias"], _shifts(model["class"], model["class_bias"])
    )
    total = _chosen(error, group, learn)
    if learn:
        grads["class"], grads["class_bias"] = hidden.T @ error, error.sum(axis=0)
        back = error @ model["class"].T
        grads["word"], grads["word_bias"] = np.zeros_like(model["word"]), np.zeros_like(model["word_bias"])
    borders = np.searchsorted(group, np.arange(CLASSES + 1))
    shifts = _shifts(model["word"], model["word_bias"])
    for k in np.flatnonzero(np.diff(borders)):
        at = slice(borders[k], borders[k + 1])
        error = _exponents(hidden[at], model["word"][k], model["word_bias"][k], shifts[k])
        total[at] += _chosen(error, words[at] - k * CLASS_WORDS, learn)
        if learn:
            grads["word"][k], grads["word_bias"][k] = hidden[at].T @ error, error.sum(axis=0)
            back[at] += error @ model["word"][k].T
    own = np.empty_like(total)
    own[order] = total
    if not learn:
        return own, None
    out = np.empty_like(back)
    out[order] = back
    return own, out


def log_likelihood(model: Model, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Natural log-probability of every word given the words before it in its text."""
    out = np.zeros(len(words))
    state = np.zeros((HIDDEN, LANES), np.float32)
    for place, inputs, inside, starts, used in _windows(words, firsts):
        after = _run(model, inputs, (~starts).astype(np.float32), state[:, :used])[1]
        state = after[-1]
        out[place[inside]] = _output(model, _rows(after)[inside], words[place[inside]], None)[0]
    return out


def train(model: Model, squares: Model, words: np.ndarray, firsts: np.ndarray) -> None:
    """One pass of truncated backpropagation over the texts; changes ``model`` and its ``squares`` in place."""
    state = np.zeros((HIDDEN, LANES), np.float32)
    for place, inputs, inside, starts, used in _windows(words, firsts):
        live = (~starts).astype(np.float32)
        before, after, gates, new, inner = _run(model, inputs, live, state[:, :used])
        state = after[-1]
        grads: Model = {}
        error = np.zeros((*inputs.shape, HIDDEN), np.float32)
        error[inside] = _output(model, _rows(after)[inside], words[place[inside]], grads)[1]
        error = _rows(error)
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        # How an error of a state acts on the reset gate, the keep gate and the recurrent part of the proposed state.
        slopes = np.empty((len(inputs), 3, HIDDEN, used), np.float32)
        through = slopes.reshape(len(inputs), 3 * HIDDEN, used)
        to_new = (1 - keep) * (1 - new * new)
        np.multiply(to_new, reset, out=slopes[:, 2])
        np.multiply(slopes[:, 2], inner * (1 - reset), out=slopes[:, 0])
        np.multiply((before - new) * keep, 1 - keep, out=slopes[:, 1])
        for t in range(len(inputs) - 1, -1, -1):
            slopes[t] *= error[t]
            if t:
                error[t - 1] += live[t] * (error[t] * keep[t] + model["state"] @ through[t])
        grads["state"] = np.matmul(before, through.transpose(0, 2, 1)).sum(axis=0)
        np.multiply(error, to_new, out=slopes[:, 2])
        flat = inputs[inside]
        order = np.argsort(flat.astype(np.int16), kind="stable")
        entry = _rows(through).reshape(-1, 3 * HIDDEN)[np.flatnonzero(inside)[order]]
        seen, first = np.unique(flat[order], return_index=True)
        scale = np.float32(1 / max(len(flat), 1))
        step = np.add.reduceat(entry, first) * scale
        squares["input"][seen] += step * step
        model["input"][seen] += RATE * step / np.sqrt(squares["input"][seen])
        for name, grad in grads.items():
            grad *= scale
            squares[name] += grad * grad
            model[name] += RATE * grad / np.sqrt(squares[name])


def fresh_squares(model: Model) -> Model:
    """Start of the sums of squared gradients that set each weight's learning rate."""
    return {name: np.full_like(weights, 1e-6) for name, weights in model.items()}


def dump(model: Model) -> bytes:
    return b"".join(model[name].astype("<f4").tobytes() for name in sorted(model))


def load(data: bytes) -> Model:
    flat, like, out, at = np.frombuffer(data, "<f4"), new_model(np.ones(RARE + 1)), {}, 0
    for name in sorted(like):
        out[name] = flat[at : at + like[name].size].reshape(like[name].shape).copy()
        at += like[name].size
    return out
