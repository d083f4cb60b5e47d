"""Language identification with a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's bytes, one from each side; their states
label every position with a distribution over the languages, and a document's
probabilities are the mean over its positions. Long texts are read in pieces
of ``PIECE`` bytes side by side. The network is trained here, by
backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 128   # bytes that a state is carried over
LANES = 2048  # pieces read side by side


@dataclass
class Network:
    """Weights of both directions (first axis): bytes and states to the gate and the new state, states to languages."""
    languages: list[str]
    inputs: np.ndarray   # [2, 256, 2 * width]
    states: np.ndarray   # [2, width, 2 * width]
    outputs: np.ndarray  # [2, width, languages]
    bias: np.ndarray     # [languages]

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]


def _read(net: Network, text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States [step, direction, piece, width] over the bytes [step, piece]; the second direction starts at the end."""
    steps, width = len(text), net.states.shape[1]
    # tanh(x / 2) / 2 + 1 / 2 is the sigmoid, so one tanh serves the gate and the new state.
    half = np.repeat(np.float32([0.5, 1]), width)
    inputs, weights = net.inputs * half, net.states * half
    state = np.zeros((2, text.shape[1], width), np.float32)
    out = np.empty((steps, *state.shape), np.float32)
    for t in range(steps):
        x = state @ weights
        x[0] += inputs[0].take(text[t], 0)
        x[1] += inputs[1].take(text[steps - 1 - t], 0)
        np.tanh(x, out=x)
        gate, new = x[..., :width] * np.float32(0.5) + np.float32(0.5), x[..., width:]
        if trace is not None:
            trace.append((gate, new, state))
        state = np.add(state, gate * (new - state), out=out[t])
    return out


def _label(net: Network, states: np.ndarray) -> np.ndarray:
    """Probabilities [step, piece, language] at every position."""
    scores = states[:, 0] @ net.outputs[0] + states[::-1, 1] @ net.outputs[1] + net.bias
    np.exp(scores - scores.max(-1, keepdims=True), out=scores)
    return scores / scores.sum(-1, keepdims=True)


def _gradients(net: Network, text: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all positions, back through time."""
    trace: list = []
    states = _read(net, text, trace)
    error = _label(net, states)
    error[:, np.arange(len(target)), target] -= 1
    error /= error.shape[0] * error.shape[1]
    errors = np.stack([error, error[::-1]], 1)
    d_outputs = np.einsum("tdbh,tdbk->dhk", states, errors, optimize=True)
    d_states, d_inputs = np.zeros_like(net.states), np.zeros_like(net.inputs)
    back = errors @ net.outputs.transpose(0, 2, 1)
    flow = np.zeros_like(back[0])
    for t in range(len(text) - 1, -1, -1):
        gate, new, before = trace[t]
        flow += back[t]
        step = np.concatenate([flow * (new - before) * gate * (1 - gate), flow * gate * (1 - new * new)], -1)
        d_states += before.transpose(0, 2, 1) @ step
        np.add.at(d_inputs[0], text[t], step[0])
        np.add.at(d_inputs[1], text[len(text) - 1 - t], step[1])
        flow = flow * (1 - gate) + step @ net.states.transpose(0, 2, 1)
    return [d_inputs, d_states, d_outputs, error.sum((0, 1))]


def train(texts: list[bytes], labels: list[str], width: int = 8, steps: int = 400, batch: int = 192,
          piece: int = 48, seed: int = 3) -> Network:
    """Fit a network to random pieces of the labelled texts with Adam."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    shapes = [(2, 256, 2 * width), (2, width, 2 * width), (2, width, len(languages)), (len(languages),)]
    net = Network(languages, *[(rng.standard_normal(s) * (0.3 if len(s) > 1 else 0)).astype(np.float32) for s in shapes])
    classes = np.array([languages.index(x) for x in labels])
    # Every language is drawn equally often.
    chance = (1 / np.bincount(classes))[classes] / len(languages) if len(classes) else None
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1 if texts else 1):
        picked = rng.choice(len(texts), batch, p=chance)
        text = np.zeros((piece, batch), np.uint8)
        for lane, k in enumerate(picked):
            at = int(rng.integers(0, max(1, len(texts[k]) - piece + 1)))
            part = np.frombuffer(texts[k][at:at + piece], np.uint8)
            text[:len(part), lane] = part
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, (mean, square), slope in zip(net.weights(), moments, _gradients(net, text, classes[picked])):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities [text, language] over all positions of each whole text."""
    sums = np.zeros((len(texts), len(net.languages)))
    if not net.languages:
        return sums
    lengths = np.array([len(t) for t in texts])
    pieces = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(texts)), pieces)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    for k in range(0, len(owner), LANES):
        own, start = owner[k:k + LANES], at[k:k + LANES]
        text = np.frombuffer(b"".join(texts[d][s:s + PIECE].ljust(PIECE, b"\0") for d, s in zip(own, start)), np.uint8)
        text = text.reshape(len(own), PIECE).T
        labels = _label(net, _read(net, np.ascontiguousarray(text)))
        inside = np.arange(PIECE)[:, None] < (lengths[own] - start)
        np.add.at(sums, own, np.einsum("tbk,tb->bk", labels, inside.astype(np.float32)))
    return sums / np.maximum(lengths, 1)[:, None]


def learn_languages(labelled: DataFrame, max_documents: int = 4000, max_chars: int = 1000) -> Network:
    """Train on the columns text and lang: a stretch of at most ``max_chars`` from a hashed place in each sampled text.

    A text that is repeated counts once. Each language gives all its texts
    or, if it has more, about ``max_documents`` of them, picked by a hash.
    """
    text = F.col("text").cast("string")
    place = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - max_chars, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.where(F.col("lang").isNotNull() & text.isNotNull())
    shares = rows.groupBy("lang").agg((max_documents / F.approx_count_distinct(F.xxhash64(text), 0.02)).alias("share"))
    chance = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / (1 << 30)
    sample = sorted(rows.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
                    .select("lang", F.xxhash64(text).alias("h"), F.substring(text, place, F.lit(max_chars)).alias("part"))
                    .distinct().collect())
    return train([r["part"].encode("utf-8", "surrogatepass") for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """doc_id, lang_pred and score (the language's probability) of every row of ``docs``.

    Columns of ``docs`` named in ``keep`` are handed through.

    A text that is null, empty or without a letter gets ``und`` with score 0,
    as does every text if the network was trained on no labelled text. Rows
    that repeat a doc_id are labelled each by itself. Other columns are not
    read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*net.languages, "und"], object)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in part["text"].to_pylist()]
                chances = document_probabilities(net, [t.encode("utf-8", "surrogatepass") for t in texts])
                chances = np.hstack([chances, np.zeros((len(texts), 1))])
                best = np.where([bool(t) for t in texts], chances.argmax(1), len(net.languages))
                yield pa.record_batch([part["doc_id"], *[part[c] for c in keep], pa.array(names[best], pa.string()),
                                       pa.array(np.clip(chances[np.arange(len(best)), best], 0, 1))],
                                      ["doc_id", *keep, "lang_pred", "score"])

    keep = keep or []
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[c for c in keep if c != "text"])
    kinds = "".join(f"{c} {own.schema[c].dataType.simpleString()}, " for c in keep)
    return own.mapInArrow(run, f"doc_id long, {kinds}lang_pred string, score double")
