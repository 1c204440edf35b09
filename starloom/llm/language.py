"""Language of texts by a small convolutional network over their bytes.

A text is read whole, in windows of fixed length. Filters of several widths run over a
window's bytes, each gives its highest response, and a softmax layer turns these into a
probability for each language. A text's probabilities are the mean over its windows.

The network is trained in numpy from windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import saved
from starloom.llm.words import slices

WINDOW = 192
WIDTHS = (2, 3, 4, 5)
FILTERS = 24
DEPTH = 6  # numbers that stand for a byte
PER_LANGUAGE = 3_000
UNKNOWN = "und"
_AT_ONCE = 64


class LanguageModel(NamedTuple):
    names: list[str]
    weights: list[np.ndarray]  # bytes, then filters and their offsets for each width, then the last layer's two


def _start(languages: int, draw: np.random.Generator) -> list[np.ndarray]:
    weights = [draw.standard_normal((256, DEPTH)) * 0.5]
    for width in WIDTHS:
        weights += [draw.standard_normal((width * DEPTH, FILTERS)) / (width * DEPTH) ** 0.5, np.zeros(FILTERS)]
    weights += [draw.standard_normal((FILTERS * len(WIDTHS), languages)) * 0.1, np.zeros(languages)]
    return [w.astype(np.float32) for w in weights]


def _patches(data: np.ndarray, width: int) -> np.ndarray:
    """Neighbouring rows of each window, ``width`` at a time, as one row each."""
    flat = np.ascontiguousarray(data).reshape(len(data), -1)
    return sliding_window_view(flat, width * DEPTH, axis=1)[:, ::DEPTH]


def _responses(windows: np.ndarray, weights: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows that each width's filters see, and every filter's response to them."""
    data = weights[0][windows]
    for k, width in enumerate(WIDTHS):
        seen = np.ascontiguousarray(_patches(data, width))
        yield seen, (seen.reshape(-1, width * DEPTH) @ weights[1 + 2 * k]).reshape(len(windows), -1, FILTERS)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def probabilities(windows: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Each window's probability of each language."""
    found = []
    for at in range(0, len(windows), _AT_ONCE):
        highest = [np.maximum(out.max(axis=1) + weights[2 + 2 * k], 0)
                   for k, (_, out) in enumerate(_responses(windows[at:at + _AT_ONCE], weights))]
        found.append(_softmax(np.concatenate(highest, axis=1) @ weights[-2] + weights[-1]))
    return np.concatenate(found) if found else np.zeros((0, len(weights[-1])))


def gradients(windows: np.ndarray, wanted: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy for each array of weights."""
    n, rows, seen_at, highest = len(windows), np.arange(len(windows))[:, None], [], []
    for k, (seen, out) in enumerate(_responses(windows, weights)):
        place = out.argmax(axis=1)
        seen_at.append((place, seen[rows, place]))
        highest.append(np.take_along_axis(out, place[:, None], axis=1)[:, 0] + weights[2 + 2 * k])
    hidden = np.maximum(np.concatenate(highest, axis=1), 0)
    error = _softmax(hidden @ weights[-2] + weights[-1])
    error[np.arange(n), wanted] -= 1
    error /= n
    back = (error @ weights[-2].T) * (hidden > 0)
    found, of_bytes = [], np.zeros_like(weights[0])
    for k, (width, (place, seen)) in enumerate(zip(WIDTHS, seen_at, strict=True)):
        own = back[:, k * FILTERS:(k + 1) * FILTERS]
        found += [np.einsum("nfd,nf->df", seen, own), own.sum(axis=0)]
        # Only the bytes that gave a filter its highest response learn from it.
        to_bytes = (own[:, :, None] * weights[1 + 2 * k].T).reshape(n, FILTERS, width, DEPTH)
        np.add.at(of_bytes, windows[rows[:, :, None], place[:, :, None] + np.arange(width)], to_bytes)
    return [of_bytes, *found, hidden.T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, wanted: np.ndarray, languages: int, passes: int = 6, rate: float = 0.01, seed: int = 3) -> list[np.ndarray]:
    """Fit the network by Adam. Equal input gives equal weights."""
    draw = np.random.default_rng(seed)
    weights, step = _start(languages, draw), 0
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = passes * -(-len(windows) // _AT_ONCE)
    for _ in range(passes):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), _AT_ONCE):
            step += 1
            some = order[at:at + _AT_ONCE]
            now = rate * (1 - (step - 1) / steps)
            for w, m, s, g in zip(weights, mean, spread, gradients(windows[some], wanted[some], weights), strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return weights


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a slice of texts in windows padded with zeros, each window's text, and
    how many bytes it holds."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[bounds[0]:bounds[-1]] if whole else np.zeros(0, np.uint8)
    size, begin = np.diff(bounds), bounds[:-1] - bounds[0]
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    held = np.minimum(size[text] - at, WINDOW)
    windows = np.zeros((len(text), WINDOW), np.uint8)
    windows[np.arange(WINDOW) < held[:, None]] = data
    return windows, text, held


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn the languages named in ``lang`` from labelled texts.

    Each text offers one window, at a place that depends on its hash. Of each language
    about ``per_language`` texts are drawn, by hash too, so that the sample collected stays
    small; equal texts count once. Rows without a text or a language teach nothing;
    without any others the model knows no language.
    """
    hashed = F.xxhash64("text")
    window = F.substring("text", F.pmod(hashed, F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1, F.lit(WINDOW))
    rows = docs.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    share = saved(rows.groupBy(F.col("lang").alias("of")).agg((per_language / F.count(F.lit(1))).alias("share")), "languages")
    drawn = F.pmod(F.shiftright(hashed, 20), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = rows.where("length(text) > 0").join(share, F.col("lang") == F.col("of")).where(drawn).select(
        "lang", hashed.alias("key"), window.alias("window")).dropDuplicates().toPandas()
    if sample.empty:
        return LanguageModel([], [])
    sample = sample.sort_values(["key", "lang", "window"])
    names = sorted(set(sample["lang"]))
    whole = [w.encode()[:WINDOW] for w in sample["window"]]
    windows = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w in whole), np.uint8).reshape(-1, WINDOW)
    wanted = np.searchsorted(names, sample["lang"].to_numpy(str))
    return LanguageModel(names, train(windows, wanted, len(names)))


def language(text: Column, model: LanguageModel) -> Column:
    """The language of each text and its probability, as a struct of ``lang`` and ``score``.

    Every byte of the text counts. A text that is null or has no letter is ``und`` with a
    score of 0, and so is every text if the model knows no language.
    """
    @F.arrow_udf("lang string, score double")
    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            lang, score = [], []
            for _, texts in slices(column):
                windows, of, held = cut_windows(texts)
                total = np.zeros((len(texts), len(model.names)))
                np.add.at(total, of, probabilities(windows, model.weights) * held[:, None])
                mean = total / np.maximum(np.bincount(of, held, len(texts)), 1)[:, None]
                lang += [model.names[i] for i in mean.argmax(axis=1)]
                score.append(mean.max(axis=1))
            scores = np.minimum(np.concatenate(score), 1.0) if score else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(scores)], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.names:
        return unknown
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, predicted(F.when(letters, text))).otherwise(unknown)
