"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word from both ends and gives every byte position a
probability for each language.  A document's languages are scored by pooling
the positions of its whole text.  It is trained in numpy, by backpropagation
through time, on words drawn from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.stored import slices
from ledgerlake.llm.words import WordTable

UNKNOWN = "und"
#: Longer words are read in parts of this many bytes.
LONGEST = 32

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(inputs: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of one direction after each symbol, (length, words, units), and what the way back needs."""
    units = len(recurrent)
    state = np.zeros((symbols.shape[1], units), np.float32)
    states, trail = np.empty((len(symbols), *state.shape), np.float32), []
    for at, symbol in enumerate(symbols):
        given, own = inputs[symbol], state @ recurrent
        gates = _sigmoid(given[:, : 2 * units] + own[:, : 2 * units])
        reset, update = gates[:, :units], gates[:, units:]
        new = np.tanh(given[:, 2 * units :] + reset * own[:, 2 * units :])
        trail.append((state, reset, update, new, own[:, 2 * units :]))
        state = state + update * (new - state)
        states[at] = state
    return states, trail


def _read_back(inputs: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray, trail: list[tuple], pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of the states."""
    to_given, to_recurrent = np.empty((*symbols.shape, inputs.shape[1]), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(pull[0])
    for at in range(len(symbols) - 1, -1, -1):
        state, reset, update, new, own = trail[at]
        total = pull[at] + carried
        to_new = total * update * (1 - new * new)
        to_update = total * (new - state) * update * (1 - update)
        to_reset = to_new * own * reset * (1 - reset)
        to_given[at] = np.concatenate([to_reset, to_update, to_new], axis=1)
        own_pull = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
        to_recurrent += state.T @ own_pull
        carried = total * (1 - update) + own_pull @ recurrent.T
    is_symbol = np.eye(len(inputs), dtype=np.float32)[symbols.ravel()]
    return is_symbol.T @ to_given.reshape(len(is_symbol), -1), to_recurrent


def _position_scores(w: Weights, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log-probability of each language at every position of words of equal length."""
    ahead, trail = _read(w["ahead"], w["ahead_own"], symbols)
    back, back_trail = _read(w["back"], w["back_own"], symbols[::-1])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    scores = states @ w["out"] + w["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=2, keepdims=True))
    return scores, (states, trail, back_trail)


def gradients(w: Weights, symbols: np.ndarray, language: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over all positions of the words, and its gradients, by backpropagation through time."""
    scores, (states, trail, back_trail) = _position_scores(w, symbols)
    words = np.arange(len(language))
    loss = -scores[:, words, language].mean()
    error = np.exp(scores)
    error[:, words, language] -= 1
    error /= error.shape[0] * error.shape[1]
    units = len(w["ahead_own"])
    pull = error @ w["out"].T
    out = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
    out["ahead"], out["ahead_own"] = _read_back(w["ahead"], w["ahead_own"], symbols, trail, pull[:, :, :units])
    out["back"], out["back_own"] = _read_back(w["back"], w["back_own"], symbols[::-1], back_trail, pull[::-1, :, units:])
    return float(loss), out


def new_weights(languages: int, units: int, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"ahead": (256, 3 * units), "ahead_own": (units, 3 * units), "back": (256, 3 * units), "back_own": (units, 3 * units), "out": (2 * units, languages)}
    out = {name: (rng.standard_normal(shape) * 0.3).astype(np.float32) for name, shape in shapes.items()}
    return out | {"bias": np.zeros(languages, np.float32)}


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as (length, words) symbols with a space at both ends, and the words' numbers.

    Words of more than ``LONGEST`` bytes come in parts, under one number.
    """
    parts = [(word[at : at + LONGEST], number) for number, word in enumerate(words) for at in range(0, len(word), LONGEST)]
    lengths = np.array([len(part) for part, _ in parts], np.int64)
    order = np.argsort(lengths, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for start in range(0, len(chosen), 8192):
            some = chosen[start : start + 8192]
            data = b"".join(b" %b " % parts[i][0] for i in some)
            yield np.frombuffer(data, np.uint8).reshape(len(some), -1).T, np.array([parts[i][1] for i in some])


@dataclass(frozen=True)
class LanguageTagger:
    languages: tuple[str, ...]
    digest: str
    weights: Weights = field(compare=False)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Summed log-probabilities of each language over the positions of each word, and the number of positions."""
        out = np.zeros((len(words), len(self.languages) + 1))
        for symbols, numbers in by_length(words):
            scores, _ = _position_scores(self.weights, symbols)
            np.add.at(out, (numbers, slice(-1)), scores[1:-1].sum(axis=0, dtype=float))
            np.add.at(out[:, -1], numbers, len(symbols) - 2)
        return out


@lru_cache(maxsize=1)
def _scored(tagger: LanguageTagger) -> WordTable:
    return WordTable(tagger.word_scores)


def train(words: list[bytes], language: list[str], units: int = 8, steps: int = 500, batch: int = 256) -> LanguageTagger:
    """Fit the network to words with a language each, drawing languages alike."""
    languages = sorted(set(language))
    weights = new_weights(len(languages), units)
    rng = np.random.default_rng(1)
    number = np.searchsorted(languages, language)
    parts = [(symbols, number[own]) for symbols, own in by_length(words)]
    share = 1 / np.bincount(np.concatenate([own for _, own in parts]))
    groups = [(symbols, own, share[own]) for symbols, own in parts]
    chance = np.array([len(symbols) * part.sum() for symbols, _, part in groups])
    first, second = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    for step, group in enumerate(rng.choice(len(groups), steps, p=chance / chance.sum()), 1):
        symbols, own, part = groups[group]
        drawn = rng.choice(len(own), batch, p=part / part.sum())
        _, slopes = gradients(weights, symbols[:, drawn], own[drawn])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():  # Adam
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope * slope - second[name])
            change = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            weights[name] = (weights[name] - rate * change).astype(np.float32)
    digest = sha256(b"".join(w.tobytes() for w in weights.values())).hexdigest()
    return LanguageTagger(tuple(languages), digest, weights)


def learn_languages(labelled: DataFrame, documents_each: int = 2000, words_each: int = 40) -> LanguageTagger | None:
    """Train on documents with ``text`` and ``lang``; None if there are none.

    Of each language at most ``documents_each`` different texts, chosen by a hash,
    give up to ``words_each`` words each, drawn from the whole text.  Only these
    words reach Spark's driver.
    """
    known = labelled.where(r"lang is not null and text rlike '\\p{L}'").select("lang", "text", F.xxhash64("text").alias("text_key"))
    by_hash = Window.partitionBy("lang").orderBy("text_key")
    least = known.select("lang", "text_key").distinct().withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents_each)
    limits = least.groupBy("lang").agg(F.max("text_key").alias("limit"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = text.split()
                places = np.random.default_rng(len(text)).integers(0, len(own), words_each) if len(own) > words_each else range(len(own))
                words.append(b" ".join(own[at] for at in places))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("text_key"), pa.array(words, pa.binary())], ["lang", "text_key", "words"])

    # One row per language is sent to all tasks; the texts stay where they are.
    drawn = known.join(F.broadcast(limits), "lang").where("text_key <= limit").select("lang", "text_key", "text").mapInArrow(draw, "lang string, text_key long, words binary")
    chosen = drawn.groupBy("lang", "text_key").agg(F.min("words").alias("words"))
    rows = sorted((row.lang, word) for row in chosen.toLocalIterator() for word in bytes(row.words).split())
    if not rows:
        return None
    return train([word for _, word in rows], [lang for lang, _ in rows])


def identify(docs: DataFrame, tagger: LanguageTagger | None, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``lang_pred`` and ``score`` for every document.

    ``score`` is the pooled probability of the language given.  Texts that are
    null or hold no letter are ``und`` with score 0, as is every text if there
    was nothing to learn from.  Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    whole = docs.select(F.struct(*keep).alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = T.StructType([whole.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def pooled(positions: np.ndarray) -> tuple[str, float]:
        total = positions.sum(axis=0)
        mean = total[:-1] / total[-1]
        best = int(np.argmax(mean))
        return tagger.languages[best], round(float(1 / np.exp(mean - mean[best]).sum()), 6)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16_000_000):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [(UNKNOWN, 0.0)] * len(texts)
            if tagger:
                words, scores = _scored(tagger).look_up([text or b"" for text in texts])
                found = [pooled(scores[own]) if text else unknown for text, own, unknown in zip(texts, words, found)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "lang_pred", "score"])

    return whole.mapInArrow(tag, schema)
