"""Quality filter: a decision list learned from labelled documents.

Each text is measured once (words, symbols, repeated lines and passages,
shouted words).  Sequential covering then learns an ordered list of threshold
rules that reject documents: a rule is grown condition by condition for
information gain, pruned on rows it has not seen, and accepted only if it is
precise there; the documents it covers are set aside before the next rule.  The
list is emitted as one Spark conditional expression, so that it can be read,
stored and applied without the learner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.stored import slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_exclaimed", "n_echoed_words")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: What rules may test: counts, and shares that don't depend on a text's length.
FEATURES = {
    "n_words": "cast(n_words as double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_word_share": "n_upper_words / greatest(n_words, 1)",
    "exclaimed_per_word": "n_exclaimed / greatest(n_words, 1)",
    "echoed_word_share": "n_echoed_words / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    ranks = ids
    for k in range(1, size):  # exact: pairs of (rank of the first k words, next word), numbered anew
        ranks = ranks[:-1] * len(numbers) + ids[k:]
        if k < size - 1:
            ranks = np.unique(ranks, return_inverse=True)[1]
    _, inverse, found = np.unique(ranks, return_inverse=True, return_counts=True)
    repeated = found[inverse] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``; words end at ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count("!"),
        sum(map(eq, words, words[1:])),
    )


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and the counts of ``text`` (null: empty)."""
    whole = docs.select(F.struct(*keep).alias("row"), "text")
    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    schema = T.StructType([whole.schema["row"], *counts])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [measure(text or "") for text in batch.column("text").to_pylist()]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *COUNTS])

    return whole.mapInArrow(measured, schema)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds({condition.feature: values[condition.feature][rows]})]
    return rows


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain (FOIL) over ``rows``."""
    best: tuple[float, Condition | None] = (0.0, None)
    all_bad, total = bad[rows].sum(), len(rows)
    before = np.log2(all_bad / total)
    for feature, column in values.items():
        own = column[rows]
        steps = np.linspace(0, 1, 33)
        ends = [np.quantile(own[part], steps, method="lower") for part in (bad[rows], ~bad[rows])]
        distinct = np.unique(own)
        cuts = np.setdiff1d(np.concatenate(ends), distinct[-1:])
        if not len(cuts):
            continue
        # halfway to the next value, so that a rule leaves room on both sides
        cuts = (cuts + distinct[np.searchsorted(distinct, cuts, side="right")]) / 2
        place = np.searchsorted(cuts, own, side="left")  # own <= cuts[k] for k >= place
        below = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))[:-1]
        below_bad = np.cumsum(np.bincount(place, weights=bad[rows], minlength=len(cuts) + 1))[:-1]
        for above, n, p in ((False, below, below_bad), (True, total - below, all_bad - below_bad)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before)
            at = int(np.argmax(gain))
            if gain[at] > best[0] + 1e-9:
                best = (float(gain[at]), Condition(feature, above, float(cuts[at])))
    return best


def learn_rules(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[Rule]:
    """Ordered rules that cover documents labelled bad, by sequential covering.

    Two thirds of the rows grow each rule, the rest prune it: conditions are
    dropped from the end while that makes the rule more precise there.
    """
    rng = np.random.default_rng(0)
    left = np.arange(len(bad))
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[left].sum() >= min_covered:
        order = rng.permutation(left)
        grow, prune = np.sort(order[len(order) // 3 :]), np.sort(order[: len(order) // 3])
        rule: Rule = ()
        rows = grow
        while len(rule) < max_conditions and 0 < bad[rows].sum() < len(rows):
            _, condition = _best_condition(values, bad, rows)
            if condition is None:
                break
            rule += (condition,)
            rows = _covered((condition,), values, rows)
        worth = []
        for size in range(1, len(rule) + 1):
            rows = _covered(rule[:size], values, prune)
            worth.append((2 * bad[rows].sum() - len(rows)) / max(len(rows), 1))
        if not rule:
            break
        rule = rule[: int(np.argmax(worth)) + 1]
        rows = _covered(rule, values, left)
        seen = _covered(rule, values, prune)
        if len(rows) < min_covered or min(bad[rows].mean(), bad[seen].mean() if len(seen) else 1) < min_precision:
            break
        rules.append(rule)
        left = np.setdiff1d(left, rows, assume_unique=True)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a row (from 1), null if none does."""
    out = None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(None).cast("int") if out is None else out.cast("int")


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> list[Rule]:
    """Learn rules from documents with a ``quality`` label (0: bad, 1: good).

    About ``max_labelled`` labelled documents are used at most, chosen by a hash
    of ``doc_id``; only their ids are broadcast and only their counts reach the
    driver.  A document labelled twice counts as bad if one label says so.
    """
    known = labels.where("doc_id is not null and quality is not null")
    total = known.count()
    if not total:
        return []
    share = int(min(1.0, max_labelled / total) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    chosen = chosen.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "bad")
    counted = with_counts(sample, ["bad"]).selectExpr("row.bad", *(f"{sql} as {name}" for name, sql in FEATURES.items()))
    table = counted.toPandas().sort_values([*FEATURES, "bad"], ignore_index=True)
    return learn_rules({name: table[name].to_numpy(float) for name in FEATURES}, table["bad"].to_numpy(bool))


def judge(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep``), its counts, ``base_failed``, ``rule`` and ``kept``.

    The base rules reject texts under 10 words, and texts of which over a fifth
    are words in repeated five-word windows; the learned list judges the others.
    A null text counts as empty and fails.  Null, repeated or unlabelled
    ``doc_id`` values are judged like others; an empty table gives an empty
    result; without labels only the base rules decide.
    """
    rules = learn_from_labels(docs, labels)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (
        with_counts(docs, keep)
        .withColumn("base_failed", failed)
        .withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return judge(docs, labels, docs.columns).where("kept").select("row.*")
