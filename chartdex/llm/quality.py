"""Text quality by a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts. Every path in them is a
rule: a few comparisons that all hold. A lasso-penalised logistic regression
gives most rules no weight, and the others become one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartdex.llm.corpus import WORD_BREAK, staged
from chartdex.llm.sparse_fit import fit_lasso

#: Labelled texts that the model is fitted on, at most about this many.
SAMPLE_ROWS = 12_000
TREES, DEPTH, PENALTY = 24, 3, 0.002
#: Repetition is also measured within runs of this many words, which does not depend on a text's length.
RUN_WORDS = 200
STATISTICS = ("log_words", "word_length", "distinct_words", "distinct_lines", "signs", "capitals", "digits", "stops", "run_words")

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether above, bound)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` of whole texts as columns; null counts as empty, where all shares are 0."""
    t, w = F.col("_text"), F.col("_split")
    chars, n = F.greatest(F.length(t), F.lit(1)), F.greatest(F.size(w), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(t) - F.length(F.regexp_replace(t, pattern, ""))) / chars

    lines = F.split(t, "\n")
    starts = F.sequence(F.lit(1), n, F.lit(RUN_WORDS))
    in_runs = F.aggregate(starts, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(w, i, RUN_WORDS))))
    rows = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_split", F.split("_text", WORD_BREAK))
    return rows.withColumns({
        "log_words": F.log1p(F.size(w).cast("double")), "word_length": chars / n,
        "distinct_words": F.size(F.array_distinct(w)) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "signs": share(r"[^\p{L}\p{N}\s.,]++"), "capitals": share(r"\p{Lu}++"), "digits": share(r"[0-9]++"),
        "stops": share(r"[.,]++"), "run_words": in_runs / n,
    }).drop("_text", "_split")


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            tests = [F.col(STATISTICS[s]) > b if above else F.col(STATISTICS[s]) <= b for s, above, b in rule]
            total = total + F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(x: np.ndarray, target: np.ndarray, rows: np.ndarray, path: Rule, rng: np.random.Generator) -> list[Rule]:
    """Rules of the tree below ``path``: the split that lowers the squared error most, then both sides."""
    if len(path) == DEPTH or len(rows) < 20:
        return []
    best = (1e-9, None)
    for s in rng.choice(x.shape[1], max(2, x.shape[1] * 2 // 3), replace=False):
        order = rows[np.argsort(x[rows, s], kind="stable")]
        values, sums = x[order, s], np.cumsum(target[order])
        n = np.arange(1, len(order))
        gain = sums[:-1] ** 2 / n + (sums[-1] - sums[:-1]) ** 2 / (len(order) - n) - sums[-1] ** 2 / len(order)
        gain[(values[1:] == values[:-1]) | (n < 5) | (len(order) - n < 5)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], (int(s), float((values[at] + values[at + 1]) / 2)))
    if best[1] is None:
        return []
    s, bound = best[1]
    out = []
    for above in (False, True):
        side = rows[(x[rows, s] > bound) == above]
        longer = tuple(sorted((*path, (s, above, bound))))
        out += [longer, *_paths(x, target, side, longer, rng)]
    return out


def _holds(x: np.ndarray, rule: Rule) -> np.ndarray:
    return np.logical_and.reduce([(x[:, s] > b) == above for s, above, b in rule])


def fit_rules(x: np.ndarray, good: np.ndarray, seed: int = 4) -> RuleModel:
    """``x`` has a column per statistic, ``good`` is 0 or 1. With one class only, the score is constant."""
    rng = np.random.default_rng(seed)
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return RuleModel((), (), base)
    scores, rules = np.full(len(x), base), set()
    for _ in range(TREES):  # later trees look at what earlier ones left unexplained
        miss = good - 1 / (1 + np.exp(-scores))
        found = _paths(x, miss, rng.choice(len(x), max(20, len(x) // 2), replace=len(x) < 40), (), rng)
        rules.update(found)
        for rule in found:
            on = _holds(x, rule)
            scores[on] += 0.5 * miss[on].mean() if on.any() else 0
    ordered = sorted(rules)
    if not ordered:
        return RuleModel((), (), base)
    weights, intercepts = fit_lasso(np.stack([_holds(x, r) for r in ordered], axis=1), good.astype(int), 2, PENALTY)
    own = weights[:, 1] - weights[:, 0]
    keep = [i for i in range(len(ordered)) if abs(own[i]) > 1e-6]
    return RuleModel(tuple(ordered[i] for i in keep), tuple(float(own[i]) for i in keep), float(intercepts[1] - intercepts[0]))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> RuleModel:
    """Fit on a bounded sample of the labelled rows of ``docs``. Several labels of one key count by their mean."""
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        (F.avg(label) >= 0.5).cast("int").alias("good"))
    share = min(1.0, SAMPLE_ROWS / max(1, marks.count()))
    some = staged(marks.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)), "quality-labels")
    rows = with_statistics(docs.select(key, F.col(text).alias("text")).join(some, key)).select("good", *STATISTICS).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["good"].to_numpy(int))


def with_quality(docs: DataFrame, model: RuleModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key and ``score``, the probability of good quality. Null and empty texts get a score too."""
    return with_statistics(docs.select(key, F.col(text).alias("text"))).select(key, model.score().alias("score"))
