"""Language of every word and document by a linear-chain conditional random field.

A word's features are the byte n-grams of its lower-case form with marks at
both ends (so they include prefixes and suffixes) and the whole word. Learned
transitions between neighbouring words let the labels of mixed texts change
where the evidence does. Label probabilities come from forward-backward passes
over runs of up to ``RUN_WORDS`` words; every word of a text is in one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.llm.corpus import words
from chartdex.llm.text_arrays import U64, mix
from chartdex.session import ship_package

UNKNOWN = "und"
NO_LABEL = (UNKNOWN, 0.0, 0, 0.0)
RUN_WORDS = 64
#: Bounds of the training sample: texts per language, and neighbouring words taken from each.
SAMPLE_TEXTS, SAMPLE_WORDS = 300, 192
FEATURES = 1 << 17
PASSES, RATE, DECAY = 60, 0.15, 1e-4
#: Words, and distinct words, that are looked at together; this bounds memory.
CHUNK_WORDS, CHUNK_UNIQUE = 50_000, 8_000
#: Texts are split into words together up to this many bytes; one longer text is taken alone.
CHUNK_BYTES = 4 << 20


def word_features(unique: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word index, feature) of all features of lower-case words."""
    data = np.frombuffer(("\x02" + "\x03\x02".join(unique) + "\x03").encode(), np.uint8)
    starts = np.flatnonzero(data == 2)
    word = np.cumsum(data == 2) - 1
    value, inside = np.zeros(len(data), U64), np.ones(len(data), bool)
    owners, features = [], []
    for n in range(4):
        size = len(data) - n
        value, inside = value[:size] * U64(257) + data[n:], inside[:size]
        if n:
            owners.append(word[:size][inside])
            features.append(mix(value[inside] * U64(8) + U64(n)))
        inside = inside & (data[n:] != 3)
    sums = np.cumsum(mix(data.astype(U64) + (np.arange(len(data)) - starts[word]).astype(U64) * U64(256)), dtype=U64)
    ends = np.append(starts[1:], len(data)) - 1
    owners.append(np.arange(len(unique)))
    features.append(mix(sums[ends] - sums[starts]))
    return np.concatenate(owners), (np.concatenate(features) % U64(FEATURES)).astype(np.int64)


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of all texts, longest first; ``first`` holds each text's first word and the end."""
    sizes = np.diff(first)
    per = -(-sizes // RUN_WORDS)
    turn = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
    start = np.repeat(first[:-1], per) + turn * RUN_WORDS
    length = np.minimum(np.repeat(first[1:], per) - start, RUN_WORDS)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order]


def posteriors(evidence: np.ndarray, change: np.ndarray, start: np.ndarray, length: np.ndarray,
               pairs: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every word; ``pairs`` collects expected label changes when training."""
    alpha, scaled = np.zeros_like(evidence), np.zeros_like(evidence)
    steps = int(length[0]) if len(length) else 0
    active = [int(np.searchsorted(-length, -t, "left")) for t in range(steps)]
    state = np.zeros((0, evidence.shape[1]))
    for t in range(steps):
        at = start[:active[t]] + t
        state = evidence[at] if t == 0 else (state[:active[t]] @ change) * evidence[at]
        state = state / state.sum(axis=1, keepdims=True)
        alpha[at] = state
    beta = np.ones((len(start), evidence.shape[1]))
    for t in range(steps - 1, -1, -1):
        at, back = start[:active[t]] + t, beta[:active[t]]
        both = alpha[at] * back
        scaled[at] = both / both.sum(axis=1, keepdims=True)
        if t:
            onward = evidence[at] * back
            if pairs is not None:
                joint = np.einsum("bi,ij,bj->bij", alpha[at - 1], change, onward)
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            onward = onward @ change.T
            beta[:active[t]] = onward / onward.sum(axis=1, keepdims=True)
    return scaled


@dataclass
class Tagger:
    """``weights`` has a row per hashed feature and a column per language; ``change`` the transition scores."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def evidence(self, owner: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        score = np.stack([np.bincount(owner, self.weights[feature, k], n) for k in range(len(self.languages))], axis=1)
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))

    def label(self, texts: pa.Array) -> Iterator[tuple[str, float, int, float]]:
        """(language, mean probability over the words with letters, number of languages seen, certainty) per text.

        The certainty is the mean of each word's highest probability, whichever language that is.
        """
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
            yield from self._label_together(texts.slice(first, last - first))
            first = last

    def _label_together(self, texts: pa.Array) -> Iterator[tuple[str, float, int, float]]:
        split = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        unique = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy()
        # Splitting keeps empty strings around outer white space; they are no words.
        real = np.array([bool(w) for w in unique], bool)[codes] if unique else np.zeros(0, bool)
        bounds = np.concatenate(([0], np.cumsum(real)))[bounds - bounds[0]]
        codes = codes[real]
        lettered = pc.match_substring_regex(coded.dictionary, r"\pL").to_numpy(zero_copy_only=False)
        unique = [w.replace("\x02", " ").replace("\x03", " ") for w in unique]
        parts = [unique[i:i + CHUNK_UNIQUE] for i in range(0, len(unique), CHUNK_UNIQUE)]
        evidence = np.concatenate([self.evidence(*word_features(p), len(p)) for p in parts]) if parts else None
        first = 0
        while first < len(texts):
            last = min(max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_WORDS, "right")) - 1), len(texts))
            part, edges = codes[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            if not len(part):
                yield from [NO_LABEL] * (last - first)
                first = last
                continue
            found = posteriors(evidence[part], np.exp(self.change), *_runs(edges)) * lettered[part][:, None]
            owner = np.repeat(np.arange(last - first), np.diff(edges))
            n = np.bincount(owner, lettered[part], last - first)
            total = np.stack([np.bincount(owner, found[:, k], last - first) for k in range(found.shape[1])], axis=1)
            sure = np.bincount(owner, found.max(axis=1), last - first)
            seen = (total >= 0.05 * np.maximum(n, 1)[:, None]).sum(axis=1)
            for k in range(last - first):
                best = int(total[k].argmax())
                yield (self.languages[best], float(min(1.0, total[k, best] / n[k])), int(seen[k]),
                       float(min(1.0, sure[k] / n[k]))) if n[k] else NO_LABEL
            first = last


def fit_tagger(samples: list[tuple[list[str], str]], seed: int = 11) -> Tagger:
    """Train on (words, language) samples. A quarter of the sequences join two samples, so that changes are learned."""
    languages = sorted({lang for _, lang in samples})
    rng = np.random.default_rng(seed)
    texts = [(w, [languages.index(lang)] * len(w)) for w, lang in samples if w]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    half = RUN_WORDS // 2
    joined = [(a[0][:half] + b[0][:half], a[1][:half] + b[1][:half]) for a, b in zip(texts[::4], texts[1::4], strict=False)]
    texts += joined
    index: dict[str, int] = {}
    codes = np.array([index.setdefault(w.replace("\x02", " ").replace("\x03", " "), len(index)) for t, _ in texts for w in t], np.int64)
    gold = np.array([k for _, labels in texts for k in labels], np.int64)
    start, length = _runs(np.cumsum([0, *(len(t) for t, _ in texts)]))
    owner, feature = word_features(list(index))
    n, k = len(index), len(languages)
    model = Tagger(languages, np.zeros((FEATURES, k)), np.zeros((k, k)))
    truth = np.stack([np.bincount(codes, gold == j, n) for j in range(k)], axis=1)
    true_pairs = np.zeros((k, k))
    follows = np.ones(len(codes), bool)
    follows[start] = False
    at = np.flatnonzero(follows)
    np.add.at(true_pairs, (gold[at - 1], gold[at]), 1)
    grown = [np.full_like(model.weights, 1e-8), np.full_like(model.change, 1e-8)]
    for _ in range(PASSES):
        pairs = np.zeros((k, k))
        found = posteriors(model.evidence(owner, feature, n)[codes], np.exp(model.change), start, length, pairs)
        miss = truth - np.stack([np.bincount(codes, found[:, j], n) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(feature, miss[owner, j], FEATURES) for j in range(k)], axis=1) / len(codes)
        for held, step, g in zip((model.weights, model.change), grown,
                                 (slope - DECAY * model.weights, (true_pairs - pairs) / len(codes)), strict=True):
            step += g * g
            held += RATE * g / np.sqrt(step)
    return model


def train_tagger(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Tagger | None:
    """Fit on a bounded sample of rows with a language; None when there is no such row with words."""
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}  # one row per language
    keep = F.lit(False)
    for name, n in counts.items():
        share = min(1_000_000, int(1_000_000 * SAMPLE_TEXTS / n) + 1)
        keep = keep | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share))
    # Copies of one text share their hash and count once, so a sample stays near its bound.
    some = rows.where(keep).dropDuplicates(["text", "lang"]).select("lang", words(F.col("text")).alias("w"), F.hash("text").alias("h"))
    begin = F.pmod("h", F.greatest(F.size("w") - SAMPLE_WORDS, F.lit(1))) + 1
    samples = [(r["w"], r["lang"]) for r in some.select("lang", F.slice("w", begin, SAMPLE_WORDS).alias("w")).collect() if r["w"]]
    return fit_tagger(sorted(samples, key=lambda s: (s[1], s[0]))) if samples else None


def with_language(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``lang_pred``, ``score``, ``n_languages`` with at least a twentieth of the words, and ``certainty``.

    ``score`` is the share of one language, ``certainty`` how surely the words are in any of the known ones.
    Null texts and texts without letters are ``und`` with score 0. Where the key is a struct that
    holds the text, ``text`` names that field (``row.text``), so that the text is passed on once.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tagger)  # fixed size: FEATURES rows

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column(0), field) if inside else batch.column(1)
            found = list(model.value.label(texts)) if model.value else [NO_LABEL] * len(batch)
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.int32(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = [key, "lang_pred", "score", "n_languages", "certainty"]
    holder, _, field = text.rpartition(".")
    inside = holder == key
    rows = docs.select(key) if inside else docs.select(key, text)
    return rows.mapInArrow(label, f"`{key}` {rows.schema[key].dataType.simpleString()}, lang_pred string, score double, n_languages int, certainty double")
