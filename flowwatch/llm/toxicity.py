"""Toxicity of documents by a string-kernel support vector machine.

Two words are alike as far as they share subsequences of four characters, each
counting less the wider it is spread (the gap-weighted subsequence kernel), so
``idiot``, ``id-iot`` and ``i d i o t`` stay close. A sentence is the sum of
its words. The kernel is approximated from landmarks (Nyström): words that set
toxic documents apart, and ordinary ones.

Labels mark documents, so the sentence that makes a document toxic is not
known. Fitting starts from the sentence with the most telling word, and then
alternates between fitting the machine and taking each toxic document's
highest-scoring sentence. Sentences of clean documents are all clean; the
highest-scoring ones are fitted too.

The fitted machine is linear in the subsequences, so it becomes one table of
their weights, and scoring costs a few look-ups per character of each distinct
word. A document's score comes from its sentences by logistic regression.

Fitting uses at most ``FIT_DOCUMENTS`` labelled documents of at most
``FIT_CHARS`` characters; scoring covers every whole text.

Defined results: null and empty texts have no sentence and get the lowest
evidence; with labels of one class only, every score is that class, and without
labels it is 0. Rows that repeat a doc_id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.batches import parts_by_size
from flowwatch.llm.labels import fitting_labels, held_out

FIT_DOCUMENTS = 3_000
FIT_CHARS = 20_000
LANDMARKS = 240
SPREAD = 7  # characters that a subsequence of four may span
DECAY = 0.6  # for each character skipped
TABLE_BITS = 20
SENTENCE_WORDS = 24  # longer sentences are cut
KNOWN_WORDS = 150_000  # kept in each task with their scores
PREDICT_FROM = 0.5

GAPS = list(combinations(range(1, SPREAD), 3))  # places of the other three characters after the first
_MIX = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]


def subsequences(words: Sequence[str], gaps: Sequence[tuple[int, int, int]] = GAPS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, code, weight) of all subsequences of the words, one gap pattern
    at a time. Every word starts with a mark, and its squared weights sum to 1."""
    letters = np.frombuffer("".join("\x01" + w for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    own = np.cumsum(letters == 1) - 1 if len(letters) else np.zeros(0, int)
    if len(own) and own[-1] != len(words) - 1:  # the mark also stands inside a word
        own = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    hashed = [letters * m for m in _MIX]
    lengths = np.bincount(own, minlength=len(words))
    norm = np.sqrt(sum(np.maximum(lengths - c, 0) * DECAY ** (2 * (c - 3)) for _, _, c in gaps))
    scale = 1 / np.where(norm > 0, norm, 1)
    for a, b, c in gaps:
        n = max(len(letters) - c, 0)
        at = np.flatnonzero(own[:n] == own[c:]) if n else np.zeros(0, int)
        code = (hashed[0][at] + hashed[1][at + a] + hashed[2][at + b] + hashed[3][at + c]) >> np.uint32(32 - TABLE_BITS)
        yield own[at], code, DECAY ** (c - 3) * scale[own[at]]


def word_scores(words: Sequence[str], table: np.ndarray) -> np.ndarray:
    total = np.zeros(len(words))
    for word, code, weight in subsequences(words):
        total += np.bincount(word, table[code] * weight, len(words))
    return total


class Words:
    """The words of some texts and the sentences that they form."""

    def __init__(self, texts: pa.Array) -> None:
        spaced = pc.replace_substring(pc.utf8_lower(pc.fill_null(texts, "")), "\n", " \n ")
        lists = pc.split_pattern(spaced, " ")
        coded = lists.flatten().dictionary_encode()
        self.texts = len(texts)
        self.index = coded.indices.to_numpy().copy()
        self.distinct = coded.dictionary.to_pylist()
        counts = pc.list_value_length(lists).to_numpy()
        self.text = np.repeat(np.arange(len(texts)), counts)
        ends = np.array([w[-1:] in (".", "!", "?", "\n") for w in self.distinct], bool)[self.index]
        starts = np.concatenate([[True], ends[:-1] | (np.diff(self.text) > 0)])
        place = np.arange(len(self.index))
        since = place - np.maximum.accumulate(np.where(starts, place, 0))
        self.sentence = np.cumsum(starts | (since % SENTENCE_WORDS == 0)) - 1
        self._join_spaced_letters()
        self.sentence_text = self.text[np.flatnonzero(np.diff(self.sentence, prepend=-1))]

    def _join_spaced_letters(self) -> None:
        """Reads three or more single letters in a row as one word."""
        single = np.array([len(w) == 1 and w.isalpha() for w in self.distinct], bool)[self.index]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= 3 and self.text[start] == self.text[end - 1]:
                joined = "".join(self.distinct[i] for i in self.index[start:end])
                self.index[start] = len(self.distinct)
                self.distinct.append(joined)

    def sentence_scores(self, table: np.ndarray, bias: float, known: dict[str, float] | None = None) -> np.ndarray:
        """``known`` holds the scores of words met before, and gets the new ones."""
        known = {} if known is None else known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in self.distinct if w not in known]
        known.update(zip(new, word_scores(new, table).tolist()))
        scores = np.array([known[w] for w in self.distinct])
        return np.bincount(self.sentence, scores[self.index], len(self.sentence_text)) + bias

    def evidence(self, scores: np.ndarray) -> np.ndarray:
        """Per text: the highest sentence score, and how many are positive."""
        highest = np.full(self.texts, -3.0)
        np.maximum.at(highest, self.sentence_text, scores)
        positive = np.bincount(self.sentence_text, scores > 0, self.texts)
        sentences = np.bincount(self.sentence_text, minlength=self.texts)
        return np.column_stack([np.clip(highest, -3, 3), np.log1p(positive), np.log1p(sentences), np.ones(self.texts)])


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps
    on the rows inside the margin. Both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y) * cost
    weights, keep = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(30):
        a = x[keep] * share[keep, None]
        weights = np.linalg.solve(a.T @ x[keep] + np.eye(x.shape[1]), a.T @ y[keep])
        now = y * (x @ weights) < 1
        if (now == keep).all():
            break
        keep = now
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        step = np.linalg.solve(slope, x.T @ (share * (y - p)) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


class SubsequenceMachine:
    """The fitted weights: of subsequences, of sentences, and of evidence."""

    def __init__(self, texts: Sequence[str], labels: np.ndarray, shares: np.ndarray, seed: int = 9) -> None:
        random = np.random.default_rng(seed)
        words = Words(pa.array(texts, pa.string()))
        toxic = labels[words.sentence_text] > 0
        telling = self._telling(words, labels)
        landmarks = self._landmarks(words, labels, telling, random)
        codes = [np.concatenate(c) for c in zip(*subsequences([words.distinct[i] for i in landmarks]))]
        known, place = np.unique(codes[1], return_inverse=True)
        profile = np.zeros((len(known), len(landmarks)))
        np.add.at(profile, (place, codes[0]), codes[2])
        values, vectors = np.linalg.eigh(profile.T @ profile)
        good = values > 1e-6 * values.max()
        basis = profile @ (vectors[:, good] / np.sqrt(values[good]))  # subsequence -> Nyström features
        rows = np.full(1 << TABLE_BITS, -1)
        rows[known] = np.arange(len(known))

        scores = np.full(len(words.sentence_text), -np.inf)
        np.maximum.at(scores, words.sentence, telling[words.index])
        for _ in range(3):
            best = np.lexsort((-scores, words.sentence_text))
            first = best[np.flatnonzero(np.diff(words.sentence_text[best], prepend=-1))]
            others = random.choice(np.flatnonzero(~toxic), min(6_000, int((~toxic).sum())), replace=False)
            chosen = np.union1d(first, others)
            x = np.column_stack([self._features(words, chosen, rows, basis), np.ones(len(chosen))])
            weights = fit_machine(x, np.where(toxic[chosen], 1.0, -1.0))
            self.table = np.zeros(1 << TABLE_BITS, np.float32)
            self.table[known] = basis @ weights[:-1]
            self.bias = float(weights[-1])
            scores = words.sentence_scores(self.table, self.bias)
        self.evidence = fit_logistic(words.evidence(scores), labels.astype(float), shares)

    @staticmethod
    def _telling(words: Words, labels: np.ndarray) -> np.ndarray:
        """How far each distinct word's letters set toxic documents apart: the
        mean over its runs of four of a two-proportion z-score."""
        ((word, code, _),) = subsequences(words.distinct, [(1, 2, 3)])
        cuts = np.searchsorted(word, np.arange(len(words.distinct) + 1))
        seen = np.zeros((2, 1 << TABLE_BITS))
        bounds = np.searchsorted(words.text, np.arange(words.texts + 1))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = np.unique(words.index[a:b])
            each = cuts[own + 1] - cuts[own]
            at = np.repeat(cuts[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
            seen[int(labels[i] > 0), np.unique(code[at])] += 1
        totals = np.array([(labels <= 0).sum(), (labels > 0).sum()])[:, None]
        clean, toxic = (seen + 0.5) / (totals + 1)
        z = (toxic - clean) / np.sqrt(clean * (1 - clean) / totals[0] + toxic * (1 - toxic) / totals[1])
        return np.bincount(word, z[code], len(words.distinct)) / np.maximum(np.diff(cuts), 1)

    @staticmethod
    def _landmarks(words: Words, labels: np.ndarray, telling: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Telling words of toxic documents, the most frequent first, then as
        many ordinary words."""
        bounds = np.searchsorted(words.text, np.arange(words.texts + 1))
        top = [own[np.argsort(-telling[own])[:4]] for i in np.flatnonzero(labels > 0) if len(own := np.unique(words.index[bounds[i] : bounds[i + 1]]))]
        found, counts = np.unique(np.concatenate(top), return_counts=True)
        found = found[np.lexsort((-telling[found], -counts))][: LANDMARKS * 2 // 3]
        return np.union1d(found, random.choice(words.index, LANDMARKS - len(found)))

    @staticmethod
    def _features(words: Words, sentences: np.ndarray, rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        number = np.full(len(words.sentence_text), -1)
        number[sentences] = np.arange(len(sentences))
        at = np.flatnonzero(number[words.sentence] >= 0)
        used, index = np.unique(words.index[at], return_inverse=True)
        each = np.zeros((len(used), basis.shape[1]), np.float32)
        for word, code, weight in subsequences([words.distinct[i] for i in used]):
            hit = np.flatnonzero(rows[code] >= 0)
            for part in np.array_split(hit, len(hit) // 200_000 + 1):
                if len(part):
                    starts = np.flatnonzero(np.diff(word[part], prepend=-1))
                    each[word[part][starts]] += np.add.reduceat(basis[rows[code[part]]] * weight[part, None], starts)
        out = np.zeros((len(sentences), basis.shape[1]))
        where = number[words.sentence[at]]
        starts = np.flatnonzero(np.diff(where, prepend=-1))
        out[where[starts]] = np.add.reduceat(each[index], starts)
        return out

    def score(self, texts: pa.Array, known: dict[str, float] | None = None) -> np.ndarray:
        words = Words(texts)
        evidence = words.evidence(words.sentence_scores(self.table, self.bias, known))
        return 1 / (1 + np.exp(-np.clip(evidence @ self.evidence, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str) -> SubsequenceMachine | float:
    """The machine, or the constant score if a class is missing."""
    known = fitting_labels(labels, label)
    order = F.xxhash64("doc_id")
    ids = [known.filter(F.col("label") == side).orderBy(order, "doc_id").limit(FIT_DOCUMENTS // 2) for side in (0, 1)]
    sample = (
        documents.select("doc_id", "text")
        .filter(F.length("text").between(1, FIT_CHARS))
        .join(F.broadcast(ids[0].union(ids[1])), "doc_id")  # at most FIT_DOCUMENTS rows
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    labelled = sample["label"].to_numpy()
    if len(set(labelled)) < 2:
        return float(next(iter(counts))) if len(counts) == 1 else 0.0
    shares = np.array([counts[y] / (labelled == y).sum() for y in labelled]) * len(labelled) / sum(counts.values())
    return SubsequenceMachine(sample["text"].tolist(), labelled, shares)


def scores_of(fitted: SubsequenceMachine | float, part: pa.RecordBatch, known: dict[str, float]) -> np.ndarray:
    return np.full(part.num_rows, fitted) if isinstance(fitted, float) else fitted.score(part.column("text"), known)


def score_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", predict_from: float = PREDICT_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    machine = documents.sparkSession.sparkContext.broadcast(fit_toxicity(documents, labels, label))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = machine.value, {}
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores_of(fitted, part, known))], ["doc_id", "score"])

    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(judge, "doc_id long, score double")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= predict_from).cast("int").alias("predicted"))
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, label: str = "toxic", predict_from: float = PREDICT_FROM) -> DataFrame:
    """The rows of ``documents`` that are not predicted toxic. Each task drops
    its own, so no text moves."""
    machine = documents.sparkSession.sparkContext.broadcast(fit_toxicity(documents, labels, label))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = machine.value, {}
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                yield part.filter(pa.array(scores_of(fitted, part, known) < predict_from))

    return documents.mapInArrow(keep, documents.schema)
