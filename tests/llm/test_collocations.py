"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowwatch.llm import collocations as co


def plain_collocations(rows, least, best):
    """(lang, rank, phrase, a, l, r, n, score), straight from the definition."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    found = []
    common = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in common.items():
        if any(b >= a for (other, longer), b in common.items() if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * sizes[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, " ".join(words), a, left, right, sizes[lang], score))
    out = []
    for lang in sorted(sizes):
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))[:best]
        out += [(f[0], i + 1, *f[1:]) for i, f in enumerate(own)]
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up words with set phrases, repeats, odd gaps and signs."""
    draw = random.Random(6)
    words = ["the", "of", "New", "york", "city", "é", "naïve", "a-b", "x y", "Zoo", "ß", "q"]
    rows = []
    for i in range(400):
        parts = [draw.choice([" ", "  ", "\t", ", ", ". ", "\n", "\r\n", " !? "]).join(draw.choices(words, k=draw.randint(1, 9))) for _ in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(["New York City", "the naïve Zoo of york", "q q q q q q q", "of\tthe"]))
        rows.append((" ".join(parts), ["en", "de", None, "und"][i % 4 if i % 3 else 0]))
    return rows + [(None, "en"), ("", "en"), (" \n ", None), ("alone", "xx"), (rows[0][0], rows[0][1])]


@pytest.mark.parametrize("shard_bytes", [12_000_000, 500])
def test_collocations_match_a_plain_count(spark, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(co, "SHARD_BYTES", shard_bytes)
    rows = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(texts)], "doc_id long, text string, lang string, phrase string").repartition(3)
    found = sorted(tuple(r) for r in co.collocations(rows, 12, 40).collect())
    expected = plain_collocations(texts, 12, 40)
    assert found == expected and len(expected) > 60


@pytest.mark.parametrize("held_bytes", [48_000_000, 200])
def test_a_task_adds_up_the_counts_of_its_indexes(monkeypatch, held_bytes):
    monkeypatch.setattr(co, "HELD_BYTES", held_bytes)
    parts = [pa.RecordBatch.from_pydict({"lang": ["en", "de"], "phrase": ["of the", "of the"], "n": [i, 1]}) for i in range(50)]
    rows = [tuple(r.values()) for part in co.summed(iter(parts)) for r in part.to_pylist()]
    assert sorted(rows) == [("de", "of the", 50), ("en", "of the", sum(range(50)))]


def test_counts_that_differ_are_passed_on_before_they_pile_up(monkeypatch):
    monkeypatch.setattr(co, "HELD_BYTES", 800)
    taken = []

    def parts():
        for i in range(1_000):
            taken.append(i)
            yield pa.RecordBatch.from_pydict({"key": [i], "n": [1]})

    found = co.summed(parts())
    next(found)
    assert len(taken) < 100
    assert 1 + sum(part.num_rows > 0 for part in found) > 10 and len(taken) == 1_000


def test_shared_bits_hide_no_phrase(spark, texts, monkeypatch):
    monkeypatch.setattr(co.Filter, "holds", lambda self, keys: np.ones(len(keys), bool))
    rows = spark.createDataFrame(texts, "text string, lang string")
    assert sorted(tuple(r) for r in co.collocations(rows, 12, 40).collect()) == plain_collocations(texts, 12, 40)


def test_no_documents_have_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
    assert co.collocations(spark.createDataFrame([(None, None), ("", None)], "text string, lang string")).isEmpty()


def test_index_extends_to_both_sides():
    draw = np.random.default_rng(2)
    text = np.append(0, draw.integers(0, 4, 300))
    text = np.append(text, 0)
    expected = {k: Counter(w for i in range(len(text) - k + 1) if 0 not in (w := tuple(text[i : i + k].tolist()))) for k in range(1, 6)}
    for sides in ([True] * 4, [False] * 4, [True, False, False, True]):
        index = co.WordIndex(text)
        found = index.single()
        for k, right in enumerate(sides, 2):
            found = index.extended(found, right)
            assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == dict(expected[k])
