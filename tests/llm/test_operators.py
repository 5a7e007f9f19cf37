"""Training-data operators on small made-up rows, against brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from flowwatch.llm import batches, components, decontaminate, line_dedup, mixture, nearest, quality, simhash, suffix_dedup, token_store, toxicity, url_filter

DOCUMENTS = "doc_id long, text string, source string, size int, key string"


@pytest.fixture(scope="module")
def documents(spark):
    """Texts of invented words: copies, near copies, shared passages, null,
    empty, blank and very long ones, and columns named like internal ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=40))
    texts += [texts[3], texts[3], texts[5] + " end", f"{texts[7]} {passage}", f"Start {passage} {texts[9]}", "É\tÈ " * 60]
    texts += [None, "", " \n ", "one", "same " * 90, " ".join(draw.choices(words, k=20_000))]
    rows = [(i, t, [None, "a", "b", "c"][i % 4] if i % 3 else "a", i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_mixture_meets_its_targets(spark, documents):
    rows = mixture.mix_report(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == documents.count() and (rows["taken"] <= 2 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and (abs(by["taken"] - by["target"]) < 1).all()
    names = sorted(by.index.dropna()) + [None]
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    sizes = {n: float(by[by.index.isna() if n is None else by.index == n]["size"].iloc[0]) for n in names}
    target, capped = {}, set()
    while True:  # share out again until no target is above twice its size
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[n] for n in capped)
        open_ = [n for n in names if n not in capped]
        target = {n: 2 * sizes[n] if n in capped else left * weight[n] / sum(weight[m] for m in open_) for n in names}
        over = {n for n in open_ if target[n] > 2 * sizes[n]}
        if not over:
            break
        capped |= over
    for n in names:
        assert by[by.index.isna() if n is None else by.index == n]["target"].iloc[0] == pytest.approx(target[n])
    mixed = mixture.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.filter("text is null").isEmpty()
    assert mixture.mix_report(documents.limit(0)).isEmpty()


def test_mixture_of_many_sources(spark, documents, monkeypatch):
    """Sources too many for every task give the same mix; texts of white space
    only are never taken."""
    blank = spark.createDataFrame([(900, " \t\r\n", "a", 0, "k")], DOCUMENTS)
    rows = documents.union(blank)
    few = [sorted(mixture.mix_report(rows).collect()), sorted(r.doc_id for r in mixture.mixed_documents(rows).collect())]
    monkeypatch.setattr(mixture, "FEW_SOURCES", 1)
    assert [sorted(mixture.mix_report(rows).collect()), sorted(r.doc_id for r in mixture.mixed_documents(rows).collect())] == few
    taken = {r.doc_id: r.taken for r in mixture.mix_report(rows).collect()}
    assert 900 not in few[1] and {i for i, n in taken.items() if n} == set(few[1])


def test_rules_and_url_parts(spark):
    urls = ["http://A.Net/x?q", "https://www.example.net/en/1#t", "x://example.com/de/", "x://notexample.com/de/", "x://m.org/fr/a/../b", "x://a.net", "no scheme", None, "http://shop.com/x"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None, None, None]
    assert [r.host for r in rows[:2]] == ["a.net", "www.example.net"] and rows[1].path == "/en/1" and rows[7].host == rows[7].path == ""
    assert [r.verdict for r in rows[:3]] == ["block", "allow", "block"] and {r.verdict for r in rows} == {"allow", "block"}


def test_url_models_tell_classes_apart(spark):
    fitted = spark.createDataFrame([("^^^good.com/news$", True), ("^^^bad.com/casino$", False)] * 5, "text string, accepted boolean")
    texts = spark.createDataFrame([("^^^x.com/news$",), ("^^^x.com/casino$",)], "text string")
    scores = {r.text: r.score for r in url_filter.score_texts(texts, url_filter.log_ratios(texts, fitted)).collect()}
    assert scores["^^^x.com/news$"] > 0 > scores["^^^x.com/casino$"]


def test_boilerplate_is_relative_to_the_host(spark):
    rows = [(i, "big", f"menu\nstory {i}\nrare" if i < 3 else f"menu\nstory {i}") for i in range(40)]
    rows += [(40, "small", "menu\nonly"), (41, "small", None), (42, None, "menu"), (43, "big", "")]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string")
    left = {r.page_id: r for r in line_dedup.drop_boilerplate(pages, "page_id", F.col("host"), F.col("text")).collect()}
    assert left[0].text == "story 0\nrare" and left[0].n_removed == 1 and left[40].text == "menu\nonly"
    assert left[41].text == left[43].text == "" and left[42].text == "menu" and len(left) == 44


def test_indented_lines_are_the_same_line(spark):
    rows = [(i, "big", f"{chr(9) * (i % 3)}menu \n\t\f\nstory {i}") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string")
    left = line_dedup.drop_boilerplate(pages, "page_id", F.col("host"), F.col("text")).collect()
    assert {(r.text, r.n_lines, r.n_removed) for r in left} == {(f"story {i}", 2, 1) for i in range(30)}
    assert line_dedup.drop_boilerplate(pages.limit(0), "page_id", F.col("host"), F.col("text")).isEmpty()


def test_tokens_round_trip(spark, documents, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(documents, f"{scratch}/tokens", file)
    stored = token_store.read_tokens(spark, f"{scratch}/tokens")
    found = {r.doc_id: r for r in token_store.token_digests(stored).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for row in documents.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert found[row.doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_keep_the_ids_of_whole_texts(documents, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "WORDS_AT_ONCE", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    encoder, tokenizer = token_store.PieceEncoder(spec), Tokenizer.from_str(spec)
    odd = [  # made up: signs, digits, accents and special tokens next to words
        "don't STOP's 5's a'll're2 !'s a|b a_b^c`d{e}f~g 12ab34cd",
        "<|endoftext|>x x<|endoftext|> <|ENDOFTEXT|> <|startoftext|>abc.<|endoftext|>",
        "e\u0301a. A\u0338= a\u2260b ŒuvreÇa b\tc\r\nd\u00a0e İstanbul ΣΑΣ. 你好,world。ok ½ Straße ÀÉ×Ü÷ý ª µm",
        " ",
        "\n\n",
    ]
    texts = odd + [r.text for r in documents.select("text").collect()]
    for at in range(0, len(texts), 7):
        part = texts[at : at + 7]
        whole = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in part]
        assert encoder.encode(pa.array(part, pa.string()), 1).to_pylist() == whole


def test_joined_batches_keep_every_row_in_order():
    texts = ["a" * n for n in (3, 0, 50, 4, 4, 9)] + [None, "b"]
    rows = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = list(batches.joined_by_size(iter([rows.slice(0, 4), rows.slice(4, 0), rows.slice(4)]), "text", 10))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert len(parts) < len(texts)


def test_small_batches_end_with_their_block(spark):
    before = spark.conf.get(batches.BATCH_SETTING)
    with pytest.raises(ValueError), batches.small_batches(spark, 7):
        assert spark.conf.get(batches.BATCH_SETTING) == "7"
        raise ValueError
    assert spark.conf.get(batches.BATCH_SETTING) == before


def brute_force_groups(points: list[int], max_bits: int) -> list[int]:
    root = list(range(len(points)))
    for _ in points:
        for i, a in enumerate(points):
            for j, b in enumerate(points):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(spark, documents):
    rows = sorted(simhash.near_duplicates(documents).collect())
    expected = brute_force_groups([int(r.fingerprint, 16) for r in rows], simhash.MAX_BITS)
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in expected] and len(rows) == documents.count()
    kept = simhash.drop_near_duplicates(documents)
    assert kept.count() == len(set(expected)) and kept.columns == documents.columns


def test_documents_without_an_id_still_link_others(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, words: documents)
    rows = [(8, 0b0), (None, 0b11), (5, 0b1111), (None, 0b1111), (6, 255 << 20), (6, 255 << 40), (None, 255 << 50)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, bits long")).collect()
    groups = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in found}
    assert groups == {(8, 0): 5, (None, 3): 5, (5, 15): 5, (None, 15): 5, (6, 255 << 20): 6, (6, 255 << 40): 6, (None, 255 << 50): None}
    assert len(found) == len(rows)


def test_fingerprints_hold_the_majority_of_hashes():
    text = "A b\tc D\u00c9 b c a b c"
    words = ["a", "b", "c", "d\u00c9", "b", "c", "a", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(7)]
    assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_vantage_shards_keep_close_points_together():
    draw = np.random.default_rng(1)
    points = draw.integers(0, 2**63, 3_000).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:500] ^ np.uint64(5), points[:200] ^ np.uint64(1 << 40)]))
    tree = simhash.grow_tree(points[::3], 40)
    shards = [set(at.tolist()) for _, at in simhash.shards_of(points, tree)]
    assert len(shards) > 10
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    assert len(close) >= 700 and all(any(a in s and b in s for s in shards) for a, b in close.tolist())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 200), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 200: 100}


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_order(letters):
    draw = np.random.default_rng(letters)
    for n in [*range(12), 97, 300]:
        text = draw.integers(1, letters + 1, n)
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        assert np.argsort(suffix_dedup.suffix_ranks(text)).tolist() == order


def assert_passages_removed(documents, left):
    found = {r.doc_id: r for r in left.collect()}
    seen: set[bytes] = set()
    for row in documents.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[row.doc_id].n_removed, found[row.doc_id].kept) == (sum(gone), kept)
    assert len(found) == documents.count()


def test_repeated_passages_match_brute_force(documents):
    assert_passages_removed(documents, suffix_dedup.drop_repeated_passages(documents, 100))


def test_common_passages_do_not_meet_in_one_bucket(spark, monkeypatch):
    """A third of the texts share a passage, and all of them a phrase."""
    sort, limit = suffix_dedup.repeated_starts, 10_000

    def sort_few(bucket, length):
        assert sum(map(len, bucket.column("text").to_pylist())) <= 4 * limit
        return sort(bucket, length)

    monkeypatch.setattr(suffix_dedup, "repeated_starts", sort_few)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", limit)
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, phrase = letters(400), letters(90)
    texts = [letters(120) + (passage if i % 3 == 0 else phrase) + letters(120) for i in range(900)] + ["again and " * 3_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert_passages_removed(rows, suffix_dedup.drop_repeated_passages(rows, 100))


def test_edited_benchmark_items_are_found(spark, documents):
    draw = random.Random(2)
    item = [f"w{draw.randint(0, 10_000)}" for _ in range(30)]
    edited = [w for i, w in enumerate(item) if i % 11 != 5]
    edited[14] = "other"
    rows = [(100, f"Before, {' '.join(item).upper()}! after"), (101, "x " + ", ".join(edited)), (102, " ".join(item[:8])), (103, None)]
    corpus = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.contaminated(corpus, items).collect()}
    assert set(found) == {(100, 1), (101, 1)} and found[100, 1] == 1
    assert decontaminate.drop_contaminated(corpus, items).count() == corpus.count() - 2
    assert decontaminate.contaminated(corpus, items.limit(0)).isEmpty()


def test_items_in_any_script_match_their_copies(spark):
    texts = ["ΟΔΟΣ ΣΟΦΟΣ ΛΟΓΟΣ", "İstanbul is big today", "ÉCOLE_DE Straße"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = decontaminate.contaminated(rows.withColumnRenamed("id", "doc_id"), rows.withColumnRenamed("id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 1.0) for i in range(3)]


def test_alignment_matches_the_plain_recurrence():
    draw = np.random.default_rng(6)
    for _ in range(40):
        item, window = draw.integers(1, 5, draw.integers(3, 9)), draw.integers(1, 5, 14)
        best = np.zeros((len(item) + 1, len(window) + 1))
        for i, a in enumerate(item, 1):
            for j, b in enumerate(window, 1):
                best[i, j] = max(0, best[i - 1, j - 1] + (1 if a == b else -1), best[i - 1, j] - 1, best[i, j - 1] - 1)
        assert decontaminate.align(item, window[None])[0] == best.max()


def labelled(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_toxicity_finds_disguised_insults(spark, documents):
    """The insult is a made-up word."""
    clean = [r.text for r in documents.collect() if r.text and 20 < len(r.text) < 3_000] * 4
    texts = [t + (f". you zokvuld {i}." if i % 3 == 0 else ".") for i, t in enumerate(clean)] + [None, ""]
    docs = labelled(spark, texts)
    labels = docs.select("doc_id", F.coalesce(F.contains("text", F.lit("zokvuld")), F.lit(False)).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, labels).join(labels, "doc_id")
    assert scored.filter("held_out").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    machine = toxicity.fit_toxicity(docs, labels, "toxic")
    scores = machine.score(pa.array(["you zokvuld", "you z o k v u l d now", "you zok-vuld now", "rain and stones"]))
    assert scores[:3].min() > 2 * scores[3]
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_quality_on_held_out_rows(spark, documents):
    good = [r.text for r in documents.collect() if r.text and 40 < len(r.text) < 3_000] * 4
    texts = [t.replace(" ", "### ") if i % 4 == 0 else t for i, t in enumerate(good)]
    docs = labelled(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (~F.coalesce(F.contains("text", F.lit("###")), F.lit(False))).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id")
    assert scored.count() == len(texts) + 2
    assert scored.filter("held_out and doc_id < %d" % len(texts)).agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_steps_rise():
    at, share = quality.isotonic_steps(np.arange(6.0), np.ones(6), np.array([0, 1, 0, 0, 1, 1.0]))
    assert (np.diff(share) > 0).all() and share[0] == 0 and share[-1] == 1 and len(at) == 3


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 8)).round(3)
    vectors[100:160] = 5 * vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (920, [1.0]), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:20]
        hits += len(set(order) & set(found[q]))
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.9 * 45 * 20
    assert found[100][:20] == list(range(101, 121))
    assert nearest.nearest_neighbours(table.filter("vec_id >= 900 and vec_id < 920"), F.lit(True)).isEmpty()


def test_members_of_small_groups_get_all_their_neighbours(spark, monkeypatch):
    """Groups of 10 close vectors, far from each other: fewer than an answer."""
    monkeypatch.setattr(nearest, "LIST_VECTORS", 10)
    draw = np.random.default_rng(5)
    vectors = np.repeat(np.eye(40), 10, axis=0) + draw.normal(scale=0.001, size=(400, 40))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 400, 20)) and {len(f) for f in found.values()} == {20}
    assert all(set(f[:9]) == set(range(q + 1, q + 10)) for q, f in found.items())
    few = nearest.nearest_neighbours(table.filter("vec_id < 15"), F.col("vec_id") == 0)
    assert few.count() == 14


def test_regions_do_not_change_the_neighbours(spark, monkeypatch):
    """Small regions cut lists apart; the query rows mostly have another length
    than most vectors, and extra columns are named like internal ones."""
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=3 if i % 20 == 0 and i > 200 else 6).tolist(), "x", i) for i in range(800)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, region long")
    monkeypatch.setattr(nearest, "LIST_VECTORS", 100)
    whole = sorted(nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect())
    monkeypatch.setattr(nearest, "REGION_VECTORS", 70)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 2)
    assert sorted(nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()) == whole
    assert len(whole) == 11 * 20
