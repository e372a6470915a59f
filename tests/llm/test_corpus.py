"""The corpus operators on small invented texts, against brute force, exact round trips and held-out accuracy."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from basketlens.llm import packing, wordpieces
from basketlens.llm.benchmarkleaks import drop_leaking, find_leaks
from basketlens.llm.bytelanguage import name_languages
from basketlens.llm.bytequality import ByteFilters, score_quality
from basketlens.llm.chosenpath import similar_documents
from basketlens.llm.hostgraph import judge_urls
from basketlens.llm.qualityrules import keep_good_documents, rejects_few
from basketlens.llm.substrings import _sorted_suffixes, _subtrees, cut_repeated_passages
from basketlens.llm.weaktoxicity import score_toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, key string"


def _prose(rng, n):
    """Invented words, for texts that share nothing by chance."""
    return " ".join("".join(rng.choice(list("abcdefgh"), 7)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd rows first: NULL, empty and blank texts, a NULL id, repeated rows, one very long text; then near copies."""
    rng = np.random.default_rng(3)
    shared, base = _prose(rng, 40), _prose(rng, 200).split()
    near = lambda i: " ".join(base[:i] + ["changed"] + base[i + 1 :])
    return [(1, None), (2, ""), (3, " \t\n "), (None, _prose(rng, 60)), (4, "one  two\tthree"), (4, "one  two\tthree"),
            (5, shared + " " + _prose(rng, 30)), (6, _prose(rng, 30) + "\n" + shared), (7, _prose(rng, 20_000)),
            (8, " ".join(base)), (9, " ".join(base)), (10, near(20)), (11, near(150)), (12, "é ü 😀 <|endoftext|> " * 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in texts], SCHEMA).repartition(3).persist()


def _cut_out(text, keep):
    """The text without each run of words not to keep, from the run's first character to its last."""
    spans, out, at = [m.span() for m in WORDS.finditer(text)], "", 0
    for i, (start, end) in enumerate(spans):
        if not keep[i]:
            out += text[at:start] if i == 0 or keep[i - 1] else ""
            at = end
    return out + text[at:]


def test_repeated_passages_match_brute_force(docs, texts):
    windows = Counter()
    split = [WORDS.findall(t or "") for _, t in texts]
    for words in split:
        windows.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))
    want = []
    for (doc_id, text), words in zip(texts, split):
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        want.append((doc_id, len(words), keep.count(False), _cut_out(text or "", keep)))
    for crowd in (50_000, 1):
        rows = cut_repeated_passages(docs, crowd=crowd).select("doc_id", "n_words", "n_removed", "text").collect()
        assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_cutting_keeps_the_layout_of_a_text(spark):
    rng = np.random.default_rng(4)
    passage, clean = _prose(rng, 40), "def f(x):\n\tif x:\n\t    return  1\n\n"
    texts = [(1, clean), (2, f"{clean}{passage}\n\n  the end\n"), (3, passage)]
    cut = {r.doc_id: r.text for r in cut_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert cut == {1: clean, 2: f"{clean}\n\n  the end\n", 3: ""}


def test_near_copies_share_a_class(docs):
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [rows[i].class_id for i in (8, 9, 10, 11)] == [8] * 4
    assert rows[8].n_copies == 1 and rows[8].n_links == 2
    assert [rows[i].class_id for i in (1, 2, 3, 4, 5, 6, 7, 12)] == [1, 2, 3, 4, 5, 6, 7, 12]
    assert similar_documents(docs).count() == 14 and similar_documents(docs.limit(0)).count() == 0


def _all_links(texts, least=0.8):
    """Every text's number of links to other sets of word 5-grams, by comparing all pairs."""
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    found = {s: sum(len(s & o) / len(s | o) >= least for o in set(sets) if o != s) for s in set(sets)}
    return [found[s] for s in sets]


def test_every_link_of_a_crowd_counts(spark):
    rng = np.random.default_rng(5)
    base = _prose(rng, 200).split()
    crowd = [(i, " ".join([*base[: i % 200], f"w{i}", *base[i % 200 + 1 :]])) for i in range(1000)]
    rows = similar_documents(spark.createDataFrame(crowd, "doc_id long, text string"), block=300).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 999)}


def test_links_equal_a_comparison_of_all_pairs(spark):
    """Some hundred texts with more and more words changed, so that pairs lie on both sides of the limit."""
    rng, texts = np.random.default_rng(6), []
    for copies in (2, 5, 40, 150):
        base = _prose(rng, 150).split()
        for _ in range(copies):
            at = rng.integers(0, 150, rng.integers(0, 4))
            texts.append(" ".join(f"x{rng.integers(1000)}" if i in at else w for i, w in enumerate(base)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _all_links(texts)
    for settings in ({}, {"small": 8, "block": 40}):
        found = [r.n_links for r in similar_documents(docs, **settings).orderBy("doc_id").collect()]
        assert all(f <= w for f, w in zip(found, want)) and sum(found) >= 0.99 * sum(want)


def test_suffixes_below_one_prefix_are_told_apart_by_their_words():
    # The words are made up. All rows claim the same prefix, as if their hashes had met by chance.
    stretches = ["a b\tc  d ", "x b c d", "b c e", "b\nc d a", "\u00a0 b c"]
    rows = pa.RecordBatch.from_arrays([pa.array([7] * 5), pa.array([1, 2, 3, 4, 5]), pa.array([10, 0, 0, 5, 0], pa.int32()), pa.array(stretches)],
                                      ["prefix", "key", "position", "words"])
    for parts in ([rows], [rows.slice(0, 2), rows.slice(2)]):
        found = {r["key"]: r["starts"] for out in _subtrees(3)(iter(parts)) for r in out.to_pylist()}
        assert found == {1: [11], 2: [1], 4: [5]}
    word = np.random.default_rng(3).integers(0, 3, 4000)
    starts = np.arange(0, 3900, 3)
    for size in (1, 2, 7, 35, 90):
        rank = _sorted_suffixes(word, starts, size)
        whole = [tuple(word[i : i + size]) for i in starts]
        assert rank.tolist() == [sorted(set(whole)).index(w) for w in whole]


def test_repeated_rows_cost_no_comparisons(spark):
    rng = np.random.default_rng(7)
    base = _prose(rng, 100)
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("doc_id"), F.when(F.col("id") % 2 == 0, base).otherwise(base + " more").alias("text"))
    assert {(r.class_id, r.n_links, r.n_copies) for r in similar_documents(rows).distinct().collect()} == {(1, 1, 9999)}


def test_packing_is_an_exact_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    crc = lambda ids: zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    pieces = packing.pack_sequences(docs, size=64).collect()
    by_length = Counter()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert all(p.ids_crc32 == crc(ids[p.start : p.start + p.length]) for p in own)
        by_length[doc_id] = sum(p.length for p in own) // len(ids)
    assert by_length == Counter(i for i, _ in texts)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_neighbours_share_words():
    texts = [np.array(t, dtype="<u4") for t in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [7, 8, 5])]
    first = [text for window, _, text, _, _ in packing.fill_windows(texts, 4) if window == 0]
    assert first == [0, 2]


def test_word_pieces_equal_the_reference_tokenizer(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=wordpieces.default_vocabulary())
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    vocabulary = {p: i for i, p in enumerate([*(p if p[0] == "▁" else "##" + p for p in pieces), "[UNK]"])}
    reference = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    reference.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Whitespace(), pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    texts = [*texts, (13, "In 2024 ñandú 12345 x1 ñ 7")]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(texts[-1:], "doc_id long, text string"))
    want = sorted(((i, len(reference.encode(t or "").ids)) for i, t in texts), key=repr)
    assert sorted(((r.doc_id, r.n_tokens) for r in wordpieces.count_word_pieces(docs).collect()), key=repr) == want


def test_benchmark_items_are_found(spark, docs):
    rng = np.random.default_rng(9)
    item = _prose(rng, 60).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    held = [(1, _prose(rng, 50) + " " + " ".join(item).upper() + "! " + _prose(rng, 9)), (2, " ".join(item[:30] + ["odd"] + item[31:])),
            (3, " ".join(item[:20])), (4, None), (5, "too short")]
    found = find_leaks(spark.createDataFrame(held, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)} and {r.first_word for r in found} == {50, 0}
    assert drop_leaking(docs, items).count() == 14


def test_items_with_changed_ends_are_found(spark):
    """Three new words at one end of 32 leave 25 of 31 word 5-grams in common."""
    rng = np.random.default_rng(12)
    items = [(i, _prose(rng, 32)) for i in range(200)]
    held = [(i, f"{_prose(rng, 3)} {text.split(' ', 3)[3]}" if i % 2 else f"{text.rsplit(' ', 3)[0]} {_prose(rng, 3)}") for i, text in items]
    found = find_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(200)]


def test_urls(spark):
    urls = ["http://a.good.com/x", "https://Bad.example.com/en/1", "http://www.example.com/en/1?q", "http://lone.org/", "no url", None,
            "http://ring.org/", "http://spam.net/es/1"]
    links = {7: "", 6: '<a href="http://spam.net/es/1">x</a><a href=//spam.net/>y</a><a href="/own">z</a>'}
    pages = spark.createDataFrame([(i, u, links.get(i), "x") for i, u in enumerate(urls)], "page_id long, url string, html string, trust string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [got[i].verdict for i in range(8)] == ["allow", "block", "allow", "allow", "allow", "allow", "block", "block"]
    assert (got[1].host, got[1].path, got[2].path, got[4].host, got[5].path) == ("bad.example.com", "/en/1", "/en/1", "", "")


def test_a_trace_of_distrust_blocks_no_host(spark):
    """One page in four of the first hosts is blocked by a rule, and three in four of the last host."""
    paths = {"a.mild.net": "es en en de", "b.mild.net": "en es en en", "c.mild.net": "en en", "d.grim.net": "es es en es"}
    urls = [f"http://{host}/{path}/" for host, found in paths.items() for path in found.split()]
    pages = spark.createDataFrame([(u, "") for u in urls], "url string, html string")
    judged = judge_urls(pages, [("block", "net/es/")]).filter("rule is null")
    assert {(r.host, r.verdict) for r in judged.collect()} == {
        ("a.mild.net", "allow"), ("b.mild.net", "allow"), ("c.mild.net", "allow"), ("d.grim.net", "block")}


def test_quality_rules(spark, docs):
    assert rejects_few(0, 1000, 0.005, 0.01) and not rejects_few(0, 500, 0.005, 0.01) and not rejects_few(9, 1000, 0.005, 0.5)
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    good = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.concat(F.lit(f"w{i}x"), "id") for i in range(60))).alias("text"))
    poor = spark.createDataFrame([(-1, " ".join(f"#{i}$$" for i in range(90))), (-2, "a b c " * 40), (-3, None)], "doc_id long, text string")
    kept = {r.doc_id: r for r in keep_good_documents(good.unionByName(poor), labels).filter("doc_id < 5").collect()}
    assert [kept[i].kept for i in (0, 4, -1, -2, -3)] == [True, True, False, False, False]
    assert (kept[-1].base_failed, kept[-2].base_failed, kept[-2].n_repeat_words) == (False, True, 120)


def test_convolution_gradients():
    rng = np.random.default_rng(1)
    model = ByteFilters.random(rng)
    texts, labels = [rng.integers(0, 256, n).astype(np.uint8) for n in (3, 40, 700)], np.array([0, 1, 1], np.float32)
    loss = lambda: -np.mean(np.log(np.where(labels, model.scores(texts), 1 - model.scores(texts))))
    for values, gradient in zip(model.parameters(), model.gradients(texts, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.05, abs=1e-4)
        values[at] += 1e-3


def test_models_on_held_out_rows(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    share = lambda df: df.agg(F.avg(F.col("right").cast("double"))).first()[0]
    for score, label, cut in ((score_quality, "quality", 0.3), (score_toxicity, "toxic", 0.5)):
        found = score(rows, labels.filter(fold != 0), **({"label": label} if label == "quality" else {}))
        held = found.join(labels.filter(fold == 0), "doc_id")
        assert share(held.withColumn("right", (F.col("score") >= cut) == (F.col(label) == 1))) > 0.93
    named = name_languages(rows, rows.filter(fold != 0)).filter(fold == 0)
    assert share(named.withColumn("right", F.col("lang_pred") == F.col("lang"))) > 0.97
    odd = {r.doc_id: r for r in name_languages(docs, rows).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and 0 < odd[7].score <= 1
    assert name_languages(docs, rows.limit(0)).filter("lang_pred = 'und'").count() == 3


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    wordless = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for empty in (cut_repeated_passages(none), packing.pack_sequences(none), wordpieces.count_word_pieces(none), find_leaks(none, items),
                  find_leaks(docs, items), find_leaks(docs, wordless), judge_urls(pages, [("allow", "com/")]), keep_good_documents(none, labels),
                  score_quality(none, labels), score_toxicity(none, labels)):
        assert empty.count() == 0 and empty.collect() == []
    for whole in (drop_leaking(docs, items), keep_good_documents(docs, labels), score_quality(docs, labels), score_toxicity(docs, labels)):
        assert len(whole.collect()) == 14
