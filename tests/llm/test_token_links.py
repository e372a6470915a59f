"""Token alignment and link counts against plain loops over all pairs of tokens, with the tokenizers' own files."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from basketlens.llm.tokenlinks import align_tokens, credit_links


def _byte_table():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(c): b for c, b in [*((b, b) for b in plain), *((256 + i, b) for i, b in enumerate(rest))]}


def _tokens(folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table = _byte_table()

    def encode(text):
        if not text:
            return [], []
        first = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        spelled = [b"".join(t for _, t in side) for side in (first, second)]
        return (first, second) if spelled == [(" " + text).encode()] * 2 else ([], [])
    return encode


def _spans(tokens):
    at, spans = 0, []
    for i, t in tokens:
        spans.append((i, at, at + len(t)))
        at += len(t)
    return spans


def _expected(texts):
    encode, rows, documents = _tokens(os.environ["TOKENIZER_DIR"]), [], Counter()
    for text in texts:
        a, b = map(_spans, encode(text))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        documents.update(set(links))
        rows.append((len(a), len(b), len(cuts), links, ";".join("|".join(g) for g in groups)))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(a, b, g, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links), groups)
            for a, b, g, links, groups in rows]


def test_counts_equal_plain_loops(spark):
    rng = np.random.default_rng(6)
    words = "the The  of\n\n naïve ñandú 😀 12345 Straße, don't <|endoftext|> <s> <0x41> \t def f(x): 日本語 internationalisation é ###".split(" ")
    texts = [None, "", " ", "▁", "a▁b", "x\r\n", "same text", "same text", "long " * 300, *(" ".join(rng.choice(words, 30)) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_best string").repartition(5)
    for settings in ({}, {"parts": 3, "records": 50, "fan": 4}):
        found = credit_links(align_tokens(docs, part=40), **settings).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found] == _expected(texts)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert credit_links(align_tokens(none)).count() == 0
    blank = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert [(r.n_links, r.count_sum) for r in credit_links(align_tokens(blank)).collect()] == [(0, 0)] * 2
