"""Personal data in small texts. All names, numbers and addresses are made up for the test."""

import re

import numpy as np
import pytest

from basketlens.llm.personaldata import find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def _plain_spans(text):
    spans = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def _card(rng):
    digits = "".join(rng.choice(list("0123456789"), 15))
    return next(digits + str(c) for c in range(10) if _luhn(digits + str(c)))


def _spans(df):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if not s.learned] for r in df.collect()}


def test_plain_forms_equal_a_search_with_the_textbook_patterns(spark):
    rng = np.random.default_rng(3)
    bits = ["a@b.com", "_x@d.ee", "a.b-c@x", "@", ".", "1.2.3.4", "999.1.1.1", "001.002.3.255", "+44 (0)20 7946-0123", "+1", "é", "😀", " ", "-", "\n", "5", "word"]
    texts = [None, "", "a@b.com_x@d.ee", "1.2.3.4.5.6.7.8", "x" * 3000, "7" * 3000, "a." * 1500, "+1" + "." * 3000]
    for _ in range(300):
        parts = [str(rng.choice(bits)) if rng.random() < 0.8 else _card(rng) for _ in range(rng.integers(1, 9))]
        parts = [" ".join(re.findall(".{1,4}", p)) if p.isdigit() and rng.random() < 0.5 else p for p in parts]
        texts.append("".join(p + str(rng.choice(["", " "])) for p in parts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = _spans(find_personal_data(docs.repartition(4)))
    for i, text in enumerate(texts):
        assert found[i] == _plain_spans(text), text


def test_long_texts_without_an_identifier_take_no_longer(spark):
    texts = [part * 500_000 for part in ("x", "7", "a.", "+", "+1", "é@")]
    found = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: len(r.spans) for r in found.collect()} == dict.fromkeys(range(6), 0)


@pytest.fixture(scope="module")
def letters(spark):
    """Signatures with well-formed phone numbers, some without a country, and such numbers in other places."""
    rows = [(i, f"Many thanks, please phone me on +44 20 7946 {i:04d} today") for i in range(60)]
    rows += [(100, "Many thanks, please phone me on 020 7946 0999 today"), (101, "We sold 020 7946 0999 pens"), (102, "phone me on Tuesday 3")]
    # Ever new identifiers in a second pattern are learned through the ones that the first pattern gives away.
    rows += [(200 + i, f"phone me on 0171 555 {i:04d} today") for i in range(9)] + [(300 + i, f"my desk number 0171 555 {i:04d}") for i in range(9)]
    rows += [(400, "my desk number 0181 555 0000"), (500, None), (500, None), (501, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_patterns_give_unusual_forms_away(letters):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.learned] for r in find_personal_data(letters).collect()}
    assert found[100] == [("phone", 32, 45)] and found[200] == [("phone", 12, 25)] and found[400] == [("phone", 15, 28)]
    assert all(found[i] == [] for i in (0, 101, 102, 500, 501))


def test_copies_prove_nothing(spark):
    rows = [(i, "please ring +44 20 7946 0001") for i in range(50)] + [(99, "please ring 555 0102 33")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == 51 and found.selectExpr("inline(spans)").filter("learned").count() == 0


def test_no_rows(letters):
    assert find_personal_data(letters.limit(0)).count() == 0
