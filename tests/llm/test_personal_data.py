import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import personal_data as p

# All names, numbers and addresses here are made up for the tests.
ODD = [None, "", "@", "a@b", "a@b.c", "x a@b.c@d.e. f@g.h", "é1.2.3.4 1.2.3.4.5 256.1.1.1 0001.2.3.4", "+1 (269) 555-3296 4524132264652876",
       "4111 1111 1111 1111", "4111-1111-1111-1112", "12345", "+123456789", "+12 (3", "日本 +44 20 7946 0958, a_b@c-d.co.uk",
       "mail me: jo [at] mail.example [dot] com", "9" * 5000, "u@" * 3000]


def by_hand(text):
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in m[0] if d.isdigit()]
            luhn = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": max(map(int, m[0].split("."))) <= 255 if kind == "ip" else 0,
                    "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), len(found), f"{kind}:{m.start()}:{m.end()}"))
    return [x for *_, x in sorted(found)]


def test_strict_spans_match_the_plain_patterns(spark, sf_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    for text in texts:
        assert [f"{kind}:{start}:{end}" for kind, start, end, strict in p.candidates(text or "") if strict] == by_hand(text)


def test_reliabilities_of_known_labelers_are_found():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    cast = np.array([np.where(rng.random(len(truth)) < right, truth, ~truth) * 2 - 1 for right in (0.9, 0.85, 0.6, 0.55)]).T
    label = p.estimate_labels(cast, np.ones(len(truth)))
    assert np.mean((label > 0.5) == truth) > 0.89 and label.mean() == pytest.approx(0.4, abs=0.05)


def test_whole_table_and_added_spans(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in p.document_personal_data(spark, sf_dir).collect():
        base = by_hand(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(filter(None, r.spans.split(",")))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)


def test_numbers_run_together_are_added_and_masked(spark, sf_dir):
    model = p.train_classifier(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, spans string")
    rows = docs.select("doc_id", "text", p.personal_spans(F.col("text"), model).alias("found"),
                       p.mask_spans(F.col("text"), model).alias("masked")).orderBy("doc_id").collect()
    assert [(s.kind, s.start, s.end, s.strict) for s in rows[7].found] == [("phone", 0, 17, False), ("card", 18, 34, False)]
    assert rows[7].masked == "<phone> <card>" and rows[0].masked is None and rows[10].masked == "12345"
    assert p.train_classifier(docs.limit(0)).find("4524132264652876 12") == []


def test_leading_zeros_of_an_address_do_not_count():
    from callscope.llm.personal_data import CHECKS
    assert CHECKS["ip"]("000000001.2.3.4") and CHECKS["ip"]("0000000000.0.0.255")
    assert not CHECKS["ip"]("000000256.2.3.4") and not CHECKS["ip"]("1.2.3." + "9" * 10_000)


def test_names_and_places_are_masked(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = {"Yesterday Anna Schmidt called about the parcel.": "Yesterday <name> called about the parcel.",
             "Dear Priya Sharma, thank you": "Dear <name>, thank you",
             "She lives in New York with a cat": "She lives in <place> with a cat",
             "Paris is a city": "Paris is a city", "under the Apache License": "under the Apache License",
             "the David Award of Berlin": "the David Award of Berlin", "Dear Zorb Quux": "Dear Zorb Quux"}
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    mask = lambda model: [r[0] for r in rows.orderBy("i").select(p.mask_spans(F.col("text"), model)).collect()]
    for corpus in (docs, docs.limit(0)):
        assert mask(p.train_classifier(corpus)) == list(texts.values())
    own = p.Gazetteer(frozenset({"Zorb"}), frozenset())
    assert mask(p.train_classifier(docs, own))[1:] == [*list(texts)[1:-1], "Dear <name>"]


def test_added_spans_overlap_nothing():
    text = " ".join([*filter(None, ODD[:15]), "Dear Anna +1 (269) 555-3296 4524132264652876 Maria jo@mail.example"])
    spans = sorted((start, end) for _, start, end, strict in p.candidates(text) if not strict)
    assert spans and all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))
    firm = [(start, end) for _, start, end, strict in p.candidates(text) if strict]
    assert not any(a < end and start < b for a, b in spans for start, end in firm)


@pytest.mark.parametrize("text", ["a" * 400_000 + "@ b@" + "c" * 400_000, "4524-1326-4652-2870\n" * 80_000, "9" * 400_000,
                                  "a" * 400_000 + " (at) x", "Anna " * 80_000])
def test_long_texts_take_time_in_proportion(text):
    model = p.SpanClassifier(np.zeros(65), np.zeros(49))
    started = time.process_time()
    model.find(text)
    assert time.process_time() - started < 2
