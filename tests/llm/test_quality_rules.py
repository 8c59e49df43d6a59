import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callscope.llm import quality_rules as q


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


ODD = [None, "", " \n\n ", "a", "a\n", "x\r\nx\r\nx", "one\n one\none\n\none", "é ü 日本 # | <b>", "a b c d e f a b c d e f",
       "a a a a a a a a", "same line\nsame line", "\nsame line\n", " ".join(map(str, range(60))), "long " * 100_000]


def test_counts_match_a_plain_count(sf_dir, spark):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    counts = q.base_counts(pa.array(texts))
    assert list(zip(*(counts[x].tolist() for x in q.COUNTS))) == [by_hand(t) for t in texts]


def test_distance_of_known_histograms():
    p, other = np.array([[1.0, 0, 0], [0.5, 0.5, 0], [0.2, 0.3, 0.5]]), np.array([[0.0, 1, 0], [0.5, 0.5, 0], [0.5, 0.3, 0.2]])
    apart, same, some = q.js_distance(p, other)
    assert apart == pytest.approx(1) and same == 0 and 0 < some < 1


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "x", 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, lang string, row string, kept int")
    rows = sorted(q.judge_texts(docs).collect(), key=lambda r: r.row.doc_id)
    assert [r.row.text for r in rows] == ODD and {r.row.row for r in rows} == {"x"}
    assert [r.base_failed for r in rows] == [n < 10 or 100 * again > 20 * n for n, _, _, _, again in map(by_hand, ODD)]
    assert not any(r.kept for r in rows if r.base_failed)
    assert q.judge_texts(docs.limit(0)).count() == 0


def test_plain_prose_stays_and_decorated_text_goes(spark, sf_dir):
    rows = q.document_quality(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").collect()
    decorated = [r for r in rows if r.n_symbols > 2 * r.n_words and r.n_words >= q.MIN_HISTOGRAM_WORDS]
    plain = [r for r in rows if not r.base_failed and r.n_symbols <= 0.1 * r.n_words and "!!" not in r.text]
    assert decorated and not any(r.kept for r in decorated)
    assert all(r.kept for r in plain)


def test_other_languages_and_tables_go(spark):
    # Made-up texts: random words between the common words of two languages.
    rng = np.random.default_rng(5)
    common = {"en": "the of and to in that is for was with".split(), "de": "der die und das ist nicht mit auf ein sich".split()}

    def prose(lang, n=150):
        return " ".join(str(rng.choice(common[lang])) if rng.random() < 0.3 else f"{rng.choice(list('bcdfg'))}a{'lmnrst'[rng.integers(6)]}o"
                        for _ in range(n))

    table = " | ".join(prose("en", 1) + "xx" for _ in range(100))
    rows = [(lang, prose(lang), True) for lang in common for _ in range(60)]
    rows += [("en", prose("de"), False), ("de", prose("en"), False), ("en", table, False), ("de", table, False)]
    rows += [(None, prose(lang), True) for lang in common for _ in range(5)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string, good boolean")
    judged = q.judge_texts(docs).where("not base_failed").select("row.good", "kept").collect()
    assert sum(not r.good for r in judged) == 4 and all(r.kept == r.good for r in judged)


def test_languages_without_known_words_have_no_limit():
    own, plain = np.zeros(q.N_COMMON), np.zeros((0, q.N_COMMON))
    own[[0, -1]] = 0.02, 0.98
    assert q.word_limit(own, plain)[0] == 1
    own[[0, -1]] = 0.25, 0.75
    assert 0.3 < q.word_limit(own, plain)[0] < 0.4
