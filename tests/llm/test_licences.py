import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from callscope.llm import licences as l


def runs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + l.SHINGLE_WORDS]) for i in range(len(words) - l.SHINGLE_WORDS + 1)]


def by_hand(text):
    """Licences with a notice whose shingles lie within its own length of each other."""
    own, found = runs(text), set()
    for name, notice in l.NOTICES:
        wanted = set(runs(notice))
        version = re.findall(r"[^\W_]+ [0-9]+", " ".join(re.findall(r"[^\W_]+", notice.lower())))
        if any(len(wanted & set(own[i:i + len(wanted)])) >= l.LEAST_CONTAINMENT * len(wanted)
               and all(x in " ".join(w for run in own[i:i + len(wanted)] for w in run) for x in version) for i in range(len(own))):
            found.add(name)
    return found


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = l.document_licences(spark, sf_dir).join(docs, "doc_id").collect()
    assert sum(bool(r.licences) for r in rows) > 10
    for r in rows:
        assert {x.licence for x in r.licences} == by_hand(r.text)


def test_changed_notices_at_every_place():
    groups, rng = l.prepare(l.NOTICES), np.random.default_rng(1)
    for name, notice in l.NOTICES:
        for before in (0, 1, 2, 3, 7, 50):
            words = notice.upper().replace(" ", "  ").split(" ")
            if len(words) > 60:
                words[0] = "changed"
            text = " ".join([*(f"w{i}" for i in rng.integers(0, 9, before)), *words, "after", "it"])
            other, found = l.find_notices(pa.array(["under the general version of a text", text]), groups)
            assert not other and [x[0] for x in found] == [name] and abs(found[0][1] - before) <= 8


def test_bands_reach_the_promised_chance():
    assert all((1 - s) ** l.bands_needed(s) <= l.MISSED for s in (0.3, 0.5, 0.8))


def test_odd_rows(spark):
    texts = [None, "", "x", "Released under the MIT License", "a b c d e " * 60_000, "é " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences string")
    found = [r[0] for r in docs.orderBy("doc_id").select(l.licences(F.col("text"))).collect()]
    assert [len(x) for x in found] == [0, 0, 0, 1, 0, 0]
    assert docs.limit(0).select(l.licences(F.col("text"))).count() == 0


def test_versions_and_relatives_are_told_apart():
    later = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation; "
             "either version {} of the License, or (at your option) any later version.")
    texts = {"licensed under the GNU General Public License, version 2": ["GPL-2.0"],
             "licensed under the GNU General Public License, version 7": [],
             later.format("", 2): ["GPL-2.0-or-later"], later.format("Affero ", 3): ["AGPL-3.0-or-later"],
             later.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
             later.format("", 3) + " " + later.format("Affero ", 3): ["AGPL-3.0-or-later", "GPL-3.0-or-later"]}
    found = l.find_notices(pa.array(list(texts)), l.prepare(l.NOTICES))
    assert [[x[0] for x in own] for own in found] == list(texts.values())
