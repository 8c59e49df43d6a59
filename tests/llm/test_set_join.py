import random
import re

from callscope.llm import set_join
from callscope.llm.set_join import link_similar_sets, small_set_limit


def by_hand(rows, size, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    holders = {}
    for i, own in enumerate(sets):
        for x in own:
            holders.setdefault(x, []).append(i)
    for i, own in enumerate(sets):
        near = {}
        for x in own:
            for j in holders[x]:
                near[j] = near.get(j, 0) + 1
        for j, common in near.items():
            if group[i] != group[j] and 100 * common >= percent * (len(own) + len(sets[j]) - common):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted((doc_id, len(own), smallest[g]) for (doc_id, _), own, g in zip(rows, sets, group))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words) + 1)
        kind = rng.randrange(3)
        words[at:at + (kind != 0)] = [] if kind == 1 else [f"new{rng.randrange(10**6)}"]
    return words


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "  "), (3, "one two"), (4, "ONE two"), (5, "one two three"), (6, "É a b c"), (7, "é a b c")]
    for length in [*range(5, 40), 80, 200]:
        base = [f"w{rng.randrange(50)}" for _ in range(length)]
        for copies in range(rng.choice([1, 3, 9])):
            rows.append((100 + len(rows), " ".join(edited(rng, base, rng.randrange(1 + copies // 2 + length // 40)))))
    rows += [(i + 1000, text) for i, text in rows[-5:]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, key string").repartition(4)
    for size, percent in ((4, 85), (2, 80), (1, 60)):
        assert sorted(map(tuple, link_similar_sets(docs, size, percent).collect())) == by_hand(rows, size, percent)


def test_whole_table_and_no_rows(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, set_join.similar_documents(spark, sf_dir).collect())) == by_hand(rows, 4, 85)
    assert link_similar_sets(docs.limit(0)).count() == 0


def test_boundary_grows_with_the_similarity():
    assert small_set_limit(85) == 11
    assert small_set_limit(95) > small_set_limit(85) > small_set_limit(60)


def test_pages_of_one_template_are_not_paired(spark, monkeypatch):
    # Made-up pages: 87 % template; the rest is the page's own, or partly that of a family of four.
    template, compared, compare = " ".join(f"t{i}" for i in range(177)), [], set_join._compared

    def counted(pairs, sets, percent):
        compared.append(pairs.distinct().count())
        return compare(pairs, sets, percent)

    monkeypatch.setattr(set_join, "_compared", counted)
    pages = [(i, " ".join([template, *(f"f{i // 4}-{j}" for j in range(12 * (i % 2))), *(f"p{i}-{j}" for j in range(26 - 12 * (i % 2)))]))
             for i in range(400)]
    pages += [(1000 + i, " ".join([template, *(f"g{i // 4}-{j}" for j in range(26))]) + f" own{i}") for i in range(400)]
    docs = spark.createDataFrame(pages, "doc_id long, text string")
    assert sorted(map(tuple, link_similar_sets(docs, 4, 85).collect())) == by_hand(pages, 4, 85)
    assert sum(compared) < 20 * len(pages)
