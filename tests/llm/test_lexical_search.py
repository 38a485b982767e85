"""Ranked search against a plain Python version, on made-up documents."""

import math
import random
import re
from collections import Counter

from stormlake.llm import lexical_search
from stormlake.llm.lexical_search import search

SCHEMA = "doc_id long, text string, bag int, rank string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(docs, items, places):
    bags = {i: Counter(words(text)) for i, text in docs if words(text)}
    n, length = len(bags), sum(sum(b.values()) for b in bags.values())
    holders = Counter(word for bag in bags.values() for word in bag)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 50 + 50 * sum(bag.values()) * n // length
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(words(text)) if t in bag)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:places], 1)]
    return sorted(out)


def some_rows():
    r = random.Random(8)
    say = lambda n: " ".join(r.choices(["House", "tree", "rivér", "cloud", "stone", "field", "light", "12"], k=n))
    # Many copies, and texts that differ but count the same.
    docs = [(i, "tree stone tree" if i % 3 == 0 else "stone, TREE tree!" if i % 7 == 0 else say(r.randint(1, 30))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, "tree " * 70_000)]
    items = [(1, "tree stone"), (2, "Cloud cloud rivér"), (3, "unheard"), (4, None), (5, ""), (6, say(40))]
    return docs, items


def test_search_equals_plain_scores(spark):
    docs, items = some_rows()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs + docs[:5]], SCHEMA)
    queries = spark.createDataFrame(items + items[:1] + [(None, "tree")], "item_id long, text string")
    # Repeated documents count twice in the corpus, so only the order of places is compared for them.
    assert sorted(tuple(r) for r in search(table.dropDuplicates(["doc_id"]), queries, 20).collect()) == ranked(docs, items, 20)
    found = search(table, queries, 20).collect()
    assert len({(r.item_id, r.doc_id) for r in found}) == len({(r.item_id, r["rank"]) for r in found}) == len(found)


def test_blocks_of_queries_and_colliding_hashes(spark, monkeypatch):
    docs, items = some_rows()
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 60)
    seeds = []
    plain = lexical_search.F.xxhash64

    def hashed(*columns):
        """The first hash of bags has few values, so classes collide."""
        value = plain(*columns)
        if columns[0] == "bag":
            seeds.append(columns[1])
            return value if len(seeds) % 2 == 0 else value % 3
        return value

    monkeypatch.setattr(lexical_search.F, "xxhash64", hashed)
    got = search(spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(tuple(r) for r in got.collect()) == ranked(docs, items, 5)
    assert len(seeds) > 2


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "tree")], "item_id long, text string")
    assert search(none, items).count() == 0
    assert search(spark.createDataFrame([(1, "tree", 1, "x")], SCHEMA), items.limit(0)).count() == 0
