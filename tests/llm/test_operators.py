"""Corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stormlake.llm import byte_bpe, decontamination, exact_dedup, passage_dedup, sharding, token_files, toxicity, url_filter, warc

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, kept string, root int"


def texts():
    r = random.Random(5)
    say = lambda n: " ".join("".join(r.choices(["th", "er", "on", "É", "a"], k=r.randint(1, 5))) for _ in range(n))
    long, passage = say(400), say(60)
    changed = long.split()
    changed[200] = "other"
    return [long, " ".join(changed), long.replace(" ", "\n\t"), None, "", "  \n", "Ein", "ein", "It's  12½ — ok…. x", passage + " " + say(30), say(20) + " " + passage, say(3000), "a" * 3000, *[say(40) for _ in range(12)], long]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns named as some that operators use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def plain(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def words(text, fold=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}) if fold else text)


def test_bpe_equals_tiktoken_and_decodes(docs, rows):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, RANKS)
    assert plain(encoded, "doc_id", "tokens") == [(i, coder.encode_ordinary(t or "")) for i, t in rows]
    assert [(i, bytes(b)) for i, b in plain(byte_bpe.decode_documents(encoded, RANKS), "doc_id", "decoded")] == [(i, (t or "").encode()) for i, t in rows]


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=1)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.insert(key, i)
    assert all(key in index for key in keys)
    assert all(index.delete(key) for key in keys[::2]) and not index.delete(keys[0])
    assert [key in index for key in keys] == [i % 2 == 1 for i in range(3000)]


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = sorted((i, min(g), len(g), i == min(g)) for g in groups.values() for i in g)
    assert plain(exact_dedup.text_groups(docs), "doc_id", "keep_id", "group_size", "kept") == expected
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns and plain(left, "doc_id") == sorted((min(g),) for g in groups.values())


def test_token_files(docs, rows, scratch):
    tokenizer, start, expected = Tokenizer.from_file(WORDS), 0, []
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    files = token_files.write_token_files(docs, f"{scratch}/ids", WORDS).checkpoint()
    assert plain(token_files.summarize_token_files(files), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_contamination(spark, docs, rows):
    items = [(1, " ".join(words(rows[0][1])[50:75])), (10, "EIN"), (2, None), (3, " ".join(words(rows[11][1])[-12:])), (4, "nowhere to be found")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for i, t in items:
        w = find(t)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[s : s + 10])].add(str(i))
    expected = []
    for i, t in rows:
        w, hit, found = find(t), set(), set()
        for window, of in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found |= of
        expected.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert plain(got, *got.columns) == expected


def test_repeated_passages(docs, rows):
    first, expected = {}, []
    for i, t in rows:
        w = words(t)
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s : s + 50]), i)
        gone = {p for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < i for p in range(s, s + 50)}
        left = " ".join(x for p, x in enumerate(w) if p not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    got = passage_dedup.passage_report(docs)
    assert plain(got, *got.columns) == expected


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'the same' ELSE repeat('é', int(id % 90)) END AS text")
    got = sharding.shard_documents(rows, 5).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == 3000 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_urls(spark):
    urls = ["HTTP://A.Example.NET/en/x?q", "http://example.net/de/", "http://b.org/fr/1#t", "https://example.com/de/", "http://notexample.com", "nothing", None]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert plain(got, "page_id", "host", "path", "rule")[:5] == [
        (0, "a.example.net", "/en/x", "example.net/en/"), (1, "example.net", "/de/", "net/"), (2, "b.org", "/fr/1", "org/fr/"), (3, "example.com", "/de/", "example.com/de/"), (4, "notexample.com", "", None),
    ]


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/ b\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", "z" * 300_000)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc").checkpoint()
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert (got[3].record_type, got[3].refers_to, bytes(got[1].payload).decode()) == ("revisit", 1, "<p>é</p>")


def test_toxic_documents_are_found_on_held_out_rows(spark):
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(["house", "tree", "river", "cloud", "stone"], k=40) + (["wretchling"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).where("held_out").collect()
    assert got and sum(x.predicted == (x.doc_id % 5 == 0) for x in got) > 0.95 * len(got)


def test_pipeline_judges_every_row(spark, scratch):
    r = random.Random(3)
    say = lambda *more: " ".join(r.choices(["house", "tree", "river", "cloud", "stone", "field", "light"], k=40) + list(more))
    # Made-up documents; a made-up word stands for toxic language.
    rows = [(i, say(*["wretchling"] * (i % 5 == 0))) for i in range(600)]
    passage = say()
    clean = [(7001, say()), (7001, say()), (None, say()), (None, say())]
    bad = [(7001, say("wretchling")), (None, say("wretchling")), (None, clean[2][1]), (None, say() + " " + passage)]
    # Columns with names that the pipeline or its operators use inside.
    named = ["row", "row_key", "given_doc_id", "key1", "score", "root"]
    for name, table, schema in (
        ("documents", [(*row, *named) for row in rows + clean + bad], ", ".join(["doc_id long", "text string", *(f"{c} string" for c in named)])),
        ("labels", [(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int"),
        ("benchmark", [(1, passage)], "item_id long, text string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns and left.first()[2:] == tuple(named)
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "tokens"]
    kept = {(i, bytes(b).decode()) for i, b in byte_bpe.decode_documents(got, RANKS).select("doc_id", "decoded").collect()}
    assert set(clean) <= kept
    assert not kept & set(bad) - set(clean)
    assert got.where("doc_id IS NULL").count() == 2


def test_short_benchmark_items_count(spark):
    # Made-up documents and a made-up question of two words.
    docs = spark.createDataFrame([(1, "a Short  answer indeed"), (2, "an answer, short"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "short answer")], "item_id long, text string")
    assert plain(decontamination.drop_contaminated(docs, benchmark), "doc_id") == [(2,), (3,)]
    assert plain(decontamination.contamination(docs, benchmark).where("NOT contaminated"), "doc_id") == [(2,), (3,)]


def test_pipeline_of_empty_tables(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_encoding_takes_a_few_texts_at_a_time():
    r = random.Random(8)
    # Made-up words; every byte is a token of its own.
    texts = [" ".join(f"{r.randrange(1 << 30):x}" for _ in range(1000)) for _ in range(400)]
    ranks = SimpleNamespace(value=b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))
    batch = pa.record_batch({"doc_id": range(400), "text": texts})
    tracemalloc.start()
    sizes = []
    for part in byte_bpe._encode(iter([batch]), ranks, byte_bpe.PATTERN, keep_pieces=False):
        sizes += [len(ids) for ids in part["tokens"]]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [len(text) for text in texts]
    assert peak < 80 << 20
