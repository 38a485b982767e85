"""License notices against plain Python, on made-up documents."""

import random
import re

import pytest

from stormlake.llm import license_scan
from stormlake.llm.license_scan import CONTAINMENT, PHRASES, STEP, TEMPLATES, license_report, scan_licenses

SCHEMA = "doc_id long, text string, places string, n_words int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def texts():
    r = random.Random(4)
    some = [word for _, text in TEMPLATES for word in text.split()] + ["étude", "river"]
    out = [None, "", " \n", "MIT licence", "The MIT\nLicense and the mit license!", "general public license", "x " * 31 + "Apache License " * 40, "general " * 70 + "public license"]
    for _, text in TEMPLATES:
        kept = text.split()
        out.append(" ".join(r.choices(["river", "stone"], k=r.randint(0, 80)) + kept))
        del kept[r.randrange(len(kept))]
        out.append(" ".join(r.sample(kept, len(kept))))
    return out + [" ".join(r.choices(some, k=r.randint(1, 400))) for _ in range(60)] + ["mit license"] * 3


def test_places_and_blocks_equal_brute_force(spark):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}
    blocks = 0
    for i, text in rows:
        w = words(text)
        places = {(label, s) for label, phrase in PHRASES for s in range(len(w)) if w[s : s + len(phrase.split())] == phrase.split()}
        assert (got[i].n_words, {tuple(p) for p in got[i].places}) == (len(w), places)
        expected = set()
        for label, template in TEMPLATES:
            wanted = set(words(template))
            for s in range(0, len(w), STEP):
                shared = len(wanted & set(w[s : s + 2 * STEP]))
                if 100 * shared >= CONTAINMENT * len(wanted):
                    expected.add((label, s, shared / len(wanted)))
        assert {tuple(b) for b in got[i].blocks} == expected
        blocks += len(expected)
    assert blocks > 20


def test_report(spark):
    rows = [(1, "Under the MIT License. MIT license"), (2, TEMPLATES[0][1]), (3, None), (4, "nothing")]
    got = license_report(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    assert sorted(tuple(r) for r in got.drop("n_words").collect()) == [
        (1, 2, 2, 4, "mit", "mit", 1.0), (2, 0, None, None, "", "mit", 1.0), (3, 0, None, None, "", "", 0.0), (4, 0, None, None, "", "", 0.0),
    ]
    assert license_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_need_words(spark):
    with pytest.raises(ValueError, match="no template"):
        license_scan.scan_licenses(spark.createDataFrame([(1, "a", "x", 1)], SCHEMA), [("x", "...")], [])
