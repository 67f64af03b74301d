"""License scan against a plain search of the words."""

import random
import re

import numpy as np

from pulsecube.llm.license_scan import PHRASES, Notice, known_notices, scan_licenses
from pulsecube.llm.words import BLOCK, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text):
    words = words_of(text)
    places = [(at, label) for label, phrase in PHRASES for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["MIT", "license", "Licence", "apache", "general", "public", "license", "GNU", "é", "MIT-License", "x9"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "mit", "license", "mit license " * 3000, "МIT license", "mit\x00license", "mit_license2"]
    rows = list(enumerate(texts)) + [(None, "apache license"), (7, texts[7]), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, 0, "n") for i, t in rows], "doc_id long, text string, n_words int, runs string")
    found = [tuple(row)[:6] for row in scan_licenses(docs).collect()]
    assert sorted(found, key=str) == sorted(((i, *plain_places(text)) for i, text in rows), key=str)


def test_notices_are_found_with_changed_words_and_not_in_other_texts(spark):
    notices = known_notices()
    longest = max(notices, key=lambda n: len(n.text))
    words = longest.text.split()
    changed = " ".join(words[:30] + ["also"] + words[30:60] + words[61:])  # one word added, one left out
    texts = ["before " * 50 + changed + " after" * 50, " ".join(sorted(words)), " ".join(words[:20]), "plain words of a story",
             "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row["doc_id"]: row for row in scan_licenses(docs).collect()}
    assert [found[i]["labels"] for i in range(5)] == [longest.label, "", "", "", "cc-by-nc-4.0"]
    assert found[0]["score"] > 0.9 and found[4]["score"] == 1 and found[3]["score"] == 0
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_every_notice_finds_itself(spark):
    notices = known_notices()
    docs = spark.createDataFrame([(i, n.text) for i, n in enumerate(notices)], "doc_id int, text string")
    found = {row["doc_id"]: row["labels"].split(",") for row in scan_licenses(docs).collect()}
    assert all(notice.label in found[i] for i, notice in enumerate(notices))


def test_no_documents_and_own_notices(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty).count() == 0
    docs = spark.createDataFrame([(1, "all rights are reserved by the house of words")], "doc_id long, text string")
    row = scan_licenses(docs, [Notice("house", "rights are reserved by the house")]).first()
    assert (row["labels"], row["n_base"], row["score"]) == ("house", 0, 1.0)


def test_word_hashes_do_not_depend_on_blocks():
    separators = np.isin(np.arange(256), [32])
    long = "y" * (2 * BLOCK + 5)
    text = " ".join(["ab", "x" * (BLOCK - 4), "Cd", "e", long, "é" * BLOCK, "ab"])
    for shift in range(4):
        found = word_hashes(" " * shift + text, separators)
        alone = [int(word_hashes(word, separators)[0]) for word in text.split()]
        assert found.tolist() == alone and len(set(alone)) == 6
    exact = "z" * BLOCK
    assert word_hashes(exact, separators).tolist() == word_hashes(f" {exact} ", separators).tolist()
    assert len(word_hashes(exact, separators)) == 1 and not len(word_hashes(None, separators))
