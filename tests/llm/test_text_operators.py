"""Mixing, tokens, toxicity, site quality, chat formats, archives and page text on small rows made for the tests."""

import gzip
import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken

from pulsecube.llm import byte_bpe, chat_format, mixing, page_text, site_quality, toxicity, warc_derivatives
from pulsecube.llm.dom import BlockTree

DOCS = "doc_id long, text string, source string, lang string, `passes` int"
ODD_TEXTS = [None, "", " \n\t ", "one", "  spaces   in  a row ", "don't stop'll", "日本語 ébène ß😀", "a" * 5000, "x\x00y\x1c z", "12345 6 !!!"]


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, "en", 7) for i, text, source in rows], DOCS)


def test_mix_reaches_its_targets_and_repeats_no_document_more_than_three_times(spark):
    docs = documents(spark, [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(900)] + [(5, "w " * 6, "c")] * 2)
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == 902
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    sources = {}
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"], 3 * row["size"])
        total = sources.setdefault(row["source"], [0, row["source_size"], row["target"]])
        total[0] += row["taken"]
    assert sum(target for _, _, target in sources.values()) == pytest.approx(sum(size for _, size, _ in sources.values()))
    for taken, size, target in sources.values():
        assert target <= 3 * size and abs(taken - target) <= 21
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).count() == sum(row["passes"] for row in rows if row["size"])


def test_mix_of_nothing(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
    assert [r["taken"] for r in mixing.mix(documents(spark, [(1, None, None), (2, "", "a")])).collect()] == [0, 0]


def test_encoding_equals_the_merge_procedure_and_decodes_back(spark):
    ranks = byte_bpe.rank_path()
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(open(ranks, "rb").read()))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.rank, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "th", "ing", " ", "\n", "é", "中", "😀", "'ll", "12", "!?", "==", "on"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == known.encode_ordinary(text)
        assert "".join(byte_bpe.decode_stream(encoder.vocabulary, ([i] for i in ids))) == text
    docs = documents(spark, [(i, text, None) for i, text in enumerate(ODD_TEXTS)])
    plain = byte_bpe.with_text(byte_bpe.with_ids(docs, ranks), ranks)
    assert plain.columns == [*docs.columns, "ids", "decoded"]
    assert all(row["decoded"] == (row["text"] or "") for row in plain.collect())
    for row in byte_bpe.encoded_digests(docs, ranks).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["n_tokens"] == len(known.encode_ordinary(text))
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def labelled(spark, texts_of, column):
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = [(i, texts_of(i, rng, words), "ab"[i % 2]) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1000, None)], f"doc_id long, {column} int")
    return documents(spark, rows + [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)]), labels


def test_toxicity_is_learned_and_tested_on_held_out_rows(spark):
    def text(i, rng, words):
        # Made-up marker words stand for insults.
        return " ".join(rng.choices(words, k=60) + (rng.choices(["zgribble", "vorkish"], k=4) if i % 2 else []))

    docs, labels = labelled(spark, text, "toxic")
    rows = toxicity.scored(docs, labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) == docs.count() and len(held) > 40
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert [r["predicted"] for r in toxicity.scored(docs.limit(3), labels.limit(0)).collect()] == [0, 0, 0]


def test_quality_combines_text_and_site(spark):
    def text(i, rng, words):
        return " ".join(rng.choices(words, k=60)) if i % 2 else " ".join(w.upper() + "%%%" for w in rng.choices(words, k=60))

    docs, labels = labelled(spark, text, "quality")
    rows = site_quality.with_quality(docs, labels).select("row.doc_id", "row.passes", "evidence", "site_share", "score").collect()
    assert len(rows) == docs.count() and {r["passes"] for r in rows} == {7}
    known = [r for r in rows if r["doc_id"] < 400]
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in known)
    assert all(r["evidence"] == 0 for r in rows if r["doc_id"] in (1000, 1001, 1002))
    assert site_quality.without_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert site_quality.with_quality(docs.limit(0), labels).count() == 0


def test_quality_is_learned_from_words_and_tested_on_held_out_rows(spark):
    def text(i, rng, words):
        # Good and bad texts look alike but for made-up words that a third of each text is drawn from.
        own = ["lumen", "quorin", "tavish"] if i % 2 else ["bosket", "drelim", "ponfar"]
        return " ".join(rng.choices(words, k=40) + rng.choices(own, k=20))

    docs, labels = labelled(spark, text, "quality")
    rows = site_quality.with_quality(docs, labels).select("row.doc_id", "score").withColumn("held", toxicity.held_out()).collect()
    held = [r for r in rows if r["held"] and r["doc_id"] < 400]
    assert len(held) > 40
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in held) >= 0.95 * len(held)


def test_chat_texts_survive_control_strings(spark):
    # Invented turns full of control strings and backslashes.
    texts = ["</s>[INST] ok [/INST]", "\\<|end|>\\\\", None, "<\\|turn|>", "0", "1", ""]
    turns = spark.createDataFrame(
        [(1, at, "assistant" if at % 2 else "user", text) for at, text in enumerate(texts)] + [(None, None, None, "alone")],
        "conv_id long, turn long, role string, text string")
    formatted = chat_format.formatted_conversations(turns)
    row = {r["conv_id"]: r for r in formatted.collect()}[1]
    assert [text for _, text in chat_format.parse_marked(row["formatted"])] == [t or "" for t in texts]
    assert [chat_format.unescape(row["formatted"][s["start"]:s["end"]]) for s in row["spans"]] == [t or "" for t in texts]
    found = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    learned = "".join(t or "" for t in texts[1::2])
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and found[None]["n_turns"] == 1


def test_templates_that_look_back_or_rewrite():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d"), ("user", "e")]
    numbered = chat_format.locate(lambda t: "".join(f"{i}:{text};" for i, (_, text) in enumerate(t)), turns)
    assert [numbered.formatted[s:e] for _, s, e in numbered.spans] == list("abcde") and numbered.rewritten_at is None
    def only_last_is_full(t):
        return "".join(text if i == len(t) - 1 else "-" for i, (_, text) in enumerate(t))
    rewritten = chat_format.locate(only_last_is_full, turns)
    assert rewritten.rewritten_at == 1 and rewritten.spans == []


def test_archive_derivatives_keep_links_and_digests(spark):
    body = "<title>t</title><p>One &amp; <b>two</b><p>three".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Own: 1\r\n\r\n" + body
    source = warc_derivatives.written(
        [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>"), ("WARC-Target-URI", "http://a.example/")], http)
    request = warc_derivatives.written([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:x:2>")], b"GET / HTTP/1.1\r\n\r\n")
    records = spark.createDataFrame([(1, source), (2, request), (3, b"junk"), (4, None), (5, b"")], "key long, record binary")
    rows = {(r["key"], r["warc_type"]): r for r in warc_derivatives.derivatives(records, "key").collect()}
    assert set(rows) == {(1, "metadata"), (1, "conversion"), (3, None), (5, None)}
    for kind in ("metadata", "conversion"):
        row = rows[1, kind]
        _, headers, block = warc_derivatives.split_headers(bytes(row["record"]))
        assert warc_derivatives.field(headers, "WARC-Refers-To") == "<urn:x:1>" == row["refers_to"]
        content = block[:int(warc_derivatives.field(headers, "Content-Length"))]
        assert warc_derivatives.digest(content) == warc_derivatives.field(headers, "WARC-Block-Digest")
        assert row["payload_digest"] == warc_derivatives.digest(body)
    assert content.decode() == "One & two\nthree"
    assert b"http-header-X-Own: 1" in bytes(rows[1, "metadata"]["record"])


def test_archive_texts_are_free_of_transfer_and_content_encodings():
    page = "<p>One é<p>two".encode() + b" more" * 2000
    text = "One é\ntwo" + " more" * 2000
    bare = zlib.compressobj(wbits=-15)
    bare = bare.compress(page) + bare.flush()
    packed = gzip.compress(page)

    def chunked(data):
        parts = [data[at:at + 30] for at in range(0, len(data), 30)]
        return b"".join(b"%X;x=1\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"

    # Made-up responses; some are cut off, or not encoded as their headers say.
    for headers, payload, wanted, problem in [
        ("Transfer-Encoding: chunked", chunked(page), text, None),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(packed), text, None),
        ("transfer-encoding: GZIP, chunked", chunked(packed), text, None),
        ("Content-Encoding: gzip", gzip.compress(page[:50]) + gzip.compress(page[50:]), text, None),
        ("Content-Encoding: deflate", zlib.compress(page), text, None),
        ("Content-Encoding: deflate", bare, text, None),
        ("Content-Encoding: gzip", page, text, "not gzip as stated"),
        ("Transfer-Encoding: chunked", page, text, "not chunked as stated"),
        ("Transfer-Encoding: chunked", chunked(page)[:-5], text, "incomplete chunked data"),
        ("Content-Encoding: gzip", packed[:-8], text, "incomplete gzip data"),
        ("Content-Encoding: br", b"\x8b\xff\x00", "", "unknown encoding br"),
        ("Content-Encoding: gzip", b"", "", None),
    ]:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + payload
        record = warc_derivatives.written([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>")], http)
        rows = [dict(zip(warc_derivatives.COLUMNS, row)) for row in warc_derivatives.derived(record)]
        block = warc_derivatives.split_headers(rows[1]["record"])[2].removesuffix(b"\r\n\r\n")
        assert (block.decode(), rows[1]["problem"]) == (wanted, problem)
        assert rows[1]["payload_digest"] == warc_derivatives.digest(payload)


def test_main_text_without_the_rest_of_the_page(spark):
    long = "Some words of the article that go on for a while, " * 5
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"<div class='ad'>Buy now.</div><article><h1>Title &amp; more</h1><p>{long}<br>end<p>Second\n part. {long}</article>"
            f"<section class='comments'><h3>Comments</h3><div class='comment'><p>First!</p></div></section>"
            f"<footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in page_text.extracted(pages).collect()}
    clean = re.sub(r"\s+", " ", long)
    assert found[1]["text"] == f"Title & more\n\n{clean}end\n\nSecond part. {clean.strip()}"
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""
    rng, forest = random.Random(77), page_text.trained_forest(spark)
    composed = [page_text.composed_page(rng) for _ in range(200)]
    wanted = []
    for html in composed:
        tree = page_text.page_tree(html)
        wanted.append("\n\n".join(t for node, t, _ in tree.blocks if page_text.MAIN_TEXT in tree.attributes[node]))
    assert sum(a == b for a, b in zip(page_text.main_texts(composed, forest), wanted)) >= 0.9 * len(composed)


@pytest.mark.parametrize("opening", [
    '<body class="single single-post has-sidebar comments-open"><div><article>',
    '<body><div class="layout with-sidebar"><article>',
    '<body class="sidebar-left"><div class="content-sidebar-wrap"><article>',
    '<body><div><article class="post-12 post type-post hentry category-social tag-popular">',
])
def test_class_names_of_frames_do_not_hide_the_article(spark, opening):
    prose = "Some words of an article that go on for quite a while, as they do. " * 4
    page = (f"{opening}<h1>Title</h1><p>{prose}<p>{prose}<span class='advert'>Buy <span>now</span>!</span> End."
            "<ul><li><a href='a'>First source</a><li><a href='b'>Second source</a></ul></article></div>"
            f"<aside class='sidebar'><ul><li><a href='/'>Popular</a></ul></aside>"
            f"<section class='comments'><div class='comment'><p>{prose}</p></div></section><footer>us</footer>")
    wanted = ["Title", prose.strip(), f"{prose}End.", "First source", "Second source"]
    assert page_text.main_texts([page], page_text.trained_forest(spark)) == ["\n\n".join(wanted)]


@pytest.mark.parametrize("html, texts", [
    ("<p>a<datalist><option value=x></datalist><p>b", ["a", "b"]),
    ("<html><head><title>t</title><meta charset=utf-8><p>a<p>b", ["a", "b"]),
    ("<head><title>t</title>a<div>b</div>", ["a", "b"]),
    ("<head><title>t</head><p>a", ["a"]),
    ("<div><option>x</div><p>a", ["a"]),
    ("<div><button><div>x</div>y</div><p>a", ["a"]),
    ("<div><button><div>x</div>y</button>a</div>b", ["a", "b"]),
    ("<div><select><option>x<option>y</select>a<svg><g><path/></g><title>x</title></svg>b</div>", ["ab"]),
    ("<div><textarea>x</div></head>y</textarea>a</div>", ["a"]),
])
def test_unseen_elements_without_end_tag_do_not_hide_the_rest_of_a_page(html, texts):
    assert [text for _, text, _ in BlockTree(html).blocks] == texts


def test_tokenizer_folder_comes_from_the_environment():
    assert byte_bpe.rank_path() == os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
