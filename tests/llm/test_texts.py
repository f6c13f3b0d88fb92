"""Benchmark passages, token ids, archives and page texts against plain versions and round trips."""

import hashlib
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import bpe, decontaminate, html_text, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def plain_hits(texts, items, size):
    split = lambda x: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    windows = {}
    for i, item in items:
        found = split(item)
        n = min(size, len(found))
        for k in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[k : k + n]), set()).add(i)
    for text in texts:
        found, hit, named = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= ids
        yield len(found), len(hit), sorted(str(x) for x in named if x is not None)


def test_benchmark_hits(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "Über", "a1", "x", "yes", "no"])
    items = [(i, " ".join(word() for _ in range(12))) for i in range(12)]
    items += [(20, "Short one"), (21, "lonely"), (22, None), (23, "..."), (None, "without any id here"), (0, items[0][1])]
    texts = [None, "", "?!", "a LONELY word", "short, one", "short two one", "is it without any id here"]
    for i in range(20):
        texts.append(" ".join(word() for _ in range(30)) + " — " + items[i % 12][1].replace(" ", "\n") + " " + word())
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    for size in (4, 10):
        found = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), window=size).collect()
        assert {x.id: (x.n_words, x.n_hit, x["items"]) for x in found} == dict(enumerate(plain_hits(texts, items, size)))
    left = decontaminate.without_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == docs.columns
    assert {x.doc_id for x in left.collect()} == {i for i, (_, n, _) in enumerate(plain_hits(texts, items, 10)) if not n}


def test_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(x.n_words, x.n_hit) for x in decontaminate.benchmark_hits(docs, none).collect()] == [(2, 0)]
    assert decontaminate.benchmark_hits(docs.limit(0), none).count() == 0


def test_token_ids_equal_the_library(spark):
    rng = random.Random(2)
    letters = "aAbBßΣσéÉ \n\t\x1c'srtvemld12²!?._<|>がก😀‍"
    texts = [None, "", " ", "it's we'LL", "a" * 3000, "!?" * 500, "<|endoftext|>a <|ENDOFTEXT|>"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    library = Tokenizer.from_file(VOCABULARY)
    found = bpe.decode_ids(bpe.encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    assert sorted(map(str, found)) == sorted(map(str, bpe.encode_texts(docs, VOCABULARY, decoded=True).collect()))
    for x in found:
        expected = library.encode(texts[x.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(x.ids, "<u4").tolist() == expected
        assert x.n_tokens == len(expected)
        assert x.decoded == library.decode(expected, skip_special_tokens=False)


def test_corpus_tokens_are_decoded(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, "")], "doc_id long, text string")
    vocabulary = bpe.Vocabulary.read(VOCABULARY)
    for x in corpus_pipeline.encode(spark, docs, "").collect():
        decoded = bpe.decode(vocabulary, np.frombuffer(x.ids, "<u4"))
        assert x.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert decoded.replace(" ", "").replace("</w>", " ").strip() == {1: "two words", 2: ""}[x.doc_id]


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "u", long), (5, "v", long), (5, "v", long), (None, None, long), (2, "u", None), (3, "u", ""), (4, "line\nbreak", "short"), (6, "u", "short")]
    pages = spark.createDataFrame([(*x, "d") for x in rows], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(pages)
    found = sorted((str(x.id), x.payload_bytes, x.payload_digest, x.record_type, x.refers_to) for x in warc.read_archives(archives).collect())
    size, digest = len(long.encode()), hashlib.sha1(long.encode()).hexdigest()
    assert [x[3:] for x in found if x[2] == digest and x[0] == "5"] in ([("response", None), ("revisit", "5")], [("revisit", "5"), ("response", None)])
    assert [x for x in found if x[0] in ("1", "None")] == [("1", size, digest, "revisit", "5"), ("None", size, digest, "revisit", "5")]
    assert {x[0]: x[1] for x in found if x[3] == "response"} == {"2": 0, "3": 0, "4": 5, "5": size, "6": 5}
    assert warc.write_archives(pages.limit(0)).count() == 0

    records = {}
    for x in archives.collect():
        reader = warc.BundleReader(x.archive)
        records |= {y.record_id: warc.parse_record(reader.record(y.frame, y.offset, y.length)) for y in x.records}
    revisits = [fields for fields, _, _ in records.values() if fields["WARC-Type"] == "revisit"]
    assert revisits and all(records[x["WARC-Refers-To"]][2] == long.encode() for x in revisits)


def test_single_records_are_read_by_frame():
    writer = warc.BundleWriter()
    records = {f"r{i}": os.urandom(100_000) for i in range(9)}
    for name, record in records.items():
        writer.add(name, record)
    archive, places = writer.finish()
    assert len({x["frame"] for x in places}) == 3
    for x in reversed(places):
        assert warc.BundleReader(archive).record(x["frame"], x["offset"], x["length"]) == records[x["record_id"]]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies on this site, please accept them all now</div>
<header><a href="/">Home</a> <a href="/b">Blog</a></header>
<div class="post"><h2>Fish &amp; chips</h2><p>First   part with <a href="x">a link</a>&nbsp;inside.</p><script>var t="</p>";</script>
<aside class="ad">Buy one now</aside><ul><li>one item</li><li>two items</li></ul><p>The end.</p></div>
<div id="comments"><p>I liked this very much indeed, thank you for writing it all down</p><p>Me too, so much</p></div><footer>Imprint</footer></body></html>"""


def test_page_texts(spark):
    plain = PAGE.replace('<div class="post">', "<article>").replace("</p></div>\n<div id", "</p></article>\n<div id")
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, plain, "old"), (3, None, "old"), (4, "", "old"), (5, "no markup <here", "old"), (5, "<p>cut off <b", "old")], "page_id long, html string, text string")
    text = "Fish & chips\nFirst part with a link inside.\none item\ntwo items\nThe end."
    found = [(x.page_id, x.text) for x in html_text.extract_text(pages).collect()]
    assert found == [(1, text), (2, text), (3, ""), (4, ""), (5, "no markup"), (5, "cut off")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_end_tags_left_out():
    body = "<p>The article has several words.</p><p>It ends here.</p>"
    text = "The article has several words.\nIt ends here."
    head = '<html><head><meta charset="utf-8"><title>T</title><style>p{}</style><link href="x">'
    options = '<datalist id="d"><option value="<p>">One<option>Two</datalist>'
    for page in (f"{head}<body>{body}", f"{head}{body}", f"{head}</head><body>{body}", f"{options}{body}", f"<button>{body}", f"{body}<script>var a = 1"):
        assert html_text.main_text(page, {}) == text
    assert html_text.main_text(f"{head}Only text", {}) == "Only text"


def test_all_of_an_article_stays():
    words = "<p>The article has several words.</p><p>They go on for a while in here.</p>"
    text = "The article has several words.\nThey go on for a while in here."
    menu, side = '<nav><a href="/">Home</a></nav>', '<div class="sidebar"><p>Words of the side column</p></div>'
    for page in (
        f'<body class="single-post right-sidebar">{menu}<article>{words}</article>{side}</body>',
        f'<body class="right-sidebar"><div id="comments-open"><main class="with-menu">{words}</main></div>{side}</body>',
        f'<article class="post category-social">{words}</article><section id="comments"><article class="comment"><p>{"First! " * 50}</p></article></section>',
        f'<body class="right-sidebar">{menu}{words}</body>',
    ):
        assert html_text.main_text(page, {}) == text
    assert html_text.main_text(f'{menu}<article><h1><a href="/x">A heading that is a link</a></h1>{words}</article>', {}) == f"A heading that is a link\n{text}"
    assert html_text.main_text(f'<article>{words}<p><a href="/x">Read the whole report</a></p></article>{side}', {}) == f"{text}\nRead the whole report"
    assert html_text.main_text(f"<article>{words}<ul><li>one</li><li>two</li></ul></article>{side}", {}) == f"{text}\none\ntwo"


def test_rare_section_names_count(spark):
    labelled = '<div class="zq{0}"><p>Words of a side column that stand outside of the article on page {0}</p></div><article><p>Text of the article</p></article>'
    plain = '<div class="zq{0}"><p>Some side column</p></div><div><p>The page itself has this much longer text</p></div>'
    rows = [(i, labelled.format(i)) for i in range(6)] + [(10 + i, plain.format(i)) for i in range(6)] + [(10, plain.format(0)), (20, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    for most in (0, 2, 100):
        found = sorted((x.page_id, x.text) for x in html_text.extract_text(pages, most=most).collect())
        assert found == sorted((i, "" if i == 20 else "Text of the article" if i < 10 else "The page itself has this much longer text") for i, _ in rows)
