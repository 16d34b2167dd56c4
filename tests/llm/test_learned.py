import random
from itertools import product

import numpy as np
import pytest

from starling.llm import licenses, main_text, quality_net
from starling.llm.license_texts import FULL_TEXTS
from starling.llm.page_blocks import labelled_pages, read_blocks


def _prose(pick, n):
    return " ".join("".join(pick.choices("abcdefghiklmnoprstuvw", k=pick.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_network_tells_held_out_documents_apart(spark):
    pick = random.Random(7)
    texts = [_prose(pick, pick.randint(20, 200)) for _ in range(400)]
    texts = [text if k % 2 else text.replace(" ", "&&& ") for k, text in enumerate(texts)] + [None, ""]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, quality int")
    found = quality_net.score_documents(rows, quality_net.fit(rows, labels)).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held) > 50
    assert quality_net.fit(rows, labels.limit(0)).score("text") is not None


def test_training_reads_whole_texts(spark, monkeypatch):
    texts = ["plain words " * 2000 + "&&& " * 50 + "plain words " * 2000, "short"]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts * 10)], "doc_id long, text string")
    seen = []
    monkeypatch.setattr(quality_net, "train", lambda texts, labels: seen.extend(texts))
    quality_net.fit(rows, rows.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    assert set(seen) == set(texts)


def test_gradient_of_a_text_in_parts_equals_its_slope():
    net = quality_net.ByteNet.fresh()
    net.weights += 0.3
    text = "some plain words " * 70000 + "&&& " * 100  # longer than one part
    slope = net.gradient(text, 0)[2][0]
    loss = lambda: -np.log(1 - net.score(text))
    before = loss()
    net.weights[0] += 0.01
    assert slope == pytest.approx((loss() - before) / 0.01, rel=0.05)


def test_field_labels_unseen_pages():
    field = main_text.train(labelled_pages())
    pages = labelled_pages(100, seed=77)
    right = sum(a == b for blocks, labels in pages for a, b in zip(field.decode(blocks), labels))
    assert right >= 0.97 * sum(len(labels) for _, labels in pages)


@pytest.fixture(scope="module")
def field():
    return main_text.usual_field()


def test_field_needs_no_telling_names(field):
    pages = labelled_pages(100, seed=78, renamed=True)
    right = sum(a == b for blocks, labels in pages for a, b in zip(field.decode(blocks), labels))
    assert right >= 0.95 * sum(len(labels) for _, labels in pages)


@pytest.mark.parametrize("frame", ["article", "div"])
@pytest.mark.parametrize(
    "other",
    [
        '<div class="disqus"><div><p>Nice one, thank you!</p></div><div><p>I do not agree at all.</p></div></div>',
        '<div class="responses"><p>Nice one, thank you!</p></div>',
        '<div class="gdpr"><p>We use cookies to make this site better.</p></div>',
        '<div id="bottom">Copyright 2020 The paper.</div>',
    ],
)
def test_parts_with_unknown_names_are_left_out(field, frame, other):
    # The page is made up for this test.
    lines = ["A day in town", "Salt and pepper were sold out before noon, said the grocer.", "The market closed at four, as always, and people went home."]
    article = f"<{frame}><h1>{lines[0]}</h1><p>{lines[1]}</p><p>{lines[2]}</p></{frame}>"
    for body in (article + other, other + article):
        assert main_text.extract(f"<html><body><nav><a href=/>Home</a></nav>{body}</body></html>", field) == "\n".join(lines)


def test_decoding_equals_trying_all_labellings(field):
    for blocks, _ in labelled_pages(60, seed=79):
        blocks = blocks[:9]
        scores, at = field.scores(blocks), range(len(blocks))
        total = lambda labels: sum(scores[k, labels[k]] for k in at) + sum(field.turns[a, b] for a, b in zip(labels, labels[1:]))
        assert total(field.decode(blocks)) == pytest.approx(max(map(total, product((0, 1), repeat=len(blocks)))))


def test_every_form_of_a_line_break_parts_words():
    for tag in ("<br>", "<br/>", "<br />"):
        assert [block.text for block in read_blocks(f"<p>one{tag}two</p>")] == ["one two"]


def test_a_head_may_lack_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><script>var a = 1</script><noscript><img src=x></noscript>"
    for body in ("<body><p>Some text</p></body>", "<p>Some text</p>", "Some text", "<img src=x />Some text", "</head><body>Some text"):
        assert [block.text for block in read_blocks(f"{head}\n{body}</html>")] == ["Some text"]


def test_article_text_of_pages(spark):
    html = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav><!-- x -->"
        "<article><h1>A day in town</h1><p>Salt &amp; pepper\n  were sold <b>out.</b><p>The market closed at four, as always.</article>"
        "<div class='comments'><p>Nice one, thank you!</p></div><footer>&copy; The paper</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, "u", html, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<nav>Home</nav", 5)], "page_id long, url string, html string, text int")
    found = {r.page_id: r for r in main_text.extract_pages(rows).collect()}
    assert found[1].text == "A day in town\nSalt & pepper were sold out.\nThe market closed at four, as always."
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == found[4].text == ""


def test_notices_are_found_wherever_they_stand(docs):
    pick = random.Random(8)
    texts = []
    for name, notice in licenses.NOTICES.items():
        for before in (0, 3, 100, 5000):
            texts.append((name, f"{_prose(pick, before)} {notice.upper()}; {_prose(pick, 50)}"))
    plain = [_prose(pick, 300), None, "", "rights reserved", "licensed under the GNU"]
    rows = licenses.scan_documents(docs([text for _, text in texts] + plain)).orderBy("doc_id").collect()
    assert [[m.name for m in r.licenses] for r in rows] == [[name] for name, _ in texts] + [[]] * len(plain)


def test_usual_wordings_headers_and_full_texts_are_found(docs):
    wordings = {
        "This project is licensed under the MIT License - see the file": ["MIT"],
        "It is licensed under the Apache License 2.0.": ["Apache-2.0"],
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version.": ["GPL-3.0"],
        "distributed under the terms of the GNU GPL v2 or later": ["GPL-2.0"],
        "available under the GNU Lesser General Public Licence, version 2.1": ["LGPL-2.1"],
        "released under the AGPL": ["AGPL"],
        "governed by a BSD-style license that can be found here": ["BSD"],
        "text is available under the Creative Commons Attribution-ShareAlike License 4.0": ["CC-BY-SA-4.0"],
        "under the MIT license and the Apache License (Version 2.0)": ["Apache-2.0", "MIT"],
        "The GPL was written in 1989, and the MIT has a licence too.": [],
    }
    wordings |= {f"Some words first. {text} And some after.": [name] for name, text in FULL_TEXTS.items()}
    rows = licenses.scan_documents(docs(list(wordings))).orderBy("doc_id").collect()
    assert [[m.name for m in r.licenses] for r in rows] == list(wordings.values())


def test_short_wordings_name_one_licence():
    scan = licenses.Scanner(licenses.TEMPLATES).scan
    wordings = {
        "The code is licensed under MIT, see there.": ["MIT"],
        "All texts are published under CC BY 4.0 by the town.": ["CC-BY-4.0"],
        "Photos are available under CC-BY-SA 3.0 only.": ["CC-BY-SA-3.0"],
        "She taught at MIT under a grant.": [],
    }
    assert {text: [name for name, _, _ in scan(text)] for text in wordings} == wordings


def test_every_place_of_a_notice_is_reported():
    scan = licenses.Scanner(licenses.TEMPLATES).scan
    notice, full = "Released under the MIT License.", FULL_TEXTS["ISC"]
    assert scan(f"{notice} One work. {notice} {'word ' * 100} {notice}") == [("MIT", 0, 1.0), ("MIT", 7, 1.0), ("MIT", 112, 1.0)]
    assert [name for name, _, _ in scan(f"{full} {full} more {full}")] == ["ISC"] * 3
