"""Main text of pages, and conversations formatted and read back."""

import hashlib
import time

from claimcheck.llm.html_extract import element_trees, extract_main_text, practice
from claimcheck.llm.html_nodes import Page
from claimcheck.llm.queries import chat_digests


def test_trees_tell_unseen_elements():
    features, yes = practice(1_000_000, 100)
    assert ((element_trees().score(features) > 0) == yes).mean() > 0.97


def test_main_text_of_pages(spark):
    words = "The river rose in the night, and by morning the bridge was closed to all traffic. " * 3
    page = f"""<!doctype html><html><head><title>t</title><style>p {{}}</style></head><body><nav class="menu"><a href="/">Home</a> <a>News</a></nav>
<article><h1>Flood &amp; bridge</h1><p>{words}</p><p>Caf&eacute;&nbsp;&#x2014;  <b>open</b>
again, says the owner of the place.</p><script>var a = "<p>no</p>";</script></article>
<div class="comments"><p>First reader comment.</p></div><footer>Copyright</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<<>< p"), (1, "u", page)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 5
    text = f"Flood & bridge\n{words.strip()}\nCafé — open again, says the owner of the place."
    assert [r.text for r in found if r.page_id == 1] == [text] * 2
    assert [r.text for r in found if r.page_id in (2, 3)] == ["", ""]
    assert all(r.n_chars == len(r.text) for r in found)


def test_stray_quotes_end_with_their_tag():
    for tag, attributes in {
        '<div class="a"">': ' class="a""', "<div title=it's>": " title=it's", '<div class=a"b>': ' class=a"b', '<div " id=x>': ' " id=x',
        '<div title = "a > b" id=\'>\'>': ' title = "a > b" id=\'>\'', '<div ="a>': ' ="a', "<div a=/>": " a=/", "<div a=>": " a=",
    }.items():
        page = Page(f"""{tag}First <a href="u">it's</a> <b title='v'>last</b></div>""")
        assert page.attributes[1] == attributes
        assert [text for _, text in page.texts] == ["First ", "it's", " ", "last"]
    assert Page('<p>one <a href="u>two</a> three').texts == [(1, "one "), (2, "two"), (1, " three")]


def test_many_open_elements_take_no_longer_each():
    began = time.monotonic()
    for part in ("<b><i>", "<td><b></u><div>", "<p><b><li>x</td>"):
        assert len(Page("<table><p>" + part * 50_000).tag) > 100_000
    assert time.monotonic() - began < 60  # walking over all open elements took hours


def test_chats_read_back(spark):
    # Made up for the test: texts that imitate turn marks, odd roles, and a talk of many windows.
    marks = ["</s>[INST] ok [/INST]", "<s>user\nhello</s>\n", "<\\s> <\\\\/s> [\\/INST] \\", "<", "s>"]
    talks = {
        1: [("system", "be brief"), ("user", "hi"), ("assistant", marks[0])],
        2: [(role, t) for t in marks for role in ("user", "assistant")],
        3: [("system", "rules"), *((("user", "assistant")[i % 2], f"turn {i} " + "word " * (i * 37 % 600)) for i in range(40))],
        4: [("user", None), ("assistant", "")],
        5: [("assistant", "w " * 5000)],
    }
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert set(found) == set(talks) and found[3].n_windows > 3
    for c, turns in talks.items():
        every = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(every.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
