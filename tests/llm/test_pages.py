"""Main text of small made-up pages."""

import random

import pytest

from rollcall.llm.pages import page_texts, read_page

ARTICLE = "<article><h1>Title &amp;  more</h1><p>One<br>two <b>bo</b>ld\n text<p>Next</article>"


@pytest.mark.parametrize("html,text", [
    (f"<html><head><title>T</title></head><body><nav>Menu</nav>{ARTICLE}<footer>&copy;</footer>", "Title & more\nOne two bold text\nNext"),
    ("<main><div class='side sidebar'>x</div><div><p>a</p>b</div><form>q</form><script>var t='</p>';</script></main>c", "a\nb"),
    ("<article><header><h1>H</h1>by me</header><p>a<aside>no</aside>b<ul><li>1<li>2</ul><section class='comments'><p>nice</section></article>", "H\na\nb\n1\n2"),
    ("<article><p>a &lt; b &#233; &nbsp; c<!-- no --><![odd[x]]> d</p><td>1</td><td>2</td></article>", "a < b é c d\n1 2"),
    ("<article></article>", ""),
])
def test_article(html, text):
    assert read_page(html) == (text, [])


@pytest.mark.parametrize("html,text", [
    (f"<body><div class='has-sidebar'>{ARTICLE}<div class='sidebar'>x</div></div>", "Title & more\nOne two bold text\nNext"),
    ("<div class='no-sidebar'><main><p>a</main></div>", "a"),
    ("<main class='has-sidebar'><h1>T</h1><div class='with-sidebar'><article>a</article></div></main>", "T\na"),
    ("<form id='page'><nav>m</nav><input><article>a</article><div class='related'><article>more to read</article></div></form>", "a"),
    ("<div id='widget'><article>a<div class='comments'><article>nice</article></div></article></div>", "a"),
    ("<article>a</article><div class='comments'><article>a long comment</article></div>", "a"),
])
def test_wrappers_do_not_hide_the_article(html, text):
    assert read_page(html) == (text, [])


def test_a_teaser_is_not_the_page():
    assert read_page("<div class='sidebar'><article>tea</article></div><p>the page itself") == (None, ["the page itself"])


def test_shared_runs_of_a_host_go_where_no_article_is_marked(spark):
    notice = "<div>we use small files to make this site work</div>"
    pages = [(i, f"http://h.example/{i}", f"{notice}<p>page{i} is the only one that{i} says so about {i} birds</p>", "own") for i in range(5)]
    pages += [(10, "http://other.example/", notice, ""), (11, None, None, ""), (12, "x", "", None), (13, "http://h.example/a", ARTICLE, ""),
              (14, "http://h.example/b", ARTICLE, ""), (15, "http://h.example/9", "<p>" + "long word " * 60_000, "")]
    pages.append(pages[0])
    out = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string").repartition(3))
    assert out.columns == ["page_id", "url", "text"]
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert out.count() == len(pages)
    for i in range(5):
        assert got[i] == f"page{i} is the only one that{i} says so about {i} birds"
    assert got[10] == "we use small files to make this site work" and got[11] == got[12] == ""
    assert got[13] == got[14] == "Title & more\nOne two bold text\nNext" and len(got[15]) == 599_999
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def prose(rng, n):
    return " ".join("".join(rng.choices("abdehilnorstu", k=rng.randrange(2, 9))) for _ in range(n))


def test_copies_and_common_phrases_stay_while_boilerplate_goes(spark):
    """Made-up pages without article markup, against comparing all pairs of pages."""
    rng = random.Random(12)
    notices = [prose(rng, n) for n in (9, 30, 12)]
    phrase = prose(rng, 12)
    pages = {}
    for i in range(30):
        body = [prose(rng, rng.choice([10, 40, 90])) for _ in range(3)]
        body[1] = f"{body[1]} {phrase} {prose(rng, 5)}"
        pages[i] = rng.sample(notices, 2) + body
    for i in range(6):  # near copies: one word of one block differs
        pages[100 + i] = [b if n != 2 + i % 3 else b + " changed" for n, b in enumerate(pages[i])]
        pages[200 + i] = list(pages[i])
    rows = [(i, "http://h.example/", "".join(f"<p>{b}</p>" for b in blocks)) for i, blocks in pages.items()]
    got = {r["page_id"]: r["text"].split("\n") for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}

    def alike(a, b):
        return a % 100 == b % 100

    for i, blocks in pages.items():
        assert got[i] == [b for b in blocks if not any(b in other and not alike(i, j) for j, other in pages.items())]
        assert got[i] == blocks[2:]
