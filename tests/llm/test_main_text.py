"""Extraction from made-up pages whose article is known."""

from __future__ import annotations

from stageflow.llm.main_text import best_path, blocks_of, extract_main_text, text_under

ARTICLE = ["A title", "First &amp; longer paragraph with <i>some</i>\n  words  in it.", "Second one &#233;."]
WANT = "A title\nFirst & longer paragraph with some words in it.\nSecond one é."


def _page(body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t='</p><p>no';</script>"
            f"</head><body class='sidebar'><nav><ul><li><a href='/x'>Menu</a></li></ul></nav>"
            f"<div class=\"ad\">Buy</div><header><h1>Site</h1></header>{body}{extra}"
            f"<footer>&copy; us</footer></body></html>")


def _rows():
    parts = f"<h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}<p>{ARTICLE[2]}"
    rows = [(i, f"http://a.example.com/{i}", _page(f"<article class='post-{i}'>{parts}</p></article>"), WANT)
            for i in range(5)]
    aside = "<aside>More</aside><div id='comments'><p>" + "A reader says much. " * 50 + "</p></div>"
    rows += [
        (10, "http://b.example.com/1", _page(f"<div class='text'>{parts}</div>", aside), WANT),
        (11, "http://b.example.com/2", _page(f"<article>{parts}</article>", aside), WANT),
        (12, "http://b.example.com/3", _page(f"<div class='text'>{parts}</div>", aside), WANT),
        (13, None, None, ""), (14, "", "", ""), (15, "x", "plain <b>text", "plain text"),
        (16, "http://a.example.com/c", "<article><h1>Cut &lt;off</h1><p>tail <a href='x", "Cut <off\ntail <a href='x"),
        (17, "http://c.example.com/", _page("<main><section><p>one</p></section><section><p>two</p></section></main>"),
         "one\ntwo"),
        (18, "http://d.example.com/", _page("<article><p>" + "word " * 100_000 + "</p></article>"),
         ("word " * 100_000).strip()),
        (None, "http://a.example.com/0", _page(f"<article>{parts}</article>"), WANT),
    ]
    return rows


def test_article_text(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r[:3], "clash") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert len(got) == len(rows)
    for page, url, _, want in rows:
        assert got[page].text == want, page
        assert (got[page].url, got[page].n_chars) == (url, len(want))
    assert extract_main_text(df.limit(0)).count() == 0


def test_broken_markup_takes_linear_time():
    assert blocks_of("<a title=\"" * 20_000)
    assert not blocks_of("<a title=\"" * 20_000 + ">")
    assert [b.text for b in blocks_of("<p>a<script>if (b) {} // cut")] == ["a"]
    assert [b.text for b in blocks_of("<p>a<script>x</script>b")] == ["a b"[:1] + "b"]
    assert blocks_of("<" * 200_000)[0].text == "<" * 200_000
    assert [b.text for b in blocks_of("<div><p>a</span></div></div><p>b")] == ["a", "b"]


LONG = "This is the running text of the article, and it goes on for a while."


def _texts(body):
    return [b.text for b in blocks_of(_page(body))]


def test_wrappers_do_not_hide_the_article():
    inner = f"<h1>Title</h1><p>{LONG}</p>"
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"),
                       ("<form id='aspnetForm'>", "</form>"), ("<div class='sidebar'>", "</div>"),
                       ("<form><div class='search'>", "</div></form>"), ("<article class='banner'>", "</article>")):
        assert _texts(start + inner + end) == ["Title", LONG], start
    # Several posts, none with most of the text.
    assert _texts(f"<div class='post has-comments'><p>{LONG}</p></div>" * 3) == [LONG] * 3
    assert _texts(f"<form id='page'>{inner}<div id='comments'><p>{LONG * 9}</p></div></form>") == ["Title", LONG]
    assert _texts(f"<div class='replies'><p>{LONG}</p></div>") == [LONG]


def test_asides_stay_out():
    for aside in ("<div class='site-footer'>{}</div>", "<div class='comment-list'>{}</div>", "<div class='post-comments'>{}</div>",
                  "<div class='related-articles'>{}</div>", "<form>Name Mail Town</form>",
                  "<div class='cookie-banner'>{}</div>", "<section id='related'><article>{}</article></section>"):
        assert _texts(f"<div class='text'><p>{LONG}</p></div>" + aside.format(f"<p>{LONG * 9}</p>")) == [LONG], aside
    assert _texts("") == []


def test_title_and_lead_beside_the_text_come_along():
    post = f"<div class='post'><h1>Title</h1><div class='lead'>A lead.</div><div class='text'><p>{LONG}</p><p>{LONG}</p></div></div>"
    links = "<div class='tags'>" + "<a href='/x'>Some other page of this site with a long name</a> " * 3 + "</div>"
    want = "\n".join(["Title", "A lead.", LONG, LONG])
    for body in (post, f"<div id='page'><div>{post}</div></div>", post + links, post + "<div>Home | Map</div>",
                 post.replace("<div class='post'>", "").removesuffix("</div>")):
        blocks = blocks_of(_page(body))
        assert text_under(blocks, best_path(blocks)[0]) == want, body
