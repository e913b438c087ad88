import html
import re

from caresift.llm.page_text import extract_text
from caresift.sources.tables import read_table

SITE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div class="c1"><a href=/>Home</a> <a href=/b>News</a></div><div class="c2">We value your visit.</div>%s
<div class="cookie-consent">Accept</div><aside>More</aside><form><p>Mail</p></form><script>if (a<b) "</p>"</script>
<div id="comments"><article>First!</article></div><footer>&copy; us</footer>"""


def texts(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id int, url string, html string, text string")
    return {r.page_id: r.text for r in extract_text(df).collect()}


def test_articles_of_whole_table(spark, medium):
    pages = read_table(spark, medium, "pages")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.split("</?(?:p|h1|br)>", article)
        want = " ".join(" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
        assert found[page.page_id] == " ".join(want.split())


def test_template_without_article_element(spark):
    body = lambda i: f'<div class="c3"><h2>Title {i}</h2><p>A &amp; B<b>old</b>\n text {i}<p>Last &lt;one&gt;<br>line</div>'
    rows = [(i, f"https://a.example/{i}", SITE % body(i)) for i in range(6)]
    assert texts(spark, rows) == {i: f"Title {i} A & Bold text {i} Last <one> line" for i in range(6)}


def test_article_text_that_repeats_on_every_page_stays(spark):
    part = "<article><header><h1>Same</h1></header><p>Same text</p><ul><li><a href=x>one</a><li>two</ul></article>"
    rows = [(i, "https://a.example/", SITE % part) for i in range(5)]
    assert set(texts(spark, rows).values()) == {"Same Same text one two"}


def test_names_made_from_the_subject_drop_nothing(spark):
    page = """<main id="search"><article class="social news"><h1 id="cookies">Jam</h1><h2 id="related-work">Work</h2>
<section id="share-prices"><p>Prices</p></section><div class="ad-hoc">Hoc</div><div class="section" id="menu">Dish</div>
<div class="box ad">Buy</div><ul class="share"><li>Send</ul><div id="comments"><p>First!</p></div>
<article class="comment">Second!</article></article></main>"""
    bare = "<div><h2 id=search-results>Results</h2><p>Text</p></div><div class=related-posts>More</div>"
    assert texts(spark, [(1, "https://a.example/", page), (2, "https://b.example/", bare)]) == {
        1: "Jam Work Prices Hoc Dish", 2: "Results Text"}


def test_copies_of_one_page_keep_their_text(spark):
    page = SITE.replace('<div class="c2">We value your visit.</div>', "") % "<div><h2>Title</h2><p>Same text</p></div>"
    assert set(texts(spark, [(i, f"https://a.example/{i}", page) for i in range(5)]).values()) == {"Title Same text"}


def test_three_templates_on_one_host(spark):
    def page(i):
        kind = "xyz"[i % 3]
        note = "<blockquote class=q><p>Well said</p></blockquote>" if i in (0, 3, 6) else ""
        return (f'<body><div class="wrap {kind}"><div class="m{kind}"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>'
                f'<div class="t{kind}"><h2>Title {i}</h2>{note}<p>Text {i}</div><div class="f{kind}"><p>Made by {kind}</div></div>')
    found = texts(spark, [(i, f"https://a.example/{i}", page(i)) for i in range(15)])
    assert found == {i: f"Title {i} {'Well said ' if i in (0, 3, 6) else ''}Text {i}" for i in range(15)}


def test_odd_pages_and_empty_table(spark):
    rows = [(1, None, None), (2, "", ""), (3, "x", "plain &eacute; text"), (4, "https://b.example", "<p>" * 3000 + "deep"),
            (5, "https://b.example", "<article><p>cut <!-- off"), (6, "https://b.example", "<article>" + "long " * 200_000)]
    out = texts(spark, rows)
    assert (out[1], out[2], out[3], out[4], len(out[6])) == ("", "", "plain é text", "deep", 999_999)
    assert out[5].startswith("cut")
    assert texts(spark, []) == {}
