"""Article extraction from made-up pages of several layouts."""

from occspark.llm import wrappers

HEAD = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p><article>';</script></head><body>"


def page(paragraphs, body):
    return HEAD + body.replace("TEXT", "".join(f"<p>{p}</p>" for p in paragraphs)) + "</body></html>"


TAGGED = """<header>Site</header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article class='post'><h1>Ti<b>tle</b></h1>TEXT<aside>More</aside><form><input name=q><p>Search</p></form><section id="comments"><p>First!</p></section></article>
<div class="ad">Buy</div><footer>&copy; 2020</footer>"""
PLAIN = """<div class="top-menu"><p>Home</p><p>News</p></div><div class="page"><div id="content"><h1>Title</h1>TEXT</div>
<div class="sidebar"><p>Links</p><p>Links</p></div></div><div class=footer>End</div>"""


def test_articles_of_hosts_with_different_layouts(spark):
    rows, expected = [], {}
    for i in range(24):
        host, body = (("a.test", TAGGED), ("b.test", PLAIN))[i % 2]
        paragraphs = [f"One &amp; {k}&nbsp;\n two<br>three <i>i</i>t." for k in range(i % 5)]
        rows.append((i, f"http://{host}/{i}", page(paragraphs, body), "old"))
        expected[i] = " ".join(["Title", *(f"One & {k} two three it." for k in range(i % 5))])
    found = wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_odd_pages(spark):
    cut = "<body><article><h1>A</h1><p>b &lt; c < d <p>e</article><footer>f"
    rows = [(1, "http://x/1", None), (2, None, ""), (3, None, "no markup"), (4, "http://x/4", cut), (4, "http://x/4", cut), (5, "http://x/5", "<article><p>one<p"),
            (6, "http://x/6", "<article>" + "<div><p>long text</p></div>" * 3000 + "</article>"), (7, "http://x/7", "<script>never closed <p>x"), (8, "http://x/8", "<p class='a>b</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in wrappers.extract_articles(table).collect())
    assert [t for _, t in found[:7]] == ["", "", "no markup", "A b < c < d e", "A b < c < d e", "one", " ".join(["long text"] * 3000)]
    assert len(found) == len(rows)
    assert wrappers.extract_articles(table.limit(0)).count() == 0


def test_alignment_makes_optional_and_repeated_groups():
    one = wrappers.page_expression("<div><h1>a</h1><p>b</p></div>")
    many = wrappers.page_expression("<div><h1>a</h1><p>b</p><p>c</p><p>d</p><table><tr><td>e</td></tr></table></div>")
    wrapper = wrappers.align(one, many)
    assert [[["p", False, False], ["#", False, False, wrappers.Texts()]], True, True] in wrapper
    assert ["table", True, False] in wrapper and ["h1", False, False] in wrapper


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    """No element has a telling name here, so only the texts themselves tell the layout from the article."""
    body = """<div class="x1"><div class="topbar"><a href="/">Start</a> <a href="/w">Work</a></div><div class="x2"><h1>NAME</h1>TEXT</div>
<div class="x3">Made in our kitchen</div></div><div class="x4"><ul><li>One</li><li>Two</li><li>Three</li></ul></div>"""
    rows, expected = [], {}
    for i in range(12):
        texts = [f"Paragraph {k} of page {i}, longer than the words around it." for k in range(1 + i % 3)]
        rows.append((i, "http://c.test/", page(texts, body.replace("NAME", f"Name {i}"))))
        expected[i] = " ".join([f"Name {i}", *texts])
    # Copies of one page, and pages that differ in a word, have no layout to tell apart.
    for i in range(12, 24):
        texts = ["The same long paragraph.", "Another one that stays.", f"Version {i}." if i % 2 else "Version."]
        rows.append((i, f"http://{'d' if i % 2 else 'e'}.test/", page(texts, "<div class='x2'>TEXT</div>")))
        expected[i] = " ".join(texts)
    found = wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_labels_of_paragraphs_and_adverts_inside_a_line():
    html = """<article><p class="related-work">Related work.</p><p class="ad hoc">Made ad hoc.</p><p class="ad">Buy this<p>A line
with <span class="ad">an <b>offer</b> <span>now</span></span>an end.</p><div class="related-posts">More</div></article>"""
    assert wrappers.article_text(html, "article") == "Related work. Made ad hoc. A line with an end."
