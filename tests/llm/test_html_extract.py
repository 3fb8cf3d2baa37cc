import html
import re

from shopcube.llm import html_extract as pages


def page(i, body):
    """A made-up page whose menu, notice and footer have no telling names."""
    return f"""<!DOCTYPE html><html><head><title>T{i}</title><script>if (a<b) x="</p>"</script></head><body>
      <div class="c1"><a href="/">Home</a> <a href="/x{i}">Latest {i}</a></div><div class="c2">We value your privacy</div>
      <div class="c3"><h1>Title {i}</h1>{body}<p class="c9">Rate this page</p></div><div class="c4">All rights reserved</div></body></html>"""


def test_what_varies_is_content(spark):
    bodies = {i: f"<p>First&nbsp;line {i}<br>caf&eacute; &lt;{i}&gt;</p>" + "".join(f"<p>More  <b>te</b>xt {i * k}" for k in range(i % 4)) for i in range(30)}
    rows = [(i, f"https://Site.example/p/{i}", page(i, b)) for i, b in bodies.items()]
    rows += [(100, "https://site.example/p/1", page(1, bodies[1])), (101, None, None), (102, "https://site.example/", ""), (103, "bad", "a < b & c")]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 host")).collect()}
    for i in bodies:
        assert got[i] == " ".join([f"Title {i} First line {i} café <{i}>", *(f"More text {i * k}" for k in range(i % 4))])
    assert [got[i] for i in (100, 101, 102, 103)] == [got[1], "", "", "a < b & c"]


def test_copies_of_an_article_keep_what_only_they_have(spark):
    # made-up pages: one article stands at several addresses and alone has a list with a paragraph after it
    copied = "<article><h1>Copied</h1><p>Its text is longer than what all pages share</p><ul><li>One</li><li>Two</li></ul><p>Its end</p></article>"
    for copies, others in ((3, 20), (4, 1)):
        bodies = [copied] * copies + [f"<article><h1>Title {i}</h1><p>Text {i} is longer than what all pages share</p></article>" for i in range(others)]
        rows = [(i, f"http://a.example/{i}", f"<div>Our motto</div>{b}<p>All rights reserved</p>") for i, b in enumerate(bodies)]
        got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.text for r in got if r.page_id < copies} == {"Copied Its text is longer than what all pages share One Two Its end"}
        assert {r.text for r in got if r.page_id >= copies} == {f"Title {i} Text {i} is longer than what all pages share" for i in range(others)}


def test_marked_regions_are_left_out(spark):
    source = """<header>Site</header><nav><a>Menu</a></nav><aside>Side</aside><article><header><h1>A title</h1></header><p>Text <em>one</em>.
      <div class="ad-box">Buy</div><form>Name<input></form><p>Text two.<section id="comments"><article class="comment"><p>First!</p></article></section>
      </article><div id="cookieNotice">Cookies</div><footer>End</footer>"""
    rows = [(1, "http://a.example/1", source), (1, "http://a.example/1", source)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in pages.extract_main_text(df).collect()] == ["A title Text one. Text two."] * 2
    assert pages.extract_main_text(df.limit(0)).count() == 0


def test_stored_pages_keep_their_whole_article(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/pages.parquet")
    got = {r.page_id: r.text for r in pages.extract_main_text(df).collect()}
    for row in df.collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", row.html, re.S)[1]
        expected = " ".join(html.unescape(re.sub("</?b>", "", re.sub("</?(?!/?b>)[^>]*>", " ", article))).split())
        assert got[row.page_id] == expected


def _texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in pages.extract_main_text(df).collect()}


def test_names_on_elements_that_hold_the_article_do_not_drop_it(spark):
    # made-up pages
    text = "<h1>A title</h1><p>The text of the article is here.</p>"
    comments = "<p>First!</p>" * 9
    sources = [f'<body class="single comments-open">{text}</body>', f'<div class="layout has-sidebar">{text}<div class="sidebar">Tags</div></div>',
               f'<article class="post comment-status-open">{text}</article><ol class="commentlist"><li><article class="comment">{comments}</article></ol>',
               f'<div class="page comments-open"><main>{text}</main></div>',
               f'<div class="post">{text}</div><div id="comments">{comments}</div>',
               f'<div class="layout has-sidebar"><main>{text}</main><div class="sidebar">{comments}</div></div><ins class="adsbygoogle"></ins>']
    got = _texts(spark, [(i, f"http://{i}.example/", s) for i, s in enumerate(sources)])
    assert set(got.values()) == {"A title The text of the article is here."}


def test_pages_with_their_own_ids_share_a_template(spark):
    def source(i):
        return f"""<div class="x">Our motto</div><div id="post-{i}" class="post-{i} type-post"><h1>Title {i}</h1><p id="slug-of-{i}">Text {i} is long enough to be
            content</p></div><div class="slug-{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}">Tag</div><div class="y">All rights reserved</div>"""

    got = _texts(spark, [(i, f"http://a.example/{i}", source(i)) for i in range(300)])
    assert all(text.startswith(f"Title {i} Text {i}") and "motto" not in text and "rights" not in text for i, text in got.items())

    def size(n):
        template = pages.outline(*pages.parse(source(0)))[0]
        for i in range(1, n):
            pages.add_pages(template, pages.outline(*pages.parse(source(i)))[0])
        return len(str(template.pack()))

    assert size(4000) < 2 * size(400)
