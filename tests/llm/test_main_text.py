from fairvalue.llm.main_text import main_texts

# Pages made up for the tests.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><article><h1>Tom &amp; Ann</h1>
<p><b>Bold&nbsp;text
 runs on.<br><p>Next <a href="x">link</a> here.</p><aside>Side</aside><div class="reader-comments"><p>First!</p></div>
<form><p>Name</p></form></article><footer>&copy; x</footer></body></html>"""


def plain_page(k):
    extra = "<div><span>Special offer</span></div>" if k % 2 else ""
    return f"""<body><ul><li><a href=1>News</a><li><a href=2>Sport</a><li><a href=3>More {k}</a></ul><table><tr><td>Site name
    </td></tr></table>{extra}<div>Story {k} begins.</div><div>It goes on {k * 7}.</div><pre>All rights reserved</pre></body>"""


def test_articles_and_odd_pages(spark):
    rows = [(1, "http://h.example/1", ARTICLE), (2, None, None), (3, "odd", ""), (4, "http://h.example/2", "no markup < at  all"),
            (5, "http://h.example/3", "<p>open <b>never closed"), (5, "http://h.example/3", "<p>open <b>never closed"),
            (6, "http://h.example/4", "<article>" + "<p>word &lt;b&gt;</p>" * 3000)]
    pages = spark.createDataFrame([(*r, "?") for r in rows], "page_id long, url string, html string, host string")
    got = main_texts(pages)
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts == {1: "Tom & Ann\nBold text runs on.\nNext link here.", 2: "", 3: "", 4: "no markup < at all",
                     5: "open never closed", 6: "\n".join(["word <b>"] * 3000)}
    assert got.count() == 7 and got.filter("n_chars != length(text)").count() == 0
    assert main_texts(pages.limit(0)).count() == 0


def test_template_of_a_host_is_left_out(spark):
    pages = spark.createDataFrame([(k, f"https://Site.example:80/{k}", plain_page(k)) for k in range(12)],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text.split("\n") for r in main_texts(pages).collect()}
    for k in range(12):
        assert [x for x in texts[k] if x != "Special offer"] == [f"Story {k} begins.", f"It goes on {k * 7}."]


def texts_of(spark, pages):
    rows = [(k, f"http://site.example/{k}", page) for k, page in enumerate(pages)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text.split("\n") for r in sorted(got)]


def test_template_lines_in_articles_are_left_out(spark):
    pages = [f"""<article><h1>Title {k}</h1><div class="toolbar">Print this</div><p>Story {k}.</p><p>More {k}.</p>
    <div id="disqus_thread">Join in</div></article>""" for k in range(5)]
    assert texts_of(spark, pages) == [[f"Title {k}", f"Story {k}.", f"More {k}."] for k in range(5)]


def test_templates_of_two_layouts_and_late_literals_are_learned(spark):
    pages = [f"<div>Story {k}</div>" + "".join(f"<p>{k} {i}</p>" for i in range(2500)) + "<pre>Imprint</pre>" for k in range(4)]
    pages += [f"<table><tr><td>Shop</td></tr></table><h2>Item {k}</h2><pre>Terms</pre>" for k in range(4)]
    got = texts_of(spark, pages + [pages[0]] * 20)
    assert all(len(x) == 2501 and x[0] == f"Story {k}" for k, x in enumerate(got[:4]))
    assert got[4:8] == [[f"Item {k}"] for k in range(4)] and got[8:] == [got[0]] * 20


def test_slots_and_copies_stay(spark):
    assert texts_of(spark, ["<h1>A</h1><p>x</p><p>y</p>"] * 5) == [["A", "x", "y"]] * 5
    pages = [f"<h1>{'AB'[k % 2]}{k}</h1>{'<div>note</div>' * (k == 1)}<p>{k}</p><pre>end</pre>" for k in range(4)]
    assert texts_of(spark, pages) == [["A0", "0"], ["B1", "note", "1"], ["A2", "2"], ["B3", "3"]]


def test_near_copies_keep_their_whole_article(spark):
    lines = ["The bridge", "It was closed for repairs early on Monday, and will stay so for two weeks.",
             "Buses take the long way round by the mill until the work is done, as in the year before."]
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        pages = [f"<nav>Home</nav>{start}<h1>{lines[0]}</h1><p>{lines[1]}</p><p>{lines[2]}</p><p>Update {k}</p>{end}" for k in range(4)]
        assert texts_of(spark, pages) == [[*lines, f"Update {k}"] for k in range(4)]
