"""Main text of made-up pages."""

import pytest

from cadence.llm.dom import parse
from cadence.llm.main_text import extract, main_text

PLAIN = '<div class="menu"><a href=1>x</a></div><div><h2>T</h2><p>One <b>two</b> three.<p>Four&nbsp;&amp; <script>x</script>five</div><div id="comments">nice</div>'


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &lt; text", "plain < text"), ("<p", "<p"), (PLAIN, "T\nOne two three.\nFour & five"),
    ("<article><header><h1>A</h1></header><p>b<br>c\n d<ul><li>1<li>2</ul><form>no</form></article><aside>no</aside>", "A\nb c d\n1\n2"),
    ("<main><p>a<table><tr><td>x<td>y</table><div class='cookie-notice'>no</div></main><footer>no</footer>", "a\nx\ny"),
    ("<article>x <!-- <p>no --> y<p title='a > b'>z</article>", "x y\nz"),
    ("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "</article>", "deep"),
    ("<body class='has-sidebar nav-open'><main class=search><article>text</article><article class=comment>no</article></main>", "text"),
    ("<article><style>no</ style></style>yes<script>no", "yes"),
    ("<article>" + "<div>" * 300 + "deep<p>er" + "</div>" * 300 + "<p>after</p></article>", "deep\ner\nafter"),
    ("<article><p class='overflow-hidden'>a</p><p id=search-engines>b</p><p class='share-buttons'>no</p></article>", "a\nb"),
    ("<div class='elementor-widget-container'><article>kept</article></div>", "kept"),
    ("<div class='no-sidebar'><article>kept</article></div>", "kept"),
    ("<article><b>a<div>b</b> c</div> d</b> e</article>", "a\nb c\nd e"),
])
def test_single_pages(html, text):
    assert main_text(html) == text
    parse(html)


def page(i, body):
    return f"<html><body><div class='x1'><p>Site name</p></div><div class='x2'><p>{body}</p><p>Always the same</p></div><div>legal {i % 2}</div></body></html>"


def test_texts_that_a_host_repeats_are_template(spark):
    rows = [(i, "http://A.example.com/%d" % i, page(i, f"story {i} " + "word " * 30), "x") for i in range(8)]
    rows += [(90, None, None, "x"), (91, "http://a.example.com/other", "<article>other layout</article>", "x"),
             (92, "http://b.example.com/", "<nav>menu</nav><article>only page</article>", "x"),
             (92, "http://b.example.com/", "<nav>menu</nav><article>only page</article>", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    got = sorted((r.page_id, r.text) for r in extract(df).collect())
    assert len(got) == len(rows)
    texts = dict(got)
    assert texts[0] == "story 0 " + " ".join(["word"] * 30)
    assert texts[90] == "" and texts[92] == "only page" and texts[91] == "other layout"
    assert extract(df.limit(0)).count() == 0


def extracted(spark, pages):
    df = spark.createDataFrame([(i, f"http://a.example.com/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract(df.repartition(3)).collect()}


def test_constant_texts_inside_articles_are_template(spark):
    bodies = [[f"story {i} part {k} " + "word " * (5 + i) for k in range(1 + i % 3)] for i in range(8)]
    pages = ["<nav>menu</nav><article><h1>Title %d</h1>%s<p>Join our club today</p><div>Read on</div></article>"
             % (i, "".join(f"<p>{p}</p>" for p in body)) for i, body in enumerate(bodies)]
    assert extracted(spark, pages) == {
        i: "\n".join([f"Title {i}", *map(str.strip, body)]) for i, body in enumerate(bodies)}


def test_pages_that_copy_each_other_keep_their_text(spark):
    shared = "".join(f"<p>shared paragraph {k}</p>" for k in range(6))
    pages = [f"<article>{shared}<p>own {i}</p></article>" for i in range(5)]
    texts = extracted(spark, pages)
    assert all(texts[i].split("\n") == [f"shared paragraph {k}" for k in range(6)] + [f"own {i}"] for i in range(5))
