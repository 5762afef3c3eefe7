"""Main text of made-up pages."""

import pytest

from starmart.llm.site_templates import extract_articles, parse_page


@pytest.mark.parametrize("html, text", [
    (None, []), ("", []), ("plain  text &amp;amp; more", ["plain text &amp; more"]),
    ("<head><title>T</title><body><nav>menu</nav><article><header><h1>A &eacute;</h1></header><p>b<br>c<p> d\n\t<i>e</i>f</article><footer>x", ["A é", "b c", "d ef"]),
    ("<header>site</header><div class='with-sidebar'><p>kept</p><aside>no</aside></div><div class='sidebarLeft'>no</div>", ["kept"]),
    ("<article><h1>A</h1>b</article><section class=comments><article class=comment>c</article></section>", ["A", "b"]),
    ("<form><main><h1>A</h1><p>b <span class=share><span>x</span>y</span> c</main></form>", ["A", "b c"]),
    ("<form>name <input></form><ul><li>a<li>b</ul><script>if (a</b>) x</script><style>p", ["a", "b"]),
    ("a < b<p>c</div></p><![CDATA[x]]><!-- y --><?z?><p>d<a href='", ["a < b", "c", "d"]),
])
def test_furniture_goes_by_markup(html, text):
    assert parse_page(html)[0] == text


def test_deeply_nested_and_long_pages():
    assert parse_page("<div>" * 50_000 + "a" + "<p>b" * 50_000)[0] == ["a"] + ["b"] * 50_000
    assert parse_page("<p>" + "word " * 1_000_000)[0] == [("word " * 1_000_000).strip()]


def test_templates_are_found_by_recurring_subtrees(spark):
    box = "<div><div>Weather today</div><span>sunny</span></div>"
    page = lambda i, extra=box: f"<body>{extra}<section><h2>Story {i}</h2><p>All about {i}.</p><p>{'Common words.' if i % 40 == 0 else i}</p></section>"
    own = [("https://A.example:80/%d" % i, page(i)) for i in range(200)]
    copies = [("http://a.example/copy", "<p>The same story, copied.</p><p>All of it, more than once.</p>")] * 100
    rows = own + copies + [("http://b.example/", page(1)), (None, page(2)), ("no host", page(3)), ("http://a.example", None)]
    pages = spark.createDataFrame([(i, *r, "t", 0) for i, r in enumerate(rows)], "page_id long, url string, html string, text string, host int").repartition(5)
    found = extract_articles(pages)
    assert found.columns == ["page_id", "url", "host", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    third = lambda i: "Common words." if i % 40 == 0 else str(i)
    story = lambda i: f"Story {i}\nAll about {i}.\n{third(i)}"
    assert len(texts) == len(rows) and all(texts[i] == story(i) for i in range(200))
    assert all(texts[i] == "The same story, copied.\nAll of it, more than once." for i in range(200, 300))
    assert [texts[i] for i in (300, 301, 302, 303)] == [f"Weather today\nsunny\n{story(i)}" for i in (1, 2, 3)] + [""]
    assert extract_articles(pages.where("false")).count() == 0
