"""Main text of pages; all pages here are made up for the tests."""

import pytest

from inundata.llm.main_text import extract, main_text, page_texts, parse, site_trees

SCHEMA = "page_id long, url string, html string"


def text_of(html):
    return main_text(parse(html)[0], set())


@pytest.mark.parametrize("html,text", [
    ("", ""),
    ("only <b>te</b>xt &amp; more &lt;3", "only text & more <3"),
    ("<nav>menu</nav><article><h1>T</h1><p>a\n b<br>c<p><i>d</i></article><footer>f</footer>", "T\na b c\nd"),
    ("<p>one <span class='ad'>buy <span>now</span> it</span>two</p>", "one two"),
    ("<script>var a = '</p><p>no';</script><p>yes<!-- <p>no --><style>p{}", "yes"),
    ("<article><p>x</p><section class='comments'><article><p>reader</p></article></section></article>", "x"),
    ("<div class='ad-slot'>buy</div><div id=sidebar>s</div><div class='post-header'>p</div>", "p"),
    ("<ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>", "a\nb\n1\n2\n3"),
    ("<p>1 < 2 and a</div></p></div><p>end", "1 < 2 and a\nend"),
    ("<main><header>h</header><p>m</main><p>outside", "h\nm"),
    ("<p>&eacute;&#233;&#xe9;&nbsp;&unknown; &am", "ééé &unknown; &am"),
    ("<p>" + "long " * 100_000, ("long " * 100_000).strip()),
])
def test_page(html, text):
    assert text_of(html) == text


def plain_site(n, host="a.org"):
    """Pages without any telling markup: a menu and a notice that all share, and a text of their own."""
    return [(k, f"http://{host}/{k}", f"<div><p>Home</p><p>News</p></div><div class=x><h2>About {k}</h2><p>Story number {k}</p></div><section>Closed on Monday</section>") for k in range(n)]


def test_shared_branches_go_and_own_text_stays(spark):
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(plain_site(12), SCHEMA)).collect()}
    assert found == {k: f"About {k}\nStory number {k}" for k in range(12)}


def test_importance_by_hand(spark):
    pages = [("h", f"<div><p>same</p></div><section>own {k % 2}</section>") for k in range(4)]
    trees = site_trees(spark.createDataFrame(pages, "host string, html string"))
    # The shared branches: one layout, one text on all pages. The section: two texts on half of the pages each.
    assert sorted(round(r.importance, 6) for r in trees.collect()) == [0, 0, 0.45]


def test_copies_and_quoted_passages_are_no_boilerplate(spark):
    same = [(k, "http://b.org/x", "<nav>n</nav><article><p>Quoted by all</p></article>") for k in range(30)]
    copies = plain_site(20, "c.org") + [(100 + k, "http://c.org/copy", plain_site(1)[0][2]) for k in range(40)]
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(same, SCHEMA)).collect()}
    assert set(found.values()) == {"Quoted by all"} and len(found) == 30
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(copies, SCHEMA)).collect()}
    assert found[139] == "About 0\nStory number 0" and found[7] == "About 7\nStory number 7"


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_odd_rows(spark, table, most_broadcast):
    rows = [(1, None, "<p>a"), (None, "no url", "<p>b"), (3, "http://x/", None), (3, "http://x/", None), (4, "http://x/", "")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", `text` string")
    found = extract(pages, most_broadcast=most_broadcast)
    assert sorted(r.text for r in found.collect()) == ["", "", "", "a", "b"]
    assert page_texts(spark, table("pages", [], SCHEMA)).collect() == []
