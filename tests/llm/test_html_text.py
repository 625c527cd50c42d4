"""Main text of pages made up for the test."""

from innflow.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>{i}</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="motto">We never sleep</div>
{body}<footer>&copy; us {i}</footer></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    return {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}


def test_site_template_goes_and_copied_articles_stay(spark):
    rows = [(i, f"http://a.test/{i}", PAGE.format(i=i, body=f"<div><p>Only {i}</p><p>a &lt;b&gt;\n c{i}</p></div>"),
             "x", "y") for i in range(8)]
    quoted = "<article><h1>T</h1><p><b>One<br><p>two &amp; three</p><div class='comments'>Nice!</div></article>"
    rows += [(10 + i, f"http://a.test/q{i}", PAGE.format(i=i, body=quoted), "x", "y") for i in range(8)]
    rows.append((30, "http://b.test/", PAGE.format(i=3, body="<p>Alone"), None, None))
    got = texts(spark, rows)
    assert all(got[i] == f"Only {i}\na <b> c{i}" for i in range(8))
    assert all(got[10 + i] == "T\nOne\ntwo & three" for i in range(8))
    assert got[30] == "We never sleep\nAlone"      # seen once on its host, so no template


def test_odd_pages(spark):
    got = texts(spark, [(1, None, None, None, None), (2, "x", "", None, None),
                        (None, None, "just text &am", None, None), (3, "http://c/", "<p>a</p></div><p>b", "", ""),
                        (3, "http://c/", "<p>a</p></div><p>b", "", ""),
                        (4, "http://c/", "<p>" + "long " * 50_000, "", "")])
    assert got == {1: "", 2: "", None: "just text &am", 3: "a\nb", 4: " ".join(["long"] * 50_000)}
    assert texts(spark, []) == {}


def test_copied_and_refetched_articles_keep_wrapped_text(spark):
    """One article in a div under 8 addresses and one page fetched 8 times, beside other pages."""
    copied = "<article><div><p>Told once</p><p>and again</p></div></article>"
    rows = [(i, f"http://a.test/c{i}", PAGE.format(i=i, body=copied), "", "") for i in range(8)]
    rows += [(10 + i, "http://a.test/live", PAGE.format(i=i, body=f"<div><p>Score</p></div><p>{i} to 0</p>"), "", "")
             for i in range(8)]
    rows += [(20 + i, f"http://a.test/{i}", PAGE.format(i=i, body=f"<p>Only {i}</p>"), "", "") for i in range(8)]
    got = texts(spark, rows)
    assert all(got[i] == "Told once\nand again" for i in range(8))
    assert all(got[10 + i] == f"Score\n{i} to 0" for i in range(8))
    assert all(got[20 + i] == f"Only {i}" for i in range(8))


def test_a_quote_on_few_of_many_pages_stays(spark):
    rows = [(i, f"http://a.test/{i}", f"<div>Own {i}</div>" + "<div>To be or not</div>" * (i < 6), "", "")
            for i in range(100)]
    got = texts(spark, rows)
    assert all(got[i] == f"Own {i}\nTo be or not" for i in range(6))


def test_template_inside_articles_goes(spark):
    """A line, a list and a table in every article; cells and headings that recur alone stay."""
    body = ("<article><h2>Price</h2><p>Own {i}</p><table><tr><td>Size</td><td>{i}</td></tr></table>"
            "<p>Subscribe now</p><ul><li>Share</li><li>Print</li></ul><table><tr><td>Call us</td></tr></table></article>")
    rows = [(i, f"http://a.test/{i}", PAGE.format(i=i, body=body.format(i=i)), "", "") for i in range(8)]
    assert texts(spark, rows) == {i: f"Price\nOwn {i}\nSize\n{i}" for i in range(8)}


def test_menus_and_adverts_go_by_their_shape_alone(spark):
    """No two pages share the words around their article, and no markup rule helps."""
    page = ("<div class='x1'><a href='/'>Go {i}</a></div><div class='x2'>Buy {i}!</div>{body}"
            "<div class='x3'><ul><li>Old {i}</li></ul></div>")
    wrapped = "<div class='x4'><section class='x5'><p>Alone on page {i}, told at length</p></section></div>"
    bare = "<p>Alone on page {i}, told at length</p><p>And more {i}</p>"
    rows = [(i, f"http://a.test/{i}", page.format(i=i, body=(wrapped if i % 2 else bare).format(i=i)), "", "")
            for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    for markup in (True, False):
        got = {r["page_id"]: r["text"] for r in html_text.main_text(pages, markup=markup).collect()}
        assert got == {i: f"Alone on page {i}, told at length" + ("" if i % 2 else f"\nAnd more {i}")
                       for i in range(20)}


def test_short_articles_of_one_shape_keep_their_parts(spark):
    """Less text than the advert, and split in two parts that every page has."""
    body = ("<article><div class='lead'>Hi {i}</div><div class='rest'>Bye {i}</div></article>"
            "<div class='advert'>Buy number {i} today, or regret it for long</div>")
    rows = [(i, f"http://a.test/{i}", body.format(i=i), "", "") for i in range(10)]
    assert texts(spark, rows) == {i: f"Hi {i}\nBye {i}" for i in range(10)}
