import random

from footfall.llm.main_text import common_lines, extract_main_text

PAGES = "page_id long, url string, html string"

# Made-up pages: one with a marked article, two of one site without.
MARKED = """<!DOCTYPE html><html><head><title>Tides</title><style>p{}</style><script>x="<p>no</p>"</script></head>
<body><header><h1>The Harbour Post</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Tides &amp; times</h1></header><p><b>High  water&nbsp;at
nine.<br><p>Low water at <i>th</i>ree.</p><div class="ad">Buy boats</div><form><input>Name</form><ul><li>One</li><li>Two</li></ul>
<section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; Post</footer></body></html>"""
PLAIN = "<div>The Pier Gazette</div><p>{}</p><p>{}</p><div>Printed daily</div>"


def texts(spark, rows):
    return {r[0]: r[1] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).select("row.page_id", "main_text").collect()}


def test_article_without_furniture(spark):
    assert texts(spark, [(1, "http://a.example/x", MARKED)])[1] == "Tides & times\nHigh water at nine.\nLow water at three.\nOne\nTwo"


def test_lines_of_the_site_go_where_no_article_is_marked(spark):
    rows = [(1, "http://b.example/news/1", PLAIN.format("Fog", "Ferry late")), (2, "http://b.example/news/2", PLAIN.format("Sun", "Ferry early")),
            (3, "http://c.example/", PLAIN.format("Rain", "No ferry")), (4, "http://d.example/1", PLAIN.format("Ice", "")), (5, "http://d.example/2", PLAIN.format("Ice", ""))]
    got = texts(spark, rows)
    assert got[3] == "The Pier Gazette\nRain\nNo ferry\nPrinted daily"
    assert got[4] == got[5] == "The Pier Gazette\nIce\nPrinted daily"
    assert (got[1], got[2]) in [("Fog\nFerry late", "Sun\nFerry early")]


def test_marked_pages_are_compared_too(spark):
    marked = "<div>The Pier Gazette</div><h1>{}</h1><article><p>{}</p><p>By our staff</p></article><div>Printed daily</div>"
    rows = [(1, "http://b.example/1", marked.format("Fog", "No ferry")), (2, "http://b.example/2", marked.format("Sun", "All ferries"))]
    assert texts(spark, rows) == {1: "Fog\nNo ferry\nBy our staff", 2: "Sun\nAll ferries\nBy our staff"}
    rows[1] = (2, "http://b.example/2", PLAIN.format("Sun", "All ferries"))
    assert texts(spark, rows) == {1: "Fog\nNo ferry\nBy our staff", 2: "Sun\nAll ferries"}


def test_neighbours_in_other_tasks_and_batches(spark):
    rows = [(i, f"http://b.example/{i:02}", PLAIN.format(f"Day {i}", f"Ferry {i}")) for i in range(20)]
    expected = {i: f"Day {i}\nFerry {i}" for i in range(20)}
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
            assert texts(spark, rows) == expected
        spark.conf.set("spark.sql.shuffle.partitions", "20")
        assert texts(spark, rows) == expected
    finally:
        for k, v in {**before, "spark.sql.shuffle.partitions": "8"}.items():
            spark.conf.set(k, v)


def test_odd_pages_and_columns(spark):
    rows = [(1, None, None), (2, "", ""), (3, "x", "<p>cut off <b>he"), (4, "x", "</div></p>a<nav>b"), (5, "x", "<b>" * 3000 + "deep" + "</i>" * 3000), (6, "y", "1 < 2 &lt; 3 &bogus; <")]
    got = texts(spark, rows)
    assert [got[i] for i in (1, 2, 3, 5, 6)] == ["", "", "cut off he", "deep", "1 < 2 < 3 &bogus; <"]
    assert texts(spark, []) == {}
    pages = spark.createDataFrame([(1, "u", "<p>t")], PAGES).selectExpr("*", "1 as place", "2 as main_text")
    assert extract_main_text(pages).select("row.place", "row.main_text", "main_text").first() == (1, 2, "t")


def test_longest_common_subsequence():
    dice = random.Random(0)
    for _ in range(200):
        a, b = (dice.choices("abcd", k=dice.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(common_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)
