"""Main text of pages: hand-written pages, and every article of the pages table."""

import html
import itertools
import re

from placelens import tables
from placelens.llm import html_text

# Pages made up for the test.
CASES = [
    ("<body><header>Site</header><div class='cookie-notice'>We use cookies here</div><main><article><h1>T &amp; x</h1>"
     "<p>One  two<b>three</b> four.<div class=advert>Buy this thing now</div><p>more words</article>"
     "<section id=\"comments\"><p>Nice article, I liked it very much</section></main><aside>side</aside>"
     "<form>name <input></form><footer>f</footer>", "T & x\nOne twothree four.\nmore words"),
    ("<nav><a href=/>Home</a></nav><div class=story><p>Text without an article tag.<br>Next&nbsp;line</p><p>b</div>"
     "<div class='sidebar-left'>More of this and that</div>", "Text without an article tag. Next line\nb"),
    ("<article><script>var t=\"</p>\"; if (a<b) {}</script><!-- <p>no</p> --><p title='a > b'>a &lt; b</p>", "a < b"),
    ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("plain words", "plain words"), ("<p", "<p"),
    ("<article><p>" + "long " * 50_000, ("long " * 50_000).strip()),
]


def test_hand_written_pages(spark):
    pages = spark.createDataFrame([(i, h, 1) for i, (h, _) in enumerate(CASES)], "page_id long, html string, text int")
    got = html_text.extract_text(pages, html_text.learn_weights(pages)).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [t for _, t in CASES]


def test_wrappers_around_the_page_change_nothing(spark):
    # Pages made up for the test.
    labelled = ("<nav>Home News</nav><article><header>By the editors</header><p>The whole story of the day.</p>"
                "<form>Your name</form></article><section class=comments><article>I liked it</article></section>")
    plain = ("<div class=menu>Home News</div><div class=story><p>The whole story of the day.</p><p>It ends here.</p></div>"
             "<div class=comments>" + "I liked it a lot. " * 5 + "</div>")
    wrappers = ["{}", "<form id=aspnetForm>{}</form>", "<div class='site has-sidebar'>{}</div><footer>f</footer>",
                "<form><div class='page has-sidebar'>{}</div></form>"]
    expected = {labelled: "The whole story of the day.", plain: "The whole story of the day.\nIt ends here."}
    rows = [(w.format(page), text) for page, text in expected.items() for w in wrappers]
    rows += [("<main><div class='has-sidebar'><article>One two three</article></div></main>", "One two three"),
             ("<div class=widget><article>The first of two posts</article></div>"
              "<div class=widget><article>And the second post of the day</article></div>",
              "The first of two posts\nAnd the second post of the day")]
    pages = spark.createDataFrame(rows, "html string, expected string")
    for weights in (html_text.Weights({}), html_text.learn_weights(pages)):
        for row in html_text.extract_text(pages, weights).collect():
            assert row["text"] == row["expected"], row["html"]


def test_rare_containers_keep_their_weights(spark):
    # Pages made up for the test: one with more kinds of container than travel to every task, and two of a small site.
    names = ["".join(x) for x in itertools.product("bcdfghjklmnpqrstvwxz", repeat=3)]
    assert len(names) > html_text.FREQUENT
    many = "<article>" + "".join(f"<div class={n}>some words of the text {n}</div>" for n in names) + "</article>"
    small = "<article><p>A short note</p></article><div class=rarebox>Buy now</div>"
    story = "<div class=story>The story of the day is told here</div><div class=rarebox>Buy now</div>"
    pages = spark.createDataFrame([(1, many), (2, small), (3, story), (3, story), (4, "<p>plain"), (5, None)],
                                  "page_id long, html string")
    got = html_text.extract_text(pages, html_text.learn_weights(pages)).collect()
    texts = sorted((r["page_id"], r["text"]) for r in got if r["page_id"] > 1)
    assert texts == [(2, "A short note"), *[(3, "The story of the day is told here")] * 2, (4, "plain"), (5, "")]
    assert [r["text"].count("\n") + 1 for r in got if r["page_id"] == 1] == [len(names)]


def test_articles_of_the_pages_table(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in tables.load(spark, sf001, "pages").collect()}
    got = html_text.page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for row in got:
        article = re.search(r"<article>(.*?)</article>", pages[row["page_id"]], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub(r"</?b>|<br>", " ", b)).split())
                  for b in re.split(r"</?(?:p|h1)>", article))
        assert row["text"] == "\n".join(b for b in blocks if b)
        assert row["n_chars"] == len(row["text"])


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert html_text.extract_text(pages, html_text.learn_weights(pages)).collect() == []
