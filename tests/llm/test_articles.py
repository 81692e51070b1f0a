"""Main texts of made-up pages, each written in another way."""

import pytest

from anemo.llm import articles

LONG = "The harbour lay quiet that morning, and nobody spoke of the storm that had passed over the town in the night."
BODY = f"<p>{LONG}</p><p>Short &amp;\n sweet.</p><ul><li>one<li>two</ul><p>{LONG}<br>More.</p>"
TEXT = f"Title\n{LONG}\nShort & sweet.\none\ntwo\n{LONG} More."
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice"><p>{long} {long}</p></div><!-- {long} -->{main}
<aside>{long}</aside><div class="ad">{long}</div><script>var x = "</p><p>{long}";</script><footer>Imprint</footer>"""


@pytest.mark.parametrize("main", [
    f"<article><h1>Title</h1>{BODY}</article>",
    f"<article class='post no-comments'><header class='entry-header'><h1>Title</h1><span>By X</span></header>{BODY}<footer>Filed</footer></article>",
    f"<main><h2>Title</h2>{BODY}<section class='comments'><p>{LONG}</p></section></main>",
    f"<div class='wrap'><div class='post-content'><h1>Title</h1>{BODY}</div><div class='sidebar'><p>{LONG}</p></div></div>",
    f"<div><h1>Title</h1>{BODY}<h3>2 Comments</h3><p>{LONG}</p></div>",
    f"<form><input name=q><main><h1>Title</h1>{BODY}</main></form>",
    f"<article><h1>Title</h1>{BODY}<form><label>Mail</label><button>Send</button></form><p hidden>{LONG}</p></article><article><p>Next.</p></article>",
])
def test_only_the_article_is_kept(main):
    assert articles.main_text(PAGE.format(main=main, long=LONG)) == TEXT


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain words"), (4, "u", "<p>a<b>b</b>&nbsp;c"), (5, "u", "<div><p>one</div></p></i>two"), (6, "u", "<nav>menu</nav>"),
             (7, "u", "<article>" + "<p>é</p>" * 20000), (7, "u", "<p"), (None, "u", "<p>&#0;&bogus;</p>"), (8, "u", "<script>never closed")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = articles.extract(df).collect()
    assert [r.text for r in got][:6] == ["", "", "plain words", "ab c", "one\ntwo", ""]
    assert got[6].text == "\n".join("é" * 20000) and got[6].n_chars == 39999
    assert len(got) == len(pages) and got[9].text == ""
    assert articles.extract(df.limit(0)).count() == 0
