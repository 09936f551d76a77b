import os
import re
import tracemalloc
from html import unescape

import pandas as pd
import pytest

from wormwise.llm import site_tree
from wormwise.llm.site_tree import main_text

# All pages here are made up for the tests.


def test_roles_and_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>"</script></head><body>
      <header>Site name</header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Title &amp; more</h1></header><p>One  <b>bold</b>
      word&nbsp;here.<p>Two<br>lines &lt;b&gt; &#233;</p><aside>See also</aside><table><tr><td>a<td>b</table>
      <form><input value=x>Search</form><div class="ad">Buy</div><!-- <p>gone</p> --><div id="comments"><p>First!</p></div></article>
      <div class="sidebar">Links</div><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Title & more\nOne bold word here.\nTwo lines <b> é\na\nb"


def test_broken_and_plain_input():
    assert main_text(None) == main_text("") == ""
    assert main_text("just text &amp; more") == "just text & more"
    assert main_text("<p>open <b>never closed<p>next") == "open never closed\nnext"
    assert main_text("a < b and <script>never closed <p>x") == "a < b and"


def test_articles_of_the_whole_table(spark, small):
    path = os.path.join(small, "pages.parquet")
    html = pd.read_parquet(path).set_index("page_id").html
    for r in site_tree.extract_text(spark.read.parquet(path)).collect():
        inner = re.search(r"<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n".join(b for b in blocks if b), r.page_id


def test_branches_alike_on_a_site_are_cut(spark):
    """Neither class nor tag tells the repeated parts here; only other pages of the site do."""
    page = "<html><body><div class=x1><p>All about worms</p><p>Since 1990</p></div><div class=x2><p>{}</p><p>{}</p></div><div class=x3>Call us now</div></body></html>"
    rows = [(i, f"https://Site.example/{i}", page.format(f"Story {i} tells", f"of matter {i * i}"), "old") for i in range(8)]
    rows += [(100, "https://other.example/", page.format("Alone", "here"), "old"), (101, None, None, None), (102, "https://site.example/", "", None)]
    out = {r.id: r.text for r in site_tree.extract_text(spark.createDataFrame(rows, "id long, url string, html string, text string")).collect()}
    assert all(out[i] == f"Story {i} tells\nof matter {i * i}" for i in range(8))
    assert out[100] == "All about worms\nSince 1990\nAlone\nhere\nCall us now"
    assert out[101] == out[102] == ""
    empty = spark.createDataFrame([], "url string, html string")
    assert site_tree.extract_text(empty).count() == 0


def test_copies_of_a_page_count_once(spark):
    page = "<html><body><h1>Worms</h1><article><section class=story><p>They eat {}</p></section></article></body></html>"
    rows = [(i, f"https://copies.example/worms?utm_source={i}", page.format("leaves")) for i in range(6)]
    out = site_tree.extract_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()
    assert len(out) == 6 and all("They eat leaves" in r.text for r in out)
    html = "<body><article><h1>Worms</h1><section class=story><p>They eat leaves</p></section></article></body>"
    out = site_tree.extract_text(spark.createDataFrame([(i, url, html) for i, url, _ in rows], "id long, url string, html string")).collect()
    assert {r.text for r in out} == {"Worms\nThey eat leaves"}


def test_names_do_not_discard_most_of_the_text():
    article = "<article><h1>Worms</h1><p>They eat leaves and live in the soil.</p></article>"
    want = "Worms\nThey eat leaves and live in the soil."
    for wrapper in ('<div class="content with-sidebar">{}</div>', '<div class="post has-comments">{}</div>', "<form action=/>{}</form>"):
        assert main_text(f"<body>{wrapper.format(article)}<div class=sidebar>Links</div></body>") == want
    assert main_text(f"<body>{article}<div class=comments><p>{'Great text, thanks! ' * 20}</p></div></body>") == want


def test_teaser_does_not_replace_the_text_beside_it():
    story = "They eat leaves and live in the soil, where they dig long tunnels."
    for tag in ("main", "div"):
        assert story in main_text(f"<body><{tag}><p>{story}</p><article>Read more</article></{tag}></body>")


ARTICLE = "The made-up article tells in one paragraph how a small press printed its first book in a cold spring. " * 4
COMMENT = "<li>A made-up remark of a reader that goes on for about as long as this.</li>"


@pytest.mark.parametrize("page", [
    "<article><p>{0}</p><section class='comments'><ul>{1}</ul></section></article>",
    "<article><p>{0}</p><div id=respond class=content><ul>{1}</ul></div></article>",
    "<article><p>{0}</p></article><div class='comment-list'><ul>{1}</ul></div>",
    "<article><p>{0}</p></article><div class='sidebar left'><ul>{1}</ul></div>",
    "<div class='content with-sidebar'><p>{0}</p></div><div class='sidebar left'><ul>{1}</ul></div>",
    "<form id=all><label>Find</label><main><p>{0}</p><form><p>Write to us</p><label>Your name</label><ul>{1}</ul></form></main></form>",
])
@pytest.mark.parametrize("comments", [1, 12, 200])
def test_noise_of_any_length_stays_out(page, comments):
    assert site_tree.main_text(page.format(ARTICLE, COMMENT * comments)) == ARTICLE.strip()


def test_comments_alone_are_no_main_text():
    assert site_tree.main_text(f"<div class='comment-list'><ul>{COMMENT * 9}</ul></div>") == ""


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<section id=a1 class=b>"])
def test_deep_nesting_takes_little_memory(tag):
    tracemalloc.start()
    text = site_tree.main_text(tag * 20_000 + "inside")
    assert text == ("" if "ad" in tag else "inside")
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
