"""Main text of pages: article lines survive whole, everything around them goes."""

from html import unescape
import re
from time import process_time

import duckdb

from riskweave.llm.html_text import extract_main_text, main_text, page_texts

SCHEMA = "page_id long, url string, html string, text string, n_chars string"


def test_keeps_the_article_and_nothing_else():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="ads-free">
    <header><a href=/>Home</a></header><nav><ul><li>One</li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <div id=sidebar><p>Read this long text about something else, and then read it again, please.</p></div>
    <article class=post><h1>Title &amp; <i>more</i></h1><p>First   line
    goes on<br>next &#233;&nbsp;x<p>Unclosed <b>bold<p>Ok.</p><form><input value=1><button>Send</button></form><div class="ad">Buy!</div>
    <p>Last a</b>b.</p><section class="comments"><p>A reader says something quite long here, as readers do.</p></section></article>
    <aside>Also see</aside><footer>&copy; someone</footer></body></html>"""
    assert main_text(page) == "Title & more First line goes on next é x Unclosed bold Ok. Last ab."


def test_pages_without_an_article_element():
    body = "".join(f"<p>Paragraph {i} of the story, long enough to count as text.</p>" for i in range(8))
    links = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(30))
    text = main_text(f"<body><div>{links}</div><div>{body}<p>Short.</p></div><div>{links}</div>")
    assert text.startswith("Paragraph 0") and text.endswith("Short.") and "Link" not in text


def test_article_in_several_blocks():
    story = [f"<p>Paragraph {i} of the story, long enough to count as text.</p>" for i in range(10)]
    links = "<div>" + "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(30)) + "</div>"
    want = " ".join(p[3:-4] for p in story)
    first, second = "".join(story[:6]), "".join(story[6:])
    assert main_text(f"<body>{links}<section>{first}</section><section>{second}</section>{links}") == want
    assert main_text(f"<body>{links}<section>{first}</section>{links}<section>{second}</section>{links}") == want
    assert main_text(f"<body>{links}<div><h1>Headline</h1><div>By A. Writer</div><div>{first}{second}</div></div>{links}") == "Headline By A. Writer " + want
    far = "<div><p>Some other text that stands alone at the end of the page.</p></div>"
    assert main_text(f"<body>{links}<div>{first}{second}{first}</div>{links}{far}").endswith("Paragraph 5 of the story, long enough to count as text.")


def test_names_that_only_mention_surroundings():
    story = "".join(f"<p>Paragraph {i} of the story, long enough to count as text.</p>" for i in range(8))
    want = " ".join(story[3:-4].split("</p><p>"))
    for name in ("content no-sidebar", "with-comments", "notice", "sidebar"):
        assert main_text(f'<body><nav>Menu</nav><div class="{name}"><article>{story}</article></div><footer>End</footer>') == want
        assert main_text(f'<body><nav>Menu</nav><div class="{name}">{story}</div><footer>End</footer>') == want
    assert main_text(f'<article><div class="article-header"><h1>Headline</h1></div>{story}</article>') == "Headline " + want
    assert main_text(f'<body><form id=form><div class=ad>Buy!</div><div>{story}</div></form>') == want
    comments = f"<ol class=comment-list><li><article>{story}{story}</article></ol>"
    assert main_text(f"<main><article>{story}</article>{comments}</main>") == want
    assert main_text(f"<article>{story}{comments}</article>") == want
    assert main_text(f"<body><div>{story}</div><div class=comments>{story}{story}</div>") == want


def test_names_of_adverts_and_comments_inside_an_article():
    story = "<p>The story goes on, long enough to count as text.</p>" * 4
    want = " ".join(["The story goes on, long enough to count as text."] * 4)
    for name in ("post-comments", "comments-section", "reader-comments", "ad-slot", "ad-unit", "google-ad"):
        assert main_text(f'<article>{story}<div class="{name}"><p>Not the story.</p></div></article>') == want
    for name in ("no-ads", "ad-free", "with-comments", "article-header"):
        assert main_text(f'<article>{story}<div class="{name}"><p>More.</p></div></article>') == want + " More."
    assert main_text(f'<article><h2 id="why-we-read-comments">Why?</h2>{story}</article>') == "Why? " + want


def test_paragraphs_of_much_the_same_length():
    story = [f"<p>Sentence {i} of a story{'!' * (i % 3)}</p>" for i in range(40)]
    for page in ("<body>" + "".join(story), "".join("<div>" + p for p in story)):
        assert main_text(page) == " ".join(p[3:-4] for p in story)


def test_time_follows_the_length_of_unclosed_pages():
    def seconds(blocks: int) -> float:
        start = process_time()
        assert main_text("<div><p>word <b>word" * blocks).count("word") == 2 * blocks
        return process_time() - start

    seconds(100)
    assert seconds(16000) < 40 * max(seconds(1000), 0.01)


def test_end_tags_left_out():
    assert main_text("<html><head><title>T</title><body><p>One<p>Two") == "One Two"
    assert main_text("<head><meta charset=x><title>T</title><p>One<p>Two") == "One Two"
    assert main_text("<head><title>T</title>One") == "One"
    assert main_text("<article><p>One<p class=notice>Cookies!<p>Two<div>Three</div></article>") == "One Two Three"
    assert main_text("<article><ul><li>One<li class=ad>Buy!<ul><li>Now!</ul><li>Two</ul>Three</article>") == "One Two Three"
    assert main_text("<article><table><tr><td>One<td class=ad>Buy!<td>Two<tr class=ad><td>Buy!<tr><td>Three</table></article>") == "One Two Three"


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text &lt;b&gt; only", "<p>", "<nav>menu</nav>", "<article><p>cut off in the mid", "<p>a</p></div></span><p>b", "<!-- x --><p>1 < 2 & 3"]
    want = ["", "", "", "plain text <b> only", "", "", "cut off in the mid", "a b", "1 < 2 & 3"]
    rows = extract_main_text(spark.createDataFrame([(i, None, h, "clash", "clash") for i, h in enumerate(pages)], SCHEMA)).collect()
    assert [(r.text, r.n_chars) for r in sorted(rows)] == [(w, len(w)) for w in want]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_articles_of_whole_pages(spark, sf001):
    pages = duckdb.sql(f"select page_id, html from '{sf001}/pages.parquet'").fetchall()
    want = {}
    for page_id, html in pages:
        article = re.search(r"(?s)<article>(.*?)(</article>|<footer>|$)", html)[1]
        want[page_id] = " ".join(unescape(re.sub(r"</?(h1|p|br)>", " ", article).replace("<b>", "").replace("</b>", "")).split())
    assert {r.page_id: r.text for r in page_texts(spark, sf001).collect()} == want
