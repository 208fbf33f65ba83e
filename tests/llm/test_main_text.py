"""The pages are made up for the test."""

import math
from collections import Counter

from wayfarer.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Home</li></ul></nav><div class="ad">Buy</div><div id="cookie-notice">Cookies</div>
<article><header><h1>Head &amp; line</h1></header><p>One <b>bold</b>
 word<br>next<p>Two &eacute; &lt;b&gt;<form>Mail <input></form><ul><li>first<li>second</ul>
<section class="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy; us</footer></body></html>"""


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}


def test_only_the_article_stays(spark):
    rows = [(1, "http://a.example/1", PAGE, "x"), (2, None, None, "x"), (3, "", "", None), (4, "http://a.example/2", PAGE[: PAGE.index("Two") + 12], "x"),
            (5, "http://b.example", "plain <i>text</i>", "x")]
    assert texts(spark, rows) == {
        1: "Head & line\nOne bold word next\nTwo é <b>\nfirst\nsecond", 2: "", 3: "", 4: "Head & line\nOne bold word next\nTwo é", 5: "plain text"}


def test_branches_that_all_pages_share_go(spark):
    page = lambda i: f"<body><div class=x1><p>Our shop is the best of all</p></div><div class=x2><p>Story {i} tells of {i * i} ships and of the sea around them</p></div></body>"
    found = texts(spark, [(i, f"https://shop.example/{i}", page(i), "") for i in range(20)] + [(50, "https://other.example/", page(50), "")])
    assert found.pop(50).startswith("Our shop")
    assert all(text == f"Story {i} tells of {i * i} ships and of the sea around them" for i, text in found.items())


def test_copies_of_one_page_keep_their_text(spark):
    assert set(texts(spark, [(i, f"https://copy.example/{i}", PAGE, "") for i in range(30)]).values()) == {"Head & line\nOne bold word next\nTwo é <b>\nfirst\nsecond"}


def test_copies_among_other_pages_keep_their_text(spark):
    pages = [f"<body><div><p>Story {i} of the sea</p></div></body>" for i in range(30)] + ["<body><div><blockquote>The same words</blockquote></div></body>"] * 12
    found = texts(spark, [(i, f"https://mixed.example/{i}", page, "") for i, page in enumerate(pages)])
    assert [found[i] for i in range(42)] == [f"Story {i} of the sea" for i in range(30)] + ["The same words"] * 12


def test_different_texts_stay_however_alike_they_are_built(spark):
    def page(i):
        more = i // 33 if i % 33 == 0 else 0
        news = "".join(f"<h3>News {i} {k}</h3>" for k in range(more)) or "<p>No news</p>"
        return f"<body><div class=x><p>Story {i}</p>{'<p>More</p>' * more}</div><div class=y>{news}</div>{f'<h2>Part of {i}</h2>' * (i % 40)}</body>"

    found = texts(spark, [(i, f"https://large.example/{i}", page(i), "") for i in range(1000)])
    assert all(found[i].startswith(f"Story {i}") for i in range(1000))
    assert found[1] == "Story 1\nPart of 1" and "News 66 0\nNews 66 1" in found[66]


def test_names_never_rule_out_the_article():
    kept = lambda page: [text for _, text in main_text.blocks_of(page)]
    for page in ("<body class='no-sidebar'>{}</body>", "<body class='comments-open'><article class='post has-comments'>{}</article></body>",
                 "<html class=widget><body id=search class='social'>{}</body></html>", "<main class=search>{}</main>", "<article class=related>{}</article>",
                 "<div class='content with-sidebar'>{}</div>", "<div class=widget><article>{}</article></div>", "<form id=page><main>{}</main></form>"):
        assert kept(page.format("<p>The story</p><div class=comments>Nice!</div><div id=share_buttons>Share</div>")) == ["The story"], page


def test_articles_in_comments_and_teasers_stay_out():
    comments = "<section class=comments><article class=comment>A comment that is longer than the story</article></section>"
    assert main_text.blocks_of(f"<article><p>The story</p>{comments}</article>{comments}") == [("/article/p", "The story")]
    teaser = "<aside><article>More</article></aside>"
    assert main_text.blocks_of(f"<body><p>The story</p>{teaser}</body>") == [("/body/p", "The story")]


def test_teasers_and_comments_do_not_replace_the_story():
    kept = lambda page: [text for _, text in main_text.blocks_of(page)]
    story = "<div class=content><p>A long story of the sea and its ships</p><p>Its end</p></div>"
    assert kept(f"<body>{story}<article>Teaser</article></body>") == ["A long story of the sea and its ships", "Its end"]
    links = "<div><a href=/1>A link that is longer than all of the story</a></div>"
    assert kept(f"<body>{links}<article>The story</article></body>") == ["The story"]
    for name in ("reader-comments", "user-comment", "user_comment big"):
        assert kept(f"<body>{story}<div class='{name}'><p>Nice!</p></div></body>") == ["A long story of the sea and its ships", "Its end"]


def test_quotes_in_tags_are_read_as_browsers_do():
    kept = lambda page: [text for _, text in main_text.blocks_of(page)]
    assert kept("<p title='it's'>One</p><p>Two</p><p>It's three</p>") == ["One", "Two", "It's three"]
    assert kept('<p title=5">One</p><p title="a > b">Two</p><p title=\'"\'>Three</p>') == ["One", "Two", "Three"]
    assert kept("<p title='class=ad'>One</p><p class=x class=ad>Two</p><scripted>Three</scripted>") == ["One", "Two", "Three"]


def test_style_tree_equals_counts_by_hand(spark):
    pages = [f"<body><div class=x><p>{'Same' if i % 3 else f'Text {i}'}</p>{'<ul><li>a</ul>' * (i % 2)}</div></body>" for i in range(12)]
    parsed = [main_text._nodes(main_text.blocks_of(page)) for page in pages]
    different = {str(nodes): nodes for nodes in parsed}.values()
    expected = {}
    for path in {node["path"] for nodes in different for node in nodes}:
        here = [node for nodes in different for node in nodes if node["path"] == path]
        count = lambda key: Counter(node[key] for node in here).values()
        entropy = lambda of: -sum(c / len(here) * math.log(c / len(here)) for c in of) / math.log(len(here)) if len(here) > 1 else 1.0
        text = 1 - sum(math.log(c) for c in count("content")) / len(count("content")) / math.log(len(here)) if len(here) > 1 else 1.0
        weight = main_text.DECAY ** len(count("style"))
        expected[path] = (1 - weight) * entropy(count("style")) + weight * text
    rows = [("h", [(n["path"], n["style"], n["content"]) for n in nodes]) for nodes in parsed]
    tree = main_text.node_importance(spark.createDataFrame(rows, f"host string, nodes {main_text.NODES}"))
    assert {r.path: round(r.importance, 9) for r in tree.collect()} == {path: round(value, 9) for path, value in expected.items()}
    assert texts(spark, []) == {}
