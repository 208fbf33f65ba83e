"""Main text of web pages by site style trees.

All pages of a host are merged into one tree, whose nodes are element paths such as body/div.intro/p.
A node's importance comes from two entropies over the host's different pages: of how the node is built
(the sequence of its children), and of its text. A branch that is built alike and says the same on every
page is a template and is removed. Branches whose element or class names their purpose, such as menus,
adverts or comments, have no importance from the start, whatever they say, unless they hold the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize
from wayfarer.session import ship_package

MIN_PAGES = 8  # different pages of a host that have a node before its entropies count
MIN_IMPORTANCE = 0.2
DECAY = 0.9  # weight of a node's text for each different way in which it is built
SALTS = 16  # parts into which the pages of one host are dealt

# As in browsers, a quote opens a value only right after an equals sign; elsewhere it is a letter like any other.
VALUE = r"""=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*)"""
INSIDE_TAG = rf"(?:{VALUE}|[^>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)(?=[\s/>]){INSIDE_TAG}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({INSIDE_TAG})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong "
             "sub sup time tt u var wbr img br".split())
# Elements that end an open one of the same group, as their end tags may be left out.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                     "nav ol p pre section table ul".split())
MAIN = {"article", "main"}
NEVER_BY_NAME = {"html", "body", *MAIN}  # their names tell of the whole page, such as has-comments
PURPOSE_TAGS = set("head nav footer aside form button dialog menu object audio video canvas".split())
# Whole class names, ids and roles; an underscore counts as a hyphen.
PURPOSE_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
                    "menu breadcrumb breadcrumbs footer sidebar aside notice notices cookie cookies consent gdpr popup modal overlay alert "
                    "newsletter subscribe subscription signup login search share sharing social related recommended comment comments "
                    "reply replies respond disqus discussion widget toolbar pagination pager complementary contentinfo dialog "
                    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper banner-ad sidebar-ad top-ad google-ad adsbygoogle "
                    "cookie-banner cookie-bar cookie-consent cookie-notice gdpr-banner consent-banner alert-banner promo-banner "
                    "nav-bar nav-links nav-menu main-nav main-menu main-navigation site-nav site-navigation post-navigation menu-item "
                    "site-footer page-footer footer-links footer-widgets left-sidebar right-sidebar sidebar-left sidebar-right "
                    "widget-area sidebar-widget search-form search-box login-form newsletter-signup newsletter-form subscribe-form "
                    "share-buttons share-links social-links social-media social-share social-icons related-posts related-articles "
                    "related-links recommended-posts comments-area comments-section comments-list comment-list comment-body comment-form "
                    "comment-respond disqus-thread".split())
# Names that end in one of these tell the purpose too, such as reader-comments, unless they only say whether the page has it.
PURPOSE_ENDINGS = set("comment comments replies discussion menu nav navigation sidebar footer ad ads advert adverts banner newsletter breadcrumbs pagination".split())
STATES = set("has no not with without show hide is".split())


def _names_purpose(name: str) -> bool:
    words = name.split("-")
    return name in PURPOSE_NAMES or (words[-1] in PURPOSE_ENDINGS and not STATES & set(words))


def _signature(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's name in paths, and whether its purpose rules out main text."""
    values: dict[str, str] = {}
    for key, a, b, c in ATTRIBUTE.findall(attributes):
        values.setdefault(key.lower(), a or b or c)
    whole = {name for key in ("class", "id", "role") for name in values.get(key, "").lower().replace("_", "-").split()}
    label = ".".join(sorted(set(values.get("class", "").split())))
    return f"{tag}.{label}" if label else tag, tag in PURPOSE_TAGS or (tag not in NEVER_BY_NAME and any(map(_names_purpose, whole)))


def blocks_of(page: str) -> list[tuple[str, str]]:
    """(path, text) of each block of a page in order, without branches whose purpose is not main text.

    If the page has a main element with text, only what it holds counts, wherever it is. Otherwise either
    the article elements count or all that is outside them: outside, if it has the longest block and more
    text in all, links aside, as the articles are then teasers. Page headers are left out, headers of
    articles stay. Articles in branches ruled out, which may be comments or teasers, count if the page has
    none elsewhere and they are at least as long as any other block."""
    # Open elements: tag, path, whether text in it is left out, the outermost kind of main element it is
    # in, and the number of its article if that is in a branch ruled out, or else 0.
    stack = [("", "", False, "", 0)]
    found: list[tuple[str, str, str, int]] = []
    prose: list[int] = []  # length of each block found without its links
    words: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(words))).strip()
        words.clear()
        if text and not stack[-1][2]:
            found.append((stack[-1][1], text, *stack[-1][3:]))
            prose.append(max(len(text) - linked, 0))
        linked = 0

    def leave(tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                close()
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at = 0
    for token in TOKEN.finditer(page):
        words.append(page[at : token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        if not tag or tag in INLINE:
            if tag == "br" or token[1]:
                words.append(" ")
            continue
        if token[2]:
            leave({tag})
            close()
            continue
        close()
        if tag in ENDS_PARAGRAPH:
            leave({"p"}, {"td", "th", "li", "div", "section", "article"})
        for group in SIBLINGS:
            if tag in group:
                leave(group, {"ul", "ol", "table", "dl", "select"})
        if tag in VOID:
            continue
        name, ruled_out = _signature(tag, token[4])
        _, path, out, inside, held = stack[-1]
        ruled_out = ruled_out or (tag == "header" and not inside)
        if tag == "main":
            out, held = False, 0
        elif tag == "article" and out:
            out, held = False, at
        stack.append((tag, f"{path}/{name}", out or ruled_out, "main" if tag == "main" else inside or (tag if tag in MAIN else ""), held))
    words.append(page[at:])
    close()
    for kinds in ({"main"}, {"article"}):
        within = [kind in kinds and not held for _, _, kind, held in found]
        if any(within):
            inside = [length for length, is_in in zip(prose, within) if is_in]
            outside = [length for length, is_in, (*_, held) in zip(prose, within, found) if not is_in and not held]
            teasers = kinds == {"article"} and max(outside, default=0) > max(inside) and sum(outside) > sum(inside)
            return [(path, text) for (path, text, _, held), is_in in zip(found, within) if is_in != teasers and not held]
    longest = max((len(text) for _, text, _, held in found if not held), default=0)
    lengths = Counter()
    for _, text, _, held in found:
        lengths[held] += len(text)
    return [(path, text) for path, text, _, held in found if not held or lengths[held] >= longest]


def _branches(path: str) -> list[str]:
    """The path and all paths above it, without the root."""
    ends = [i for i, c in enumerate(path) if c == "/"][1:] + [len(path)]
    return [path[:end] for end in ends]


def _nodes(blocks: list[tuple[str, str]]) -> list[dict]:
    """One node for each path of the page: what its children and its text are, as hashes."""
    children: dict[str, list[str]] = {}
    texts: dict[str, list[str]] = {}
    for path, text in blocks:
        branches = _branches(path)
        for branch, child in zip(branches, [*branches[1:], "text"]):
            children.setdefault(branch, []).append(child)
            texts.setdefault(branch, []).append(text)
    code = lambda parts: xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "replace")) >> 1
    return [{"path": path, "style": code(children[path]), "content": code(texts[path])} for path in texts]


BLOCKS = "array<struct<path: string, text: string>>"
NODES = "array<struct<path: string, style: bigint, content: bigint>>"


def _parse(pages: pa.Array) -> pa.Array:
    rows = []
    for page in pages:
        blocks = blocks_of(page.as_py() or "")
        rows.append({"blocks": [{"path": path, "text": text} for path, text in blocks], "nodes": _nodes(blocks)})
    block = pa.struct([("path", pa.string()), ("text", pa.string())])
    node = pa.struct([("path", pa.string()), ("style", pa.int64()), ("content", pa.int64())])
    return pa.array(rows, pa.struct([("blocks", pa.list_(block)), ("nodes", pa.list_(node))]))


def node_importance(parsed: DataFrame) -> DataFrame:
    """The style tree of each host: path, number of pages and of texts, importance from 0 to 1, and that of the tree's top.

    Pages that are copies of each other count as one, or what only they have would look like a template.
    With m pages, c of them with one text, that text's entropy over the pages is log(c) / log(m); a
    node's text counts 1 less the mean of these. How it is built counts as the entropy of the ways in
    which it is. The more ways there are, the more this second part weighs."""
    nodes = parsed.select("host", "nodes").distinct().select("host", F.inline("nodes"))
    by_path = ["host", "path"]
    texts = (nodes.groupBy(*by_path, "content").agg(F.count("*").alias("c"))
             .groupBy(*by_path).agg(F.sum("c").alias("pages"), F.sum(F.log("c")).alias("repeated"), F.count("*").alias("texts")))
    styles = (nodes.groupBy(*by_path, "style").agg(F.count("*").alias("c"))
              .groupBy(*by_path).agg(F.sum(F.col("c") * F.log("c")).alias("alike"), F.count("*").alias("styles")))
    m = F.log("pages")
    text = F.when(m > 0, 1 - F.col("repeated") / F.col("texts") / m).otherwise(1.0)
    build = F.when(m > 0, 1 - F.col("alike") / F.col("pages") / m).otherwise(1.0)
    weight = F.pow(F.lit(DECAY), F.col("styles"))
    tree = materialize(texts.join(styles, by_path).select(*by_path, "pages", "texts", ((1 - weight) * build + weight * text).alias("importance")), "style-trees")
    top = tree.where("instr(substr(path, 2), '/') = 0").groupBy("host").agg(F.max("importance").alias("top"))
    return tree.join(top, "host")


def template_nodes(tree: DataFrame) -> DataFrame:
    """host and path of the nodes to remove from a result of `node_importance`.

    A node whose text differs on most pages that have it is content, however alike it is built: the
    entropy of how it is built shrinks as a host grows. Nodes above such a node stay with it."""
    enough, differs = F.col("pages") >= MIN_PAGES, 2 * F.col("texts") >= F.col("pages")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    content = tree.where(enough & differs).select("host", F.explode(above).alias("path"))
    low = tree.where(enough & (F.col("importance") < F.least(F.lit(MIN_IMPORTANCE), F.col("top") / 2)))
    return low.join(content, ["host", "path"], "left_anti").select("host", "path")


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and `text` of every row of `pages` (page_id, url, html); other columns are ignored.

    Blocks are trimmed, their white space is single spaces, and they are joined by newlines. A page
    without main text, or whose html is null, has an empty text; an empty table gives an empty one. Pages without a host form one site.
    A node is removed if at least MIN_PAGES different pages of its host have it, its importance is below
    MIN_IMPORTANCE and half that of the whole page, and neither it nor a node in it has a text that differs
    on most pages. So pages that are copies of each other keep their text."""
    ship_package(pages.sparkSession)
    parse = F.arrow_udf(_parse, f"struct<blocks: {BLOCKS}, nodes: {NODES}>")
    parsed = materialize(
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), parse("html").alias("page"))
        .select("page_id", "url", "host", "page.*"), "parsed-pages")
    low = (template_nodes(node_importance(parsed))
           .groupBy("host").agg(F.collect_set("path").alias("low")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = parsed.select("page_id", "url", "host", "blocks", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int").alias("salt"))
    kept = F.filter("blocks", lambda block: ~F.exists(F.coalesce("low", F.array().cast("array<string>")),
                                                      lambda path: F.startswith(F.concat(block["path"], F.lit("/")), F.concat(path, F.lit("/")))))
    return salted.join(low, ["host", "salt"], "left").select("page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("text"))
