"""Extract the main text of web pages, using per-host voting to locate the content container.

The first pass scores each page's containers, and the page votes for the tag-and-class path of the
highest-scoring one. The second pass extracts the text under the host's winning paths. This finds the
article even on a page where it is shorter than the unlabelled boilerplate around it.

Text is dropped only on a strong signal: a tag, a role, or a class or id that clearly denotes boilerplate,
such as ``ad-slot``. A name that only contains a boilerplate word, such as ``social-policy``, at most lowers
the score. An element that wraps the article is kept regardless of its name.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
)

from caretrail.llm.corpus import staged
from caretrail.operators.skew import lookup_join

# Minimum vote count and share of the host's votes for a path to win. A host with several layouts can have several.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2

# The fraction of a container's score propagated to its parent, and the score multiplier for an article.
SCORE_DECAY = 0.6
ARTICLE_BONUS = 1.5
PATH_STEPS = 8

# Score multiplier for a container whose name, or an ancestor's, suggests boilerplate.
UNCERTAINTY_FACTOR = 0.25

# Maximum average link text length in a menu; bibliography links are longer.
MENU_LABEL_CHARS = 24

CONTAINER_TAGS = frozenset({"article", "main", "section", "div", "td"})
BOILERPLATE_TAGS = frozenset(
    {
        "nav",
        "aside",
        "footer",
        "menu",
        "dialog",
        "button",
        "select",
        "label",
        "svg",
        "object",
    }
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BLOCK_TAGS = CONTAINER_TAGS | {
    *HEADING_TAGS,
    *(
        "address",
        "aside",
        "blockquote",
        "caption",
        "center",
        "dd",
        "details",
        "dialog",
        "dl",
        "dt",
        "fieldset",
    ),
    *(
        "figcaption",
        "figure",
        "footer",
        "form",
        "header",
        "hr",
        "li",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
    ),
    *("summary", "table", "th", "tr", "ul"),
}
# Void elements, plus the document-level elements that are implied even when their tags are omitted.
NON_NESTING_TAGS = frozenset(
    (
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    )
    + ("html", "head", "body")
)
# An item is implicitly closed by the next one of its kind, unless a new list or table was opened in between.
_ITEM_KINDS = {
    "li": "item",
    "dt": "term",
    "dd": "term",
    "td": "cell",
    "th": "cell",
    "tr": "row",
}
_ITEM_SCOPE = frozenset({"ul", "ol", "dl", "menu", "table"})
# Classes and ids on these tags describe their text or table position, and inside code its syntax, not boilerplate.
_CONTENT_NAMED_TAGS = HEADING_TAGS | {"caption", "thead", "tbody", "tfoot", "tr", "th"}
_CODE_TAGS = frozenset({"pre", "code"})

# Words in a class, id or role that indicate menus, headers, footers, sidebars, notices, adverts and comments.
COMMENT_WORDS = frozenset({"comment", "comments", "replies", "respond", "discussion"})
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    (
        "nav",
        "navbar",
        "navigation",
        "menu",
        "menubar",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "toolbar",
        "topbar",
    )
    + ("header", "masthead", "banner", "footer", "contentinfo", "copyright")
    + (
        "sidebar",
        "aside",
        "complementary",
        "widget",
        "related",
        "recommended",
        "share",
        "sharing",
        "social",
    )
    + (
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "notice",
        "alert",
        "dialog",
        "modal",
        "popup",
        "disclaimer",
    )
    + ("ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored")
    + ("newsletter", "subscribe", "signup", "login", "search")
)
# Generic layout words, ignored when classifying a name such as "comment-list" or "site-footer".
LAYOUT_WORDS = frozenset(
    (
        "site",
        "page",
        "main",
        "global",
        "primary",
        "secondary",
        "top",
        "bottom",
        "left",
        "right",
        "inner",
        "inline",
    )
    + (
        "area",
        "bar",
        "block",
        "box",
        "container",
        "panel",
        "section",
        "slot",
        "unit",
        "wrap",
        "wrapper",
    )
    + (
        "articles",
        "body",
        "button",
        "buttons",
        "form",
        "icons",
        "item",
        "links",
        "list",
        "post",
        "posts",
        "thread",
    )
    + ("reader", "user")
)
# In an id, these words are more often an article's section title than a sign of boilerplate.
TOPIC_WORDS = frozenset(
    {
        "discussion",
        "search",
        "social",
        "related",
        "recommended",
        "consent",
        "sharing",
        "login",
    }
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z))
          | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe a page's state or topic rather than the element.
_MODIFIER_CLASS = re.compile("(?:has|with|no|is|tag|category)[-_]")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    step: str = ""  # path segment: the tag and its normalised classes
    path: str | None = None  # path of the nearest container, which may be this element
    hidden: bool = False
    labels: frozenset[str] = (
        frozenset()
    )  # boilerplate words found in its tag, classes, id or role
    is_marked: bool = (
        False  # whether its tag, role or an entire class or id identifies it as boilerplate
    )
    open_items: dict[str, str] | None = (
        None  # item kind -> open tag in the nearest list or table
    )
    is_article: bool = False
    in_article: bool = False
    in_link: bool = False
    in_code: bool = False
    in_heading: bool = False
    holds_headline: bool = False
    holds_heading: bool = False
    is_listing: bool = False  # an ordered list, or preceded by a heading
    doubted: bool = False
    dropped: bool = False
    articles: int = 0
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag, parent, tag, hidden=tag in BOILERPLATE_TAGS, is_article=tag == "article"
    )
    element.in_link, element.links = parent.in_link or tag == "a", int(tag == "a")
    element.in_code, element.in_heading = (
        parent.in_code or tag in _CODE_TAGS,
        parent.in_heading or tag in HEADING_TAGS,
    )
    element.open_items = {} if tag in _ITEM_SCOPE else parent.open_items
    if tag in _ITEM_KINDS:
        element.open_items = element.open_items | {_ITEM_KINDS[tag]: tag}
    if tag in ("header", "form"):
        element.labels, element.is_marked = frozenset({tag}), True
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        classes = [
            name
            for name in values.get("class", "").split()
            if not _MODIFIER_CLASS.match(name)
        ]
        if tag not in _CONTENT_NAMED_TAGS and not element.in_code:
            for name in (*classes, *values.get("role", "").split()):
                _classify_by_name(element, name, BOILERPLATE_WORDS)
            for name in values.get("id", "").split():
                _classify_by_name(element, name, BOILERPLATE_WORDS - TOPIC_WORDS)
        element.hidden |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        element.is_article |= values.get("itemprop") == "articleBody"
        # Strip digits, which vary by page rather than by layout. Fall back to the id if there is no class.
        normalised_names = {
            re.sub(r"\d+", "", name).lower()
            for name in classes or values.get("id", "").split()
        }
        element.step = ".".join([tag, *sorted(normalised_names)])
    element.articles = int(element.is_article)
    return element


def _classify_by_name(
    element: _Element, name: str, marker_words: frozenset[str]
) -> None:
    words = set(map(str.lower, _NAME_WORD.findall(name))) - LAYOUT_WORDS
    element.labels |= words & BOILERPLATE_WORDS
    element.is_marked |= bool(words) and words <= marker_words


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[int, _Element, str]]]:
    """Parse a page into its elements, parents first, and its text runs as (block index, element, text).

    As in a browser, omitted end tags are implied and unmatched ones are ignored.
    """
    current = _Element("body", None, "body", "body", open_items={})
    elements = [current]
    runs = []
    open_tags = Counter()
    block_index = 0
    tokens = _MARKUP.split(html) + [None] * 4
    after_heading = False

    def close_element(tag: str) -> _Element:
        element = current
        while True:
            open_tags[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    for i in range(0, len(tokens), 5):
        text, _, closing_slash, tag, attributes = tokens[i : i + 5]
        if text:
            runs.append((block_index, current, text))
            after_heading = after_heading if text.isspace() else current.in_heading
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            block_index += 1
            if not closing_slash and open_tags["p"]:
                current = close_element("p")
        if tag == "br":
            runs.append((block_index, current, " "))
        elif closing_slash:
            if open_tags[tag]:
                current = close_element(tag)
        elif tag not in NON_NESTING_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            if sibling_tag := current.open_items.get(_ITEM_KINDS.get(tag)):
                current = close_element(sibling_tag)
            current = _open_element(tag, attributes, current)
            current.is_listing = tag == "ol" or after_heading
            elements.append(current)
            open_tags[tag] += 1
    return elements, runs


def _score_containers(
    elements: list[_Element], runs: list[tuple[int, _Element, str]]
) -> list[_Element]:
    """Mark boilerplate as dropped and return the remaining containers, scored by non-link text length."""
    body, descendants = elements[0], elements[1:]
    for _, element, text in runs:
        num_chars = len(text.strip())
        element.chars += num_chars
        if element.in_link:
            element.link_chars += num_chars
        else:
            element.score += num_chars
    for element in reversed(descendants):
        parent = element.parent
        element.holds_headline |= element.tag in ("h1", "main")
        parent.holds_headline |= element.holds_headline
        parent.holds_heading |= element.holds_heading or element.tag in HEADING_TAGS
        parent.is_listing |= element.is_listing
        parent.is_article |= (
            element.tag == "h1"
            and parent.tag in CONTAINER_TAGS
            and not parent.is_marked
        )
        parent.articles += element.articles
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links

    for element in descendants:
        parent = element.parent
        element.in_article = parent.in_article or parent.is_article
        is_suspect = bool(element.labels) and not _is_article_header_or_wrapper(
            element, body
        )
        element.doubted = parent.doubted or is_suspect
        element.dropped = (
            parent.dropped
            or element.hidden
            or (is_suspect and element.is_marked)
            or _is_menu(element)
        )
        element.path = parent.path
        if element.tag in CONTAINER_TAGS:
            element.path = ">".join(
                [*parent.path.split(">")[1 - PATH_STEPS :], element.step]
            )

    for element in reversed(descendants):
        if not element.dropped:
            decays = element.tag in CONTAINER_TAGS and not element.in_article
            weight = UNCERTAINTY_FACTOR if element.doubted else 1
            element.parent.score += (
                element.score
                * (SCORE_DECAY if decays else 1)
                * (1 if element.parent.doubted else weight)
            )
            element.score *= weight * (ARTICLE_BONUS if element.is_article else 1)
    return [
        body,
        *(
            element
            for element in descendants
            if element.tag in CONTAINER_TAGS and not element.dropped
        ),
    ]


def _is_article_header_or_wrapper(element: _Element, body: _Element) -> bool:
    """Return whether an element with a boilerplate-like name is actually the article's header or wrapper."""
    has_most_text = (
        2 * (element.chars - element.link_chars) > body.chars - body.link_chars
    )
    if element.holds_headline:
        return (
            element.is_article
            or has_most_text
            or (element.labels == {"header"} and element.in_article)
        )
    if (
        element.in_article
        or element.articles < body.articles
        or element.labels & COMMENT_WORDS
    ):
        return False
    return element.articles > 0 or (
        has_most_text and (element.holds_heading or element.tag == "form")
    )


def _is_menu(element: _Element) -> bool:
    """Return whether an element consists mostly of short links, with no sign that they are content."""
    is_list = element.tag in CONTAINER_TAGS or element.tag in ("ul", "table")
    is_mostly_links = element.links >= 3 and 0.8 * element.chars < element.link_chars
    is_content = (
        element.holds_headline
        or element.is_listing
        or element.link_chars > MENU_LABEL_CHARS * element.links
    )
    return is_list and is_mostly_links and not is_content


def find_best_path(html: str) -> str | None:
    """Return the normalised path of the highest-scoring container, or None if the page has no content text."""
    best = max(_score_containers(*_parse_html(html)), key=attrgetter("score"))
    return best.path if best.score else None


def extract_page_text(html: str, winning_paths: Sequence[str] = ()) -> str:
    """Extract the text under the highest-scoring of ``winning_paths``, falling back to the page's own best path."""
    elements, runs = _parse_html(html)
    containers = _score_containers(elements, runs)
    matching_containers = [
        container for container in containers if container.path in winning_paths
    ]
    path = max(matching_containers or containers, key=attrgetter("score")).path
    content_elements = set()
    for element in elements:
        if not element.dropped and (
            element.path == path or element.parent in content_elements
        ):
            content_elements.add(element)
    runs_by_block = groupby(
        (run for run in runs if run[1] in content_elements), itemgetter(0)
    )
    blocks = (
        " ".join("".join(_decode_entities(text) for _, _, text in block).split())
        for _, block in runs_by_block
    )
    return "\n\n".join(filter(None, blocks))


def _decode_entities(text: str) -> str:
    # Truncate numbers too long to be code points, which could exceed Python's digit limit for int conversion.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def select_host_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return up to 1 / ``min_share`` ``winning_paths`` per ``host``, given ``host`` and ``html`` columns."""

    @arrow_udf("string")
    def best_path_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_path(html.as_py()) for html in documents], pa.string()
        )

    page_paths = pages.filter(col("host").isNotNull()).select(
        "host", best_path_udf("html").alias("path")
    )
    votes = staged(page_paths.groupBy("host", "path").count(), "path-votes").filter(
        col("path").isNotNull()
    )
    host_totals = votes.groupBy("host").agg(F.sum("count").alias("turnout"))
    # Each task keeps only the top paths per host, which bounds the rows for a host with very many layouts.
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    return (
        votes.withColumn("place", rank)
        .filter(col("place") <= int(1 / min_share))
        .join(host_totals, "host")
        .filter(
            (col("count") >= min_votes) & (col("count") >= min_share * col("turnout"))
        )
        .groupBy("host")
        .agg(sort_array(collect_list("path")).alias("winning_paths"))
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the article's blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.

    Null or empty HTML yields empty text, and pages are never truncated. A page without a usable URL does
    not vote. It falls back to its own scores, as does a page with none of its host's paths. Ties go to the
    first container. Each input row produces one output row, and duplicate rows and rows with a null id
    still vote. Other columns are ignored, and an empty input returns no rows.
    """

    @arrow_udf("string")
    def extract_text_udf(documents: pa.Array, paths: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html.as_py(), host_paths.as_py() or ())
            for html, host_paths in zip(documents, paths)
        ]
        return pa.array(texts, pa.string())

    host = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    with_host = pages.select(
        "page_id",
        "url",
        nullif(host, lit("")).alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    )
    joined = lookup_join(
        with_host,
        select_host_paths(with_host, min_votes, min_share),
        "host",
        ["page_id", "url"],
        "left",
    )
    return joined.select(
        "page_id", "url", extract_text_udf("html", "winning_paths").alias("text")
    )


def page_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the main text of each page and its length in code points."""
    return extract_main_text(
        spark.read.parquet(f"{source_dir}/pages.parquet")
    ).withColumn("n_chars", length("text").cast("long"))
