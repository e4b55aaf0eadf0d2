"""Main content extraction from HTML using tag-path ratios.

Article content tends to be concentrated in a few root-to-leaf tag paths rich in text and punctuation, while
boilerplate such as menus and notices is spread over other paths in short fragments. Each text block
therefore uses its path's total and average character and punctuation counts as features. These are smoothed
towards the highest values in the same container, so headings, lists and tables benefit from surrounding
paragraphs, and then combined into one score per path. Paths scoring close to the page's best are selected.
Totals grow with article length, so containers next to the best path, such as the lead paragraph's, only need
comparable averages. Each page is processed independently, so no shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Collection, Hashable, Iterator
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.corpus import split_batches, text_or_empty

# HTML tag categories. Unlisted tags are treated as inline and do not end a text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre address caption figcaption".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "html body main article section div center header footer nav aside menu dialog form fieldset figure "
    "details summary hgroup ul ol dl table thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style noscript noframes template iframe object svg canvas audio video button select "
    "datalist textarea label".split()
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Score multipliers for text nested under each tag. `form` is nonzero because it may wrap a whole page.
TAG_PRIORS = {"article": 4.0, "main": 2.0, "form": 0.05} | dict.fromkeys(
    ("header", "footer", "nav", "aside", "menu", "dialog"), 0.0
)

# Words in a class, id or role that indicate boilerplate, and words that only describe layout.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond share sharing sidebar sidenav signup social "
    "sponsor sponsored subscribe toolbar topbar topnav widget".split()
)
LAYOUT_WORDS = frozenset("has no with without layout category tag".split())

# Words that mark a header as part of the article, as in "entry-header".
ARTICLE_WORDS = frozenset("article entry post story".split())

# Minimum non-link characters for an element with a headline to count as an article despite boilerplate names.
MIN_ARTICLE_CHARS = 200

PUNCTUATION = ".,;:!?。，、！？"

# Smoothing weight given to the highest ratios among surrounding blocks.
SMOOTHING = 0.5

# Smoothing only boosts paths whose link-adjusted prior is at least this fraction of the main path's.
MIN_PRIOR_FOR_BOOST = 0.1

_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HUGE_REFERENCE = re.compile(r"&#\d{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(\d+|no|reader|user) (comments?|responses?|replies)|comments \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(column: str = "html", threshold: float = 0.25) -> Column:
    """Extract the text blocks whose path scores at least `threshold` times the best score, in document order.

    Unless the best path is inside an `<article>`, nearby blocks can also meet the threshold on their
    averages alone, so that a long article body does not cause its lead paragraph to be dropped.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space.
    Malformed HTML is parsed on a best-effort basis. Null or boilerplate-only pages yield an empty string.
    """

    @F.arrow_udf("string")
    def extract_article_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in split_batches(batches):
            yield pa.array(
                [_extract_article(html, threshold) for html in pages.to_pylist()],
                pa.string(),
            )

    return extract_article_udf(F.make_valid_utf8(text_or_empty(column)))


class _Element(NamedTuple):
    """An open HTML element. Only block elements extend the path; inline elements inherit their block's state.

    Block elements get IDs (`number`) in document order. `article` is the outermost enclosing article's ID.
    """

    tag: str = ""
    block_tag: str = ""
    number: int = 0
    path: int = 0
    article: int = 0
    prior: float = 1.0
    is_link: bool = False
    is_unseen: bool = False


class _Block(NamedTuple):
    """A text block, with the IDs of its element and of the container it shares with related blocks."""

    text: str
    tag: str
    path: int
    prior: float
    element: int
    container: int
    n_link_chars: int
    article: int


def _extract_article(html: str, threshold: float) -> str:
    parser = _BlockParser()
    if not (blocks := parser.read(html)):
        return ""
    if wrappers := _find_misclassified_wrappers(blocks, parser.parents):
        parser = _BlockParser(wrappers)
        blocks = parser.read(html)
    texts, tags, *columns = zip(*blocks)
    path, prior, element, container, n_link_chars, article = map(np.array, columns)

    def sum_by_path(values) -> np.ndarray:
        return np.bincount(path, values)[path]

    n_blocks = sum_by_path(None)
    n_chars = sum_by_path([len(text) for text in texts])
    n_punctuation = n_blocks + sum_by_path(
        [sum(map(text.count, PUNCTUATION)) for text in texts]
    )
    adjusted_prior = prior * np.maximum(1 - sum_by_path(n_link_chars) / n_chars, 0)
    ratios = (
        adjusted_prior
        * [n_chars, n_chars / n_blocks, n_punctuation, n_punctuation / n_blocks]
    ).T

    context_ratios = _max_ancestor_ratios(ratios, container, parser.parents)[element]
    # A headline often sits just outside the container of the text it introduces.
    for i, (tag, next_tag) in enumerate(pairwise(tags)):
        if tag == "h1" and next_tag not in HEADING_TAGS:
            context_ratios[i] = np.maximum(context_ratios[i], context_ratios[i + 1])

    # Boost headings surrounded by content, but not ads or link lists embedded in the article.
    smoothing_weight = SMOOTHING * (
        adjusted_prior >= MIN_PRIOR_FOR_BOOST * adjusted_prior[ratios[:, 0].argmax()]
    )
    smoothed = ratios + smoothing_weight[:, None] * (context_ratios - ratios)

    scores = np.zeros(path.max() + 1)
    np.maximum.at(scores, path, smoothed.prod(axis=1) ** (1 / smoothed.shape[1]))
    is_content = scores[path] >= max(threshold * scores.max(), 1)
    is_best_path = path == scores.argmax()
    if is_content.any() and not article[is_best_path].any():
        averages = np.zeros(len(scores))
        np.maximum.at(averages, path, np.sqrt(smoothed[:, 1] * smoothed[:, 3]))
        is_prose = averages[path] >= max(threshold * averages[scores.argmax()], 1)
        candidates = element[is_prose | (np.array(tags) == "h1")]
        is_content |= (
            is_prose
            & _common_ancestor_mask(
                container[is_best_path], candidates, parser.parents
            )[element]
        )
    return " ".join(text for text, is_selected in zip(texts, is_content) if is_selected)


def _common_ancestor_mask(
    containers: np.ndarray, candidates: np.ndarray, parents: list[int]
) -> np.ndarray:
    """Return a subtree mask for the nearest common ancestor of `containers` with additional `candidates`."""
    n_containers = Counter(containers.tolist())
    n_candidates = Counter(candidates.tolist())
    for element in range(len(parents) - 1, 0, -1):
        n_containers[parents[element]] += n_containers[element]
        n_candidates[parents[element]] += n_candidates[element]
    ancestor = lowest_ancestor = max(
        element for element, count in n_containers.items() if count == len(containers)
    )
    while ancestor and n_candidates[ancestor] == n_candidates[lowest_ancestor]:
        ancestor = parents[ancestor]
    in_subtree = np.arange(len(parents)) == ancestor
    for element in range(ancestor + 1, len(parents)):
        in_subtree[element] = in_subtree[parents[element]]
    return in_subtree


def _find_misclassified_wrappers(blocks: list[_Block], parents: list[int]) -> set[int]:
    """Find elements containing a headline and prose if names like "content-sidebar-wrap" excluded the article."""
    if any(block.prior > 1 or block.prior and block.tag == "h1" for block in blocks):
        return set()
    if (
        sum(len(block.text) - block.n_link_chars for block in blocks if block.prior)
        >= MIN_ARTICLE_CHARS
    ):
        return set()
    n_headlines, n_chars = Counter(), Counter()
    for block in blocks:
        n_headlines[block.element] += block.tag == "h1"
        n_chars[block.element] += len(block.text) - block.n_link_chars
    for element in range(len(parents) - 1, 0, -1):
        n_headlines[parents[element]] += n_headlines[element]
        n_chars[parents[element]] += n_chars[element]
    return {
        element
        for element in n_chars
        if n_headlines[element] and n_chars[element] >= MIN_ARTICLE_CHARS
    }


def _max_ancestor_ratios(
    ratios: np.ndarray, container: np.ndarray, parents: list[int]
) -> np.ndarray:
    """Return each element's maximum ratios over blocks whose container is that element or an ancestor."""
    max_ratios = np.zeros((len(parents), ratios.shape[1]))
    ancestors = np.array(parents)
    np.maximum.at(max_ratios, container, ratios)
    while ancestors.any():
        max_ratios = np.maximum(max_ratios, max_ratios[ancestors])
        ancestors = ancestors[ancestors]
    return np.maximum(max_ratios, max_ratios[0])


class _BlockParser(HTMLParser):
    """Parser that splits a page into visible text blocks and assigns IDs to their tag and class paths.

    `parents` maps each block element's ID to its parent's, with 0 as the document root. Elements whose IDs
    are in `wrappers` are exempt from name-based boilerplate detection.
    """

    def __init__(self, wrappers: Collection[int] = ()):
        super().__init__(convert_charrefs=True)
        self.parents, self._wrappers = [0], wrappers
        self._open, self._n_open = [_Element()], Counter()
        self._paths, self._blocks = {}, []
        self._parts, self._n_link_chars = [], 0

    def read(self, html: str) -> list[_Block]:
        # HTMLParser fails on oversized numeric character references and unknown marked sections. Treat them
        # as a replacement character and a comment respectively, as browsers do.
        self.feed(_HUGE_REFERENCE.sub("&#xFFFD;", html).replace("<![", "<!-["))
        # Flush trailing text without calling `close`, which takes quadratic time on unterminated markup.
        self.feed("<br>")
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self._parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        self._open.append(
            self._child(
                self._open[-1], tag, {name: value or "" for name, value in attrs}
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._n_open[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._n_link_chars += len(data.strip()) * self._open[-1].is_link

    def _child(self, parent: _Element, tag: str, attrs: dict[str, str]) -> _Element:
        # Links lower a block's score, except within an article's paragraphs and headings.
        in_prose = parent.article and parent.block_tag in TEXT_TAGS - {"li"}
        is_link = parent.is_link or (tag == "a" and "href" in attrs and not in_prose)
        is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
        is_excluded = parent.is_unseen or is_hidden or tag in NON_CONTENT_TAGS
        names = _tokenize_names(tag, attrs)
        if tag not in BLOCK_TAGS:
            # In code blocks, a class such as "comment" indicates syntax highlighting rather than boilerplate.
            if names and not (self._n_open["pre"] or self._n_open["code"]):
                is_excluded = is_excluded or _is_boilerplate(
                    names, bool(parent.article)
                )
            return parent._replace(tag=tag, is_link=is_link, is_unseen=is_excluded)
        element_id = len(self.parents)
        self.parents.append(parent.number)
        # Distinguish unnamed top-level divs, and table cells containing blocks, by document position.
        is_unnamed_region = tag == "div" and not names and parent.block_tag == "body"
        position_key = (
            parent.number
            if parent.block_tag == "td"
            else element_id * is_unnamed_region
        )
        path = self._path(parent.path, tag, position_key, *names)
        article_id = parent.article or element_id * (tag == "article")
        prior = _content_prior(
            parent, tag, [] if element_id in self._wrappers else names
        )
        return _Element(
            tag, tag, element_id, path, article_id, prior, is_link, is_excluded
        )

    def _path(self, parent_path: int, *segment: Hashable) -> int:
        return self._paths.setdefault((parent_path, *segment), len(self._paths) + 1)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            if self._open[-1].block_tag in HEADING_TAGS - {
                "h1"
            } and _COMMENTS_HEADING.fullmatch(text):
                self._enter_comments()
            element = self._open[-1]
            nearest_container = (
                self.parents[element.number]
                if element.block_tag in TEXT_TAGS
                else element.number
            )
            # Link-only blocks get a separate path ending in `a`.
            path = (
                self._path(element.path, "a")
                if self._n_link_chars >= len(text)
                else element.path
            )
            container = element.article or nearest_container
            block_fields = (
                path,
                element.prior,
                element.number,
                container,
                self._n_link_chars,
                element.article,
            )
            self._blocks.append(_Block(text, element.block_tag, *block_fields))
        self._parts, self._n_link_chars = [], 0

    def _enter_comments(self) -> None:
        """Move the current heading and the rest of its parent element to comment paths with a zero prior."""
        section_id = self.parents[self._open[-1].number]
        for i in reversed(range(len(self._open))):
            if (element := self._open[i]).number < section_id or not element.prior:
                break
            self._open[i] = element._replace(
                path=self._path(element.path, "comments"), prior=0.0
            )


def _tokenize_names(tag: str, attrs: dict[str, str]) -> list[frozenset[str]]:
    """Split each class, id, role and custom tag into words. Skip heading ids, which only repeat the heading."""
    id_attr = "" if tag in HEADING_TAGS else attrs.get("id", "")
    names = " ".join(
        [
            attrs.get("class", ""),
            id_attr,
            attrs.get("role", ""),
            tag if "-" in tag else "",
        ]
    )
    return [
        frozenset(map(str.lower, _NAME_WORD.findall(name))) for name in names.split()
    ]


def _is_boilerplate(names: list[frozenset[str]], in_article: bool) -> bool:
    keywords = (
        BOILERPLATE_WORDS - {"header"} if in_article and names else BOILERPLATE_WORDS
    )
    return any(words & keywords and not words & LAYOUT_WORDS for words in names)


def _content_prior(parent: _Element, tag: str, names: list[frozenset[str]]) -> float:
    """Compute a block element's score multiplier from its ancestors, tag and tokenized names."""
    if tag in ("html", "body", "main"):
        return TAG_PRIORS.get(tag, 1.0)
    # A header inside an article contains the headline, so it is not boilerplate.
    in_article = (
        parent.article
        or parent.block_tag == "main"
        or any(words & ARTICLE_WORDS for words in names)
    )
    if _is_boilerplate(names, bool(in_article)):
        return 0.0
    is_article_part = (tag == "header" and in_article) or (
        tag == "article" and parent.article
    )
    return parent.prior * (1.0 if is_article_part else TAG_PRIORS.get(tag, 1.0))
