"""Extract the visible text of an HTML page as lines annotated with features derived from the markup.

The parser makes a single pass with a stack of open elements. It tolerates unbalanced tags and runs in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Tag names, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body br center details div dl fieldset figure header hgroup hr html main ol section summary "
    "table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes and ids that identify the article's container, and words that identify a part of the article.
_CONTENT_NAME_RE = re.compile(
    r"(?<!\S)(?:article|content|entry|main|post|story)(?:[-_]*(?:body|content|text))?(?!\S)"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names containing these words describe an element's context or topic rather than its role, e.g. `has-sidebar`.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
          |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
          |[!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile(r"class|id|role|hidden|itemprop|style")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits, already outside the Unicode range, because Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

UNMARKED, NAMED, MAIN, ARTICLE = range(4)


class Line(NamedTuple):
    """The text and markup features of one block.

    `zone` indicates whether the block is inside an article, the main element, or a container named as content.
    `furniture` is true for boilerplate.
    """

    text: str
    zone: int
    furniture: bool
    prose: bool
    mostly_links: bool


class _Scope(NamedTuple):
    name: str = ""
    zone: int = UNMARKED
    furniture: bool = False
    prose: bool = False
    link: bool = False
    hidden: bool = False
    byline: bool = False


def extract_lines(page: str | None) -> list[Line]:
    """Return text blocks in page order, with character references decoded and whitespace collapsed.

    `<br>` ends a block.
    """
    lines, runs = [], []
    for scope, text in _iter_text_runs(page or ""):
        if text is not None:
            runs.append(
                (scope, html.unescape(_DECIMAL_REFERENCE_RE.sub(r"&#\1", text)))
            )
        elif runs:
            if words := "".join(text for _, text in runs).split():
                lines.append(_build_line(" ".join(words), runs))
            runs = []
    return lines


def _build_line(text: str, runs: list[tuple[_Scope, str]]) -> Line:
    scope = next(scope for scope, run in runs if run.strip())
    link_chars = sum(len(run.strip()) for scope, run in runs if scope.link)
    return Line(
        text,
        scope.zone,
        scope.furniture or scope.byline,
        scope.prose,
        2 * link_chars > len(text),
    )


def _iter_text_runs(page: str) -> Iterator[tuple[_Scope, str | None]]:
    """Yield `(scope, text)` for each run of visible text, and `(scope, None)` at each block boundary."""
    stack = [_Scope()]
    open_tag_counts = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        while open_tag_counts[tag]:
            closed_tag = stack.pop().name
            open_tag_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    for markup in _MARKUP_RE.finditer(page):
        if markup.start() > position and not stack[-1].hidden:
            yield stack[-1], page[position : markup.start()]
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and not stack[-1].hidden:
            yield stack[-1], None
        if closing_slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            if tag in _BLOCK_TAGS and not stack[-1].hidden:
                close_tag("p")
            if tag == stack[-1].name and (tag in _IMPLICITLY_CLOSED_TAGS or tag == "p"):
                close_tag(tag)
            stack.append(_enter(stack[-1], tag, attributes.lower()))
            open_tag_counts[tag] += 1
    if not stack[-1].hidden:
        yield stack[-1], page[position:]
    yield stack[-1], None


def _enter(parent: _Scope, tag: str, attributes: str) -> _Scope:
    _, zone, boilerplate, prose, link, hidden, byline = parent
    role, words = tag, ()
    if tag not in ("html", "body") and _RELEVANT_ATTRIBUTE_RE.search(attributes):
        attrs = {
            key: "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        role = (
            "article"
            if attrs.get("itemprop") == "articlebody"
            else attrs.get("role", tag)
        )
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        words = _tokenize_names(names)
        if tag in _CONTAINER_TAGS and _CONTENT_NAME_RE.search(names):
            zone = max(zone, NAMED)
        hidden = (
            hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
    has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(words)
    if "main" in (tag, role):
        zone, boilerplate = max(zone, MAIN), False
    elif tag in _BOILERPLATE_TAGS or (has_boilerplate_name and tag in _BLOCK_TAGS):
        boilerplate = True
    elif tag == "header" or "header" in words:
        # An article header contains both the title, which is content, and the byline, which is boilerplate.
        boilerplate = boilerplate or (
            zone == UNMARKED and _ARTICLE_WORDS.isdisjoint(words)
        )
        byline = True
    if "article" in (tag, role):
        zone = ARTICLE
    hidden = (
        hidden
        or tag in _INVISIBLE_TAGS
        or (has_boilerplate_name and tag not in _BLOCK_TAGS)
    )
    byline = byline and tag not in _HEADING_TAGS
    return _Scope(
        tag,
        zone,
        boilerplate,
        prose or tag in _PROSE_TAGS,
        link or tag == "a",
        hidden,
        byline,
    )


def _tokenize_names(names: str) -> set[str]:
    words_per_name = (re.findall(r"[a-z]+", name) for name in names.split())
    return {
        word
        for words in words_per_name
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }
