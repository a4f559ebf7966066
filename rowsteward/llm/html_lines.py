"""Extract the visible text of an HTML page as one line per block, annotated with its position in the DOM.

The parser is lenient and runs in linear time. It tolerates missing or unmatched end tags and any nesting depth.
"""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones inferred from the markup. CHROME is the boilerplate around an article: menus, ads, comments.
CHROME, PAGE, MAIN, ARTICLE = range(4)

# HTML tags grouped by how the parser handles them.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist dialog object select svg template video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_TAGS = set("aside footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div fieldset form main section".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | set(_HEADING_LEVELS)
    | set(
        "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody td tfoot th thead tr ul".split()
    )
)
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# ARIA roles and class name words that indicate boilerplate. Names with a qualifier, like "has-sidebar", are ignored.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe topbar".split()
)
_QUALIFIERS = set("and category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Python rejects very long integer strings, so truncate to eight digits, which already exceeds the maximum code point.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Weight of an unambiguous boilerplate signal. Class names and forms are weak signals, as they may wrap the whole page.
_STRONG_BOILERPLATE_MARK = 1 << 30


class Line(NamedTuple):
    """A line of visible text. ``prose`` is its non-link character count, and ``heading`` its heading level or 0.

    ``box`` is the ID of the innermost container, and ``slot`` is a hash of that container's tag and class path.
    ``depth`` is the depth of the enclosing article, or of the container if there is none. ``joint_depth`` is the
    depth of the lowest common ancestor of this line and the previous one.
    """

    text: str
    zone: int
    prose: int
    heading: int
    box: int
    slot: int
    depth: int
    joint_depth: int


class _ElementContext(NamedTuple):
    """State inherited by an element's children. ``marks`` is a weighted count of ancestors that look like boilerplate."""

    zone: int = PAGE
    heading: int = 0
    box: int = 0
    slot: int = 0
    depth: int = 0
    marks: int = 0
    wrapper_marks: int = _STRONG_BOILERPLATE_MARK
    is_link: bool = False
    is_code: bool = False
    is_byline: bool = False
    is_unseen: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    leading_text, *parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    parser.add_text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _LineParser:
    def __init__(self) -> None:
        self._stack = [("", _ElementContext())]
        self._open = Counter()
        self._lines = []
        self._pieces = []
        self._linked = 0
        self._boxes = self._joint_depth = 0
        # Marks on ancestors of the main element or headline come from layout wrappers, not boilerplate.
        self._wrapper_marks = _STRONG_BOILERPLATE_MARK

    def add_text(self, text: str) -> None:
        context = self._stack[-1][1]
        if not context.is_unseen:
            self._pieces.append(
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._linked += context.is_link and len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        elif tag == "br":
            self._end_line()
        while tag in _IMPLIED_END_TAGS.get(self._stack[-1][0], ()):
            self.close(self._stack[-1][0])
        if (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and (tag in _BLOCK_TAGS or attributes[-1:] != "/")
        ):
            self._stack.append((tag, self._context_of(tag, attributes)))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open[tag]:
            if (closed_tag := self._stack[-1][0]) in _BLOCK_TAGS:
                self._end_line()
            self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._joint_depth = min(self._joint_depth, len(self._stack) - 1)

    def finish(self) -> list[Line]:
        self._end_line()
        max_marks = self._wrapper_marks % _STRONG_BOILERPLATE_MARK
        return [
            line._replace(zone=CHROME) if marks > max_marks else line
            for line, marks in self._lines
        ]

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            context = self._stack[-1][1]
            zone = CHROME if context.is_byline and not context.heading else context.zone
            prose_chars = max(len(text) - self._linked, 0)
            line = Line(
                text,
                zone,
                prose_chars,
                context.heading,
                context.box,
                context.slot,
                context.depth,
                self._joint_depth,
            )
            self._lines.append((line, context.marks))
            self._joint_depth = len(self._stack) - 1
        self._pieces, self._linked = [], 0

    def _context_of(self, tag: str, raw_attributes: str) -> _ElementContext:
        parent, updates = self._stack[-1][1], {}
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        role = attributes.get("role", "").lower()
        boilerplate_words = (
            set()
            if not attributes or parent.is_code or tag in _HEADING_LEVELS
            else _find_boilerplate_words(tag, attributes)
        )
        if (
            tag in _IGNORED_TAGS
            or (attributes and _is_hidden(attributes))
            or (boilerplate_words and tag not in _BLOCK_TAGS and not parent.heading)
        ):
            return parent._replace(is_unseen=True)
        if tag == "a" and "href" in attributes:
            return parent._replace(is_link=True)
        if tag in ("pre", "code"):
            return parent._replace(is_code=True)
        if tag not in _BLOCK_TAGS or parent.is_unseen:
            return parent

        depth = len(self._stack)
        if (
            tag in _CONTAINER_TAGS
            or ("class" in attributes and tag not in _HEADING_LEVELS)
            or (tag == "td" and parent.zone == PAGE)
        ):
            self._boxes += 1
            signature = " ".join(
                [tag, *_IDENTIFIER_WORD_PATTERN.findall(attributes.get("class", ""))]
            )
            updates = {
                "box": self._boxes,
                "slot": zlib.crc32(signature.encode(), parent.slot),
            }
            updates["depth"] = depth if parent.zone == PAGE else parent.depth
        if tag == "main" or role == "main":
            self._wrapper_marks = min(self._wrapper_marks, parent.marks)
            updates |= {"zone": MAIN, "depth": depth} if parent.zone == PAGE else {}
        elif parent.zone > PAGE and (
            tag == "header" or boilerplate_words == {"header"}
        ):
            updates["is_byline"] = True
        elif (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (tag == "article" and self._open["article"])
        ):
            updates["marks"] = parent.marks + _STRONG_BOILERPLATE_MARK
        elif boilerplate_words:
            updates["marks"] = parent.marks + 1
        elif tag == "form":
            updates["marks"] = updates["wrapper_marks"] = parent.marks + 1
        elif parent.zone < ARTICLE and "article" in (tag, role):
            updates |= {"zone": ARTICLE, "depth": depth, "wrapper_marks": parent.marks}
            if not parent.marks:
                self._wrapper_marks = 0
        elif tag in _HEADING_LEVELS:
            updates["heading"] = _HEADING_LEVELS[tag]
            if tag == "h1":
                self._wrapper_marks = min(self._wrapper_marks, parent.wrapper_marks)
        return parent._replace(**updates) if updates else parent


def _find_boilerplate_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate words that start or end a class name or id.

    Multi-word section ids are ignored because they often just repeat the section title.
    """
    tokenized_names = [
        _IDENTIFIER_WORD_PATTERN.findall(name)
        for name in attributes.get("class", "").split()
    ]
    id_words = _IDENTIFIER_WORD_PATTERN.findall(attributes.get("id", ""))
    tokenized_names += (
        [id_words]
        if tag in _BLOCK_TAGS and (tag != "section" or len(id_words) == 1)
        else []
    )
    unqualified_names = (
        words
        for words in tokenized_names
        if words and _QUALIFIERS.isdisjoint(map(str.lower, words))
    )
    return {
        word.lower() for words in unqualified_names for word in (words[0], words[-1])
    } & _BOILERPLATE_WORDS


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
