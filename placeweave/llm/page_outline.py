"""Parse a page into its part of the site style tree: block-level elements and their text blocks.

This runs on executors. Elements from different pages map to the same tree node if they share a host
and the same chain of tags, classes and positions from the root. ``path`` is the hash of that chain.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Roles inferred from an element's own markup. BOX is a container and FURNITURE is boilerplate.
PLAIN, BOX, MAIN, ARTICLE, TITLE, HEADING, HEADER, FURNITURE = range(8)

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = set("html body div section center table tbody tr td".split())
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Each of these gets its own node, whereas sibling paragraphs or list items of one name share a node.
_NUMBERED_TAGS = (
    _CONTAINER_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS | {"main", "article", "header"}
)
_BLOCK_TAGS = _NUMBERED_TAGS | set(
    "p hgroup pre blockquote ul ol li dl dt dd thead tfoot th caption figure figcaption address "
    "details summary fieldset".split()
)
_VOID_TAGS = set(
    "area base br col embed head hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "button select svg template iframe object canvas audio video".split()
)
# Open elements that a start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)
# Keywords in class, id and role attributes: those that indicate boilerplate, those that could
# equally name a topic, and those that only describe a position in the layout.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement sponsored promo nav navbar breadcrumb breadcrumbs "
    "pagination sidebar widget masthead footer contentinfo popup newsletter signup comment comments "
    "anzeige werbung kommentar kommentare publicite commentaire commentaires publicidad comentario "
    "comentarios pubblicita commenti reacties".split()
)
_AMBIGUOUS_WORDS = set(
    "banner complementary consent cookie cookies copyright dialog menu modal navigation notice "
    "related replies reply share sharing social sponsor subscribe".split()
)
_LAYOUT_WORDS = set(
    "area article articles bar block bottom box buttons container icons inner item left links list "
    "main page post posts primary right secondary section site slot top wrap wrapper".split()
)


@dataclass(slots=True)
class Node:
    """The elements of one page that share a ``path``. Parents are ordered before their children."""

    path: int
    parent: int
    role: int
    kind: int = 0
    chars: int = 0
    link_chars: int = 0
    in_article: bool = False
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    in_link: bool = False
    unseen: bool = False
    children: dict[str, int] = field(default_factory=dict)


def hash_int64(text: str) -> int:
    """Return a hash of ``text`` that fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


class Outline:
    """A parsed page: its ``nodes``, and its ``blocks`` as (node index, text) in document order."""

    def __init__(self, html: str, site: str):
        self.nodes = [Node(hash_int64(site), -1, BOX)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0)]
        self._open_tags = Counter()
        self._indexes, self._text = {}, []
        for _, closing, tag, attributes, text in map(
            re.Match.groups, _TOKEN_PATTERN.finditer(html)
        ):
            if text:
                self._add_text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._text.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if current.in_link:
                self.nodes[current.node].link_chars += len(
                    " ".join(self._text[-1].split())
                )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append((self._stack[-1].node, text))
            self.nodes[self._stack[-1].node].chars += len(text)
        self._text.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self._end_block()
            return
        name, role, is_hidden = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._stack[-1].tag)
            self._end_block()
        parent = self._stack[-1]
        node_index = (
            self._child(parent, tag, name, role) if tag in _BLOCK_TAGS else parent.node
        )
        is_hidden = (
            parent.unseen or is_hidden or role == FURNITURE and tag not in _BLOCK_TAGS
        )
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        self._stack.append(_OpenElement(tag, node_index, in_link, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close ``tag`` and its open descendants. An inline end tag never closes a block element."""
        if not self._open_tags[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        while tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _child(self, parent: _OpenElement, tag: str, name: str, role: int) -> int:
        parent_node = self.nodes[parent.node]
        if parent_node.style[-1:] != [name]:
            parent_node.style.append(name)
        position = 0
        if tag in _NUMBERED_TAGS:
            position = parent.children[name] = parent.children.get(name, 0) + 1
        index = self._indexes.setdefault((parent.node, name, position), len(self.nodes))
        if index == len(self.nodes):
            # Unlabelled containers give no sign of being related, so they get no kind.
            kind = 0 if name in ("div", "tr", "td") else hash_int64(name)
            path = hash_int64(f"{parent_node.path}/{name}/{position}")
            in_article = parent_node.in_article or role in (MAIN, ARTICLE)
            self.nodes.append(
                Node(path, parent.node, role, kind, in_article=in_article)
            )
        return index


def _classify_element(tag: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's name in the style tree, its role, and whether it is hidden."""
    matches = _ATTRIBUTE_PATTERN.findall(attributes.lower())
    attrs = {key: "".join(value) for key, *value in matches}
    words = []
    is_boilerplate = tag in _BOILERPLATE_TAGS
    for key in ("class", "id", "role"):
        for label in attrs.get(key, "").split():
            # A label like "has-sidebar" or "tag-social" describes the page rather than the element.
            if not re.match("(has|with|no|tag|category)-", label):
                words += (label_words := re.findall("[a-z]+", label))
                is_boilerplate |= _is_boilerplate_label(
                    label_words, strictly=key == "id" or tag == "article"
                )
    is_hidden = (
        tag in _NON_TEXT_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )
    is_hidden = (
        is_hidden
        or "style" in attrs
        and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    if tag == "main" or attrs.get("role") == "main":
        role = MAIN
    elif is_boilerplate and tag not in ("html", "body"):
        role = FURNITURE
    elif tag in _HEADING_TAGS:
        role = TITLE if tag == "h1" else HEADING
    elif tag == "header" or tag == "div" and "header" in words:
        role = HEADER
    else:
        role = ARTICLE if tag == "article" else BOX if tag in _CONTAINER_TAGS else PLAIN
    return ".".join([tag, *words]), role, is_hidden


def _is_boilerplate_label(words: list[str], strictly: bool) -> bool:
    """Check whether a label's non-layout words are all boilerplate or ambiguous keywords.

    Unless ``strictly`` is set, starting or ending with a boilerplate keyword also matches. Ids are
    often derived from headings ("social-history") and an article's classes describe its state
    ("comments-open"), so both are matched strictly.
    """
    keywords = [word for word in words if word not in _LAYOUT_WORDS]
    if all(word in _BOILERPLATE_WORDS or word in _AMBIGUOUS_WORDS for word in keywords):
        return bool(keywords)
    return not strictly and not _BOILERPLATE_WORDS.isdisjoint(
        [keywords[0], keywords[-1]]
    )
