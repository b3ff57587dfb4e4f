"""Split HTML, even if malformed, into text blocks with their root-to-leaf tag paths."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by role.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "iframe noscript script select style svg template textarea title"
)
_LEAF_BLOCK_TAGS = _name_set("h1 h2 h3 h4 h5 h6 p")
_BOILERPLATE_TAGS = _name_set("aside button dialog footer form header menu nav")
_BLOCK_TAGS = (
    _LEAF_BLOCK_TAGS
    | _BOILERPLATE_TAGS - {"button"}
    | _name_set(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
        "hgroup hr li main ol pre section summary table td th tr ul"
    )
)
_IMPLIED_END_TAGS = {"li": ["li"], "dd": ["dd", "dt"], "dt": ["dd", "dt"]}
_IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"]}

# Keywords in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget"
)
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]+")

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# As in browsers, elements nested deeper than this become siblings; their text is kept.
_MAX_DEPTH = 256


class TagPath(NamedTuple):
    """A text's enclosing blocks, as ``tag`` or ``tag.class``, and their boilerplate markers."""

    steps: tuple[str, ...] = ()
    furniture: frozenset[str] = frozenset()


class _Element(NamedTuple):
    name: str
    path: TagPath
    block_depth: int
    is_link: bool


def extract_text_blocks(page: str) -> Iterator[tuple[TagPath, str, int]]:
    """Yield the path, normalized text and link character count of each non-empty block in order.

    The path of a container or list item that is mostly link text ends in ``a``.
    """
    stack = [_Element("", TagPath(), 0, False)]
    parts = []
    link_chars = 0
    for text, is_closing, name, attributes in _tokenize_html(page):
        current = stack[-1]
        block = stack[current.block_depth]
        if text and current.path.furniture == block.path.furniture:
            parts.append(html.unescape(text))
            link_chars += len(parts[-1].strip()) if current.is_link else 0
        if name == "br":
            parts.append(" ")
        elif parts and (name in _BLOCK_TAGS or name is None):
            if normalized := " ".join("".join(parts).split()):
                is_link = (
                    block.name not in _LEAF_BLOCK_TAGS
                    and link_chars > len(normalized) / 2
                )
                steps = block.path.steps + ("a",) * is_link
                yield block.path._replace(steps=steps), normalized, min(
                    link_chars, len(normalized)
                )
            parts, link_chars = [], 0
        if is_closing:
            _close_element(stack, name)
        elif name and name not in _VOID_TAGS:
            _open_element(stack, name, attributes)


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield each text run with the tag that follows it.

    The tag name is ``''`` for ignored markup and ``None`` at the end of the page.
    """
    position = 0
    while tag := _TAG_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        is_closing = tag[1] == "/"
        name = (tag[2] or "").lower()
        attributes = tag[3] or ""
        if name in _IGNORED_TAGS and not is_closing and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end() if end_tag else len(page)
        is_ignored = name in _IGNORED_TAGS or name in ("html", "head", "body")
        yield text, is_closing and not is_ignored, (
            "" if is_ignored else name
        ), attributes
    yield page[position:], False, None, ""


def _open_element(stack: list[_Element], name: str, attributes: str) -> None:
    while name in _BLOCK_TAGS:
        enclosing = stack[stack[-1].block_depth].name
        if (
            enclosing not in _LEAF_BLOCK_TAGS
            and enclosing not in _IMPLIED_END_TAGS.get(name, ())
        ):
            break
        del stack[stack[-1].block_depth :]
    del stack[_MAX_DEPTH:]
    parent = stack[-1]
    steps, inherited_markers = parent.path
    label, markers = (
        _classify_attributes(attributes) if attributes else ("", frozenset())
    )
    if name in _BOILERPLATE_TAGS:
        markers |= {name}
    elif name == "main":
        inherited_markers &= {"hidden"}
    elif name == "article":
        # Articles don't belong in these tags, so they either wrap the page or were never closed.
        inherited_markers -= {"form", "header", "menu", "nav"}
    elif name == "h1" and any(step.startswith(("article", "main")) for step in steps):
        inherited_markers -= {"header"}
    is_block = name in _BLOCK_TAGS
    path = TagPath(
        (*steps, name + label) if is_block else steps, inherited_markers | markers
    )
    depth = len(stack) if is_block else parent.block_depth
    stack.append(
        _Element(
            name, path, depth, parent.is_link or name == "a" and "href" in attributes
        )
    )


def _close_element(stack: list[_Element], name: str) -> None:
    """Close the innermost element with this name, if any. An inline tag cannot close a block."""
    stop_depth = 0 if name in _BLOCK_TAGS else stack[-1].block_depth
    for depth in range(len(stack) - 1, stop_depth, -1):
        if stack[depth].name == name:
            del stack[depth:]
            return


def _classify_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label (its first class name, or its id) and its boilerplate markers."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    markers = _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers))
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    label = [
        *values.get("class", "").split(),
        values.get("id", "").rstrip("0123456789"),
    ][0]
    return f".{_NUMERIC_SUFFIX_PATTERN.sub('', label)}" if label else "", markers
