"""The text blocks of an HTML page, each with the elements around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Elements that run inside a line; every other tag ends a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements whose content is no text of the page, if they are closed. One left open hides nothing, but for
# the raw text of scripts and styles, which only their end tag ends.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "object"}
RAW = {"script", "style"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# The end tag of a head is optional. All that can stand in one is hidden or void, so other text is the
# page's, and a head counts as no element around it.
UNMARKED = {"head"}
# An element of a key closes an open one of its values.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements of a block's path that are told apart; of deeper ones the outermost and innermost halves count.
DEPTH = 64
_NAME = re.compile(r"[a-z][^\s/>]*", re.IGNORECASE)
# What follows a tag's name: a quote only opens a value behind an equals sign.
_REST = re.compile(r"""(?:[^>=]|=(?:\s*(?:"[^"]*"|'[^']*'))?)*+>""")
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in HIDDEN}
_TITLE = re.compile(r"<(/?)title(?=[\s/>])", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block tags; ``path`` names the elements around it and their classes, ids and roles."""

    text: str
    path: tuple[str, ...]
    linked: float  # the share of its characters inside links


def tags(page: str) -> Iterator[tuple[int, int, str | None, bool, str]]:
    """(start, end, name, whether it is an end tag, attributes) of every tag, in one pass.

    Comments, declarations and hidden elements have no name. Whatever can't be a
    tag is text. Each search that fails is remembered, so none is made twice and
    time grows with the length of the page alone.
    """
    last, loose, unclosed = page.rfind(">"), False, set()
    at = page.find("<")
    while 0 <= at < last:
        ending = page.startswith("/", at + 1)
        name = _NAME.match(page, at + 1 + ending)
        if name is None:
            if page.startswith("<!--", at):
                end = page.find("-->", at + 4) + 3
                end = end if end > 2 else len(page)
            elif page[at + 1] in "!?/":
                end = page.find(">", at) + 1
            else:
                at = page.find("<", at + 1)
                continue
            yield at, end, None, False, ""
        else:
            tag, rest = name[0].lower(), None if loose else _REST.match(page, name.end())
            # Without a ">" outside quotes up to the end of the page, quotes mean nothing.
            loose = rest is None
            end = rest.end() if rest else page.find(">", name.end()) + 1
            attributes = page[name.end():end - 1]
            hidden = None
            if not ending and tag == "title":
                found = _TITLE.search(page, end) if tag not in unclosed else None
                if found is None:
                    unclosed.add(tag)
                # A title left open ends at the next tag.
                hidden = page.find(">", found.end()) + 1 if found and found[1] else page.find("<", end)
                hidden = hidden if hidden > 0 else len(page)
            elif not ending and tag == "svg" and attributes.endswith("/"):
                hidden = end
            elif not ending and tag in HIDDEN:
                found = _ENDS[tag].search(page, end) if tag not in unclosed else None
                if found:
                    hidden = page.find(">", found.end()) + 1 or len(page)
                else:
                    unclosed.add(tag)
                    hidden = len(page) if tag in RAW else None
            if hidden is None:
                yield at, end, tag, ending, attributes
            else:
                end = hidden
                yield at, end, None, False, ""
        at = page.find("<", end)


def text_blocks(page: str) -> list[Block]:
    """All blocks with text, in page order.

    Character references are decoded once, white space becomes single spaces.
    Elements left open are closed by the next of their kind or by an outer end tag.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = 0

    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                around = open_tags if len(open_tags) <= DEPTH else open_tags[:DEPTH // 2] + open_tags[-DEPTH // 2:]
                path = tuple(name for _, names in around for name in names)
                blocks.append(Block(text, path, min(1.0, linked / len(text))))
            parts.clear()
            linked = 0

    def close(kinds: set[str]) -> None:
        if any(opened[kind] for kind in kinds):
            while True:
                tag, _ = open_tags.pop()
                opened[tag] -= 1
                if tag in kinds:
                    return

    at = 0
    for start, end, tag, ending, attributes in tags(page):
        if start > at:
            parts.append(page[at:start])
            linked += (start - at) * (links > 0)
        at = end
        if tag is None:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if ending else 1
            continue
        end_block()
        links = 0
        if ending:
            close({tag})
        elif tag not in VOID and tag not in UNMARKED:
            if tag in CLOSES:
                close(CLOSES[tag])
            names = [w for m in _NAMES.findall(attributes) for w in re.split(r"[\s_-]+", "".join(m).lower()) if w]
            open_tags.append((tag, (tag, *names)))
            opened[tag] += 1
    parts.append(page[at:])
    end_block()
    return blocks
