"""Extract the main text of a page, given the subtrees that belong to its site's template."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from functools import cached_property
from itertools import accumulate, groupby

from chartwatch.llm.html_tree import BLOCK_BREAK, Element, Page

# Tags, and words in a class, id or role attribute, that identify boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav object select svg".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S*")


class PageLayout:
    """A parsed page and the article region identified by its markup."""

    def __init__(self, html: str | None):
        self._page = Page(html or "")
        self._elements = [element for element in self._page.elements if element.digest]
        self._is_furniture = self._covered(self._furniture())
        self._articles = self._standing("article") or self._standing("main")
        self._in_article = self._covered(self._articles)
        self._is_link = self._covered(
            element for element in self._elements if element.tag == "a"
        )

    def subtrees(self) -> Iterator[tuple[Element, int, int | None]]:
        """Yield each block element with text, its hash and its slot (None inside the article).

        The hash is odd inside the article and even elsewhere, so the two are counted separately.
        """
        for element in self._elements:
            if element.is_block:
                key, slot = (
                    int.from_bytes(h, signed=True)
                    for h in (element.digest, element.slot)
                )
                in_article = self._in_article[element.start]
                yield element, key & ~1 | in_article, None if in_article else slot

    def size(self, element: Element) -> int:
        """Count the text characters in an element, excluding links and boilerplate."""
        return self._chars_before[element.stop] - self._chars_before[element.start]

    def article_key(self) -> int:
        """Return a hash shared by duplicates of an article, regardless of surrounding content."""
        return int.from_bytes(self._core.digest, signed=True) if self._core else 0

    def main_text(
        self, template: Set[int], slots: Mapping[int, int] | None = None
    ) -> str:
        """Return the text left after removing template subtrees, template slots and boilerplate.

        ``slots`` maps each slot to the maximum `size` of element to remove from it. An article is
        kept if it is the page's only content, since pages that share it are duplicates. If the
        markup identifies no article, blocks that are mostly links are also removed.
        """
        slots, matched, removed = slots or {}, [], []
        for element, key, slot in self.subtrees():
            if key in template or slot in slots:
                matched.append(element)
                if key in template or self.size(element) <= slots[slot]:
                    removed.append(element)
        if removed and not self._articles and not self._text_without(matched):
            is_protected = self._covered(
                element for element in matched if element.holds(self._core)
            )
            removed = [
                element for element in removed if not is_protected[element.start]
            ]
        return self._text_without(removed) or self._text_without([])

    @cached_property
    def _chars_before(self) -> list[int]:
        flagged_pieces = zip(self._page.pieces, self._is_link, self._is_furniture)
        sizes = (
            0 if is_link or is_boilerplate else len((text or "").strip())
            for text, is_link, is_boilerplate in flagged_pieces
        )
        return list(accumulate(sizes, initial=0))

    @cached_property
    def _core(self) -> Element | None:
        """The longest tagged article, or else the longest block in the slot with the most text."""
        if self._articles:
            return max(self._articles, key=self.size)
        exclusive_sizes = {
            element: self.size(element)
            for element in self._elements
            if element.is_block
        }
        ancestors, slot_sizes = [], Counter()
        for block in exclusive_sizes:
            while ancestors and not ancestors[-1].holds(block):
                ancestors.pop()
            if ancestors:
                exclusive_sizes[ancestors[-1]] -= exclusive_sizes[block]
            ancestors.append(block)
        for block, size in exclusive_sizes.items():
            slot_sizes[block.slot] += size
        return max(
            exclusive_sizes,
            key=lambda block: (slot_sizes[block.slot], exclusive_sizes[block]),
            default=None,
        )

    def _text_without(self, removed: list[Element]) -> str:
        is_removed = self._covered(removed)
        is_link = self._is_link
        pieces = self._page.pieces

        def is_mostly_links(block: list[int]) -> bool:
            sizes = [(len(pieces[i].strip()), is_link[i]) for i in block]
            return 3 * sum(n for n, in_link in sizes if in_link) > 2 * sum(
                n for n, _ in sizes
            )

        texts = []
        for is_break, block in groupby(
            range(len(pieces)), lambda i: pieces[i] is BLOCK_BREAK
        ):
            if is_break:
                continue
            remaining = [
                i for i in block if not is_removed[i] and not self._is_furniture[i]
            ]
            if self._articles:
                remaining = [i for i in remaining if self._in_article[i]]
            elif is_mostly_links(remaining):
                continue
            texts.append(" ".join("".join(pieces[i] for i in remaining).split()))
        return "\n".join(filter(None, texts))

    def _standing(self, tag: str) -> list[Element]:
        matches = (element for element in self._elements if element.tag == tag)
        return [element for element in matches if not self._is_furniture[element.start]]

    def _furniture(self) -> list[Element]:
        """Return boilerplate elements, except those containing the article headline or ``main``."""
        boilerplate = [
            element for element in self._elements if _has_boilerplate_label(element)
        ]
        in_article = self._covered(
            e for e in self._elements if e.tag in ("article", "main")
        )
        in_boilerplate = self._covered(
            element for element in boilerplate if element.tag != "header"
        )
        headlines = [e for e in self._elements if e.tag == "h1" and in_article[e.start]]
        candidates = headlines + [
            element for element in self._elements if element.tag == "main"
        ]
        main_element = min(
            candidates, key=lambda element: in_boilerplate[element.start], default=None
        )
        return [
            element
            for element in boilerplate
            if not (main_element and element.holds(main_element))
        ]

    def _covered(self, elements: Iterable[Element]) -> bytearray:
        """Return a mask of the pieces inside any of the elements, given in document order."""
        mask = bytearray(len(self._page.pieces))
        covered_end = 0
        for element in elements:
            if element.stop > covered_end:
                mask[element.start : element.stop] = b"\1" * (
                    element.stop - element.start
                )
                covered_end = element.stop
        return mask


def _has_boilerplate_label(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    attrs = element.attributes
    if not attrs or element.tag in ("html", "body"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    is_heading = element.tag[1:].isdigit()
    attr_names = ("class", "role") if is_heading else ("class", "role", "id")
    labels = _LAYOUT_MODIFIER_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return not _BOILERPLATE_WORDS.isdisjoint(re.findall("[a-z]+", labels))
