"""Lenient, linear-time HTML parser that splits a web page into text blocks and their containers."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from scoreloom.llm.html_marks import BoilerplateLikelihood, classify_element

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and values that large are not valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("main article section div td".split())
_CONTROL_TAGS = frozenset("button select template svg".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption tr th blockquote pre figure figcaption address details "
    "summary fieldset hr nav header footer aside form menu dialog".split()
)
# Elements with an optional end tag, mapped to the parents in which a new sibling implicitly closes the previous one.
_IMPLICIT_CLOSE_SCOPES = {
    "li": ("ul", "ol", "menu"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table",),
    "td": ("tr",),
    "th": ("tr",),
}

# Fraction of a container's score propagated to its parent, so the innermost one holding most of the text scores highest.
# Sections and descendants of an article element belong together, so they propagate a larger fraction.
_NESTED_SHARE, _PART_SHARE = 0.5, 0.8
# A boilerplate mark never removes the text of nested containers. It only lowers their weight as article candidates.
_WEIGHTS = {
    BoilerplateLikelihood.NONE: 1.0,
    BoilerplateLikelihood.FAINT: 0.25,
    BoilerplateLikelihood.LIKELY: 0.25,
    BoilerplateLikelihood.CERTAIN: 0.01,
}
_LINK_DENSITY_THRESHOLD = 0.5
# Path prefixes longer than this are replaced by their hash to keep parsing linear on deeply nested pages.
_MAX_LITERAL_PATH_LENGTH = 400


@dataclass(slots=True, eq=False)
class Region:
    """A container or boilerplate element, with its normalised DOM path, range of text blocks and score."""

    tag: str
    path: str
    parent: Region | None
    first: int
    mark: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    bonus: float = 1.0
    share: float = 1.0
    end: int = 0
    length: int = 0
    link_length: int = 0
    score: float = 0.0
    has_title: bool = False
    weight: float = 1.0
    is_candidate: bool = True
    # The nearest enclosing boilerplate region, which may be this region itself.
    fence: Region | None = None


class _Element(NamedTuple):
    tag: str
    region: Region
    is_muted: bool


class Page:
    """A parsed page: its text blocks and the regions that contain them."""

    def __init__(self, html: str):
        self._blocks: list[tuple[str, Region]] = []
        self._regions = [Region("body", "body", None, 0)]
        self._open = [_Element("", self._regions[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length, self._block_region = 0, self._regions[0]

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self._regions[0].end = len(self._blocks)
        self._weigh_regions()

    def best_container(self) -> Region:
        """Return the container with the most non-link, non-boilerplate text, expanded to its enclosing article.

        Containers marked as content are boosted, and those inside boilerplate are penalised. Boilerplate outside an
        article element never outranks that element. Ties go to the first container in document order.
        """
        candidates = [region for region in self._regions if region.is_candidate]
        article = max(
            (region for region in candidates if region.tag == "article"),
            key=_region_sort_key,
            default=None,
        )
        if article and (article.score or not article.length):
            article_range = range(article.first, article.end)
            candidates = [
                region
                for region in candidates
                if region.weight >= article.weight or region.first in article_range
            ]
        return _expand_region(
            max(
                candidates,
                key=lambda region: region.score * region.bonus * region.weight,
            )
        )

    def text_at(self, path: str) -> str:
        """Return the text of the containers at ``path``, one block per line, excluding nested boilerplate.

        Link-only containers are skipped as menus if another container at the same path has non-link text.
        """
        matches = [
            region
            for region in self._regions
            if region.path == path and region.is_candidate
        ]
        matches = [
            region
            for region in matches
            if region.score and region.mark != BoilerplateLikelihood.FAINT
        ] or matches
        blocks = (
            (block, container.fence)
            for container in matches
            for block in self._blocks[container.first : container.end]
        )
        return "\n".join(
            text
            for (text, region), enclosing_boilerplate in blocks
            if region.fence is enclosing_boilerplate
        )

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_tag("p")
            if tag in _IMPLICIT_CLOSE_SCOPES:
                self._end_sibling(_IMPLICIT_CLOSE_SCOPES[tag])
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or attributes.endswith("/")
            and not is_block
        ):
            return
        (_, region, skip_text), in_article = (
            self._open[-1],
            self._open_tags["article"] > 0,
        )
        segment, mark, bonus = classify_element(
            tag, attributes, in_article or self._open_tags["main"] > 0
        )
        if tag in _CONTAINER_TAGS or mark > (
            BoilerplateLikelihood.NONE if is_block else BoilerplateLikelihood.FAINT
        ):
            share = _PART_SHARE if tag == "section" or in_article else _NESTED_SHARE
            region = Region(
                tag,
                _extend_path(region.path, segment),
                region,
                len(self._blocks),
                mark,
                bonus,
                share,
            )
            self._regions.append(region)
        # Drop inline boilerplate immediately. Keep whole blocks until the article has been identified.
        if is_block:
            skip_text = skip_text and any(
                self._open_tags[control] for control in _CONTROL_TAGS
            )
        else:
            skip_text = (
                skip_text or tag in _CONTROL_TAGS or mark > BoilerplateLikelihood.FAINT
            )
        self._open.append(_Element(tag, region, skip_text))
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag must not close block elements opened inside that inline element.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _CONTROL_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def _end_sibling(self, parent_tags: tuple[str, ...]) -> None:
        if any(self._open_tags[parent] for parent in parent_tags):
            while self._open[-1].tag not in parent_tags:
                self._pop()

    def _pop(self) -> str:
        tag, region, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if region is not self._open[-1].region:
            region.end = len(self._blocks)
            region.parent.length += region.length
            region.parent.link_length += region.link_length
            if (
                region.mark == BoilerplateLikelihood.FAINT
                and region.link_length <= _LINK_DENSITY_THRESHOLD * region.length
            ):
                region.mark = BoilerplateLikelihood.NONE
            if not region.mark:
                region.parent.score += region.score * (
                    region.share if tag in _CONTAINER_TAGS else 1
                )
                region.parent.has_title |= region.has_title
        return tag

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_muted:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text))
                if "&" in text
                else text
            )
            self._texts.append(decoded)
            self._link_length += (
                len(" ".join(decoded.split())) + 1 if self._open_tags["a"] else 0
            )
            self._block_region = self._open[-1].region

    def _end_block(self) -> None:
        if self._texts:
            block = " ".join("".join(self._texts).split())
            region = self._block_region
            if block:
                self._blocks.append((block, region))
                link_length = min(self._link_length, len(block))
                region.length, region.link_length = (
                    region.length + len(block),
                    region.link_length + link_length,
                )
                region.score += len(block) - link_length
                region.has_title |= self._open_tags["h1"] > 0
            self._texts, self._link_length = [], 0

    def _weigh_regions(self) -> None:
        """Weight regions and flag article candidates. Inside ``CERTAIN`` boilerplate, only content containers qualify."""
        certain_boilerplate: set[Region] = set()
        for region in self._regions[1:]:
            region.fence = region if region.mark else region.parent.fence
            if region.tag != "main":
                region.weight = region.parent.weight * _WEIGHTS[region.mark]
                if (
                    region.mark == BoilerplateLikelihood.CERTAIN
                    or region.parent in certain_boilerplate
                ):
                    certain_boilerplate.add(region)
            is_container = (
                region.tag in _CONTAINER_TAGS
                or region.tag == "form"
                and region.has_title
            )
            region.is_candidate = is_container and (
                region.bonus > 1 or region not in certain_boilerplate
            )


def _region_sort_key(region: Region) -> tuple[float, float]:
    return region.weight, region.score


def _expand_region(best: Region) -> Region:
    """Expand a container to its enclosing article element, or else to the nearest content container with the title."""
    ancestors = [best]
    while ancestors[-1].parent and not ancestors[-1].mark:
        ancestors.append(ancestors[-1].parent)
    with_title = (
        region
        for region in ancestors
        if region.has_title and (region is best or region.bonus > 1)
    )
    return next(
        (region for region in ancestors if region.tag == "article"), None
    ) or next(with_title, best)


def _extend_path(path: str, segment: str) -> str:
    if len(path) > _MAX_LITERAL_PATH_LENGTH:
        path = hashlib.blake2b(path.encode(), digest_size=12).hexdigest()
    return f"{path}>{segment}"
