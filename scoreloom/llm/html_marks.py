"""Classify HTML elements as main content or boilerplate from their tag, classes, id and role."""

from __future__ import annotations

import functools
import re
from enum import IntEnum
from typing import NamedTuple

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# State and topic classes, such as has-sidebar or tag-cookies, do not indicate the element's purpose.
_STATE_OR_TOPIC = re.compile("(has|is|no|with|tag|category)[-_]")

_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords found in a class, id or role, grouped as boilerplate, main content or neutral.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer contentinfo sidebar aside complementary widget related share "
    "social cookie cookies consent notice alert popup modal newsletter subscribe signup login comment comments "
    "reply replies".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NEUTRAL_WORDS = _CONTENT_WORDS | frozenset(
    "area bar block body bottom box container item left list page reader right section site slot text thread top "
    "user wrap wrapper".split()
)
# Boilerplate keywords that sites also use for full-page layout wrappers.
_LAYOUT_WORDS = frozenset(["sidebar", "widget"])


class BoilerplateLikelihood(IntEnum):
    """Confidence that an element is boilerplate."""

    NONE = 0
    # An id that merely contains a boilerplate keyword, as section anchors do. Also requires high link density.
    FAINT = 1
    # A form, or an ambiguous name that could also describe the page layout.
    LIKELY = 2
    CERTAIN = 3


class ElementTraits(NamedTuple):
    """An element's generalised path segment (``step``), boilerplate likelihood (``mark``) and score multiplier (``bonus``)."""

    step: str
    mark: BoilerplateLikelihood
    bonus: float


def classify_element(tag: str, attributes: str, owns_header: bool) -> ElementTraits:
    """Classify an element. If ``owns_header`` is set, headers hold the article's title and are not boilerplate."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _compute_traits(
        tag,
        attrs.get("class", ""),
        f"{attrs.get('id', '')} {attrs.get('role', '')}",
        is_hidden,
        owns_header,
    )


@functools.lru_cache(maxsize=4096)
def _compute_traits(
    tag: str, classes: str, id_and_role: str, is_hidden: bool, owns_header: bool
) -> ElementTraits:
    def is_boilerplate_name(tokens: set[str]) -> bool:
        return (
            bool(tokens & boilerplate_words)
            and tokens <= boilerplate_words | _NEUTRAL_WORDS
        )

    exemptions = {"header"} if owns_header else set()
    boilerplate_words = _BOILERPLATE_WORDS - exemptions
    class_names = [name for name in classes.split() if not _STATE_OR_TOPIC.match(name)]
    class_tokens = _tokenize_names(class_names)
    id_role_tokens = _tokenize_names(
        [] if tag in _HEADING_TAGS else id_and_role.split()
    )
    class_matches = set().union(*class_tokens) & boilerplate_words
    id_role_matches = (
        set().union(*filter(is_boilerplate_name, id_role_tokens)) & boilerplate_words
    )
    is_content = any(
        tokens & _CONTENT_WORDS and not tokens & boilerplate_words
        for tokens in class_tokens + id_role_tokens
    )
    strong_matches = id_role_matches | (
        class_matches if all(map(is_boilerplate_name, class_tokens)) else set()
    )

    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS - exemptions
        or strong_matches - _LAYOUT_WORDS
    ):
        likelihood = BoilerplateLikelihood.CERTAIN
    elif (
        tag == "form"
        or id_role_matches
        or class_matches
        and (not is_content or any(map(is_boilerplate_name, class_tokens)))
    ):
        likelihood = BoilerplateLikelihood.LIKELY
    else:
        likelihood = (
            BoilerplateLikelihood.FAINT
            if class_matches or set().union(*id_role_tokens) & boilerplate_words
            else BoilerplateLikelihood.NONE
        )
    path_segment = ".".join(
        [
            tag,
            *sorted(
                {re.sub(r"\d+", "#", name.lower()) for name in class_names}
                | id_role_matches
            ),
        ]
    )
    score_multiplier = (
        2.0 if tag == "article" else 1.4 if tag == "main" or is_content else 1.0
    )
    return ElementTraits(
        f"{path_segment}[hidden]" if is_hidden else path_segment,
        BoilerplateLikelihood.NONE if tag == "main" else likelihood,
        score_multiplier,
    )


def _tokenize_names(names: list[str]) -> list[set[str]]:
    return [{word.lower() for word in _WORD.findall(name)} for name in names]
