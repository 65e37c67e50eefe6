"""Generate training data for the block classifier from an unlabelled corpus.

Many pages identify their article in the markup, which provides weak labels. Their text is also
reused in synthetic layouts with fewer or no markup hints, so that the model learns to rely on a
block's length, link density and neighbours when the markup is uninformative.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from enum import IntEnum

from cardwarden.llm.html_blocks import (
    ARTICLE_TAGS,
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    Element,
)

Path = tuple[Element, ...]
LabelledPage = list[tuple[Block, bool]]

# Innermost tag paths of article blocks. The most common is repeated to weight the sampling.
_ARTICLE_LEAVES = [
    *["p"] * 12,
    *"h2,h3,h4,ul li,ol li,blockquote,blockquote p,pre,section p,section h2,div,div p".split(
        ","
    ),
    *"table tr td,table tbody tr td,table thead tr th,dl dt,dl dd,figure figcaption,".split(
        ","
    ),
]
_NEUTRAL_CLASS_NAMES = "wrapper container row col box inner page block section text body left right".split()
# Typical boilerplate phrases.
_BOILERPLATE_PHRASES = [
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "© Copyright. All rights reserved. Terms of use, privacy and contact.",
    "Subscribe to our newsletter and get the latest news in your inbox.",
    "Share this article with your friends, or follow us.",
    "Log in or register to leave a comment or a reply.",
    "Advertisement: buy now and save with this sponsored offer.",
]


class Role(IntEnum):
    """The role of a block as indicated by its markup. ``FURNITURE`` denotes boilerplate."""

    UNMARKED = 0
    ARTICLE = 1
    FURNITURE = 2


def infer_markup_role(path: Path) -> Role:
    """Infer a block's role from its ancestor elements.

    Any boilerplate ancestor takes precedence, so an ad inside an article is boilerplate. There
    are two exceptions: a heading in the article's own header counts as article content, and
    ``main`` overrides its ancestors, because some sites wrap it in a form or in a container
    with a misleading name.
    """
    role = Role.UNMARKED
    for tag, names in path:
        boilerplate_hints = {tag}.intersection(BOILERPLATE_TAGS) | set(
            names
        ).intersection(BOILERPLATE_WORDS)
        is_title = (
            role is Role.ARTICLE
            and boilerplate_hints == {"header"}
            and path[-1].tag in ("h1", "h2")
        )
        if tag in ("html", "body") or is_title:
            continue
        if tag == "main":
            role = Role.ARTICLE
        elif boilerplate_hints:
            role = Role.FURNITURE
        elif role is Role.UNMARKED and (
            tag in ARTICLE_TAGS or set(names) & set(ARTICLE_WORDS)
        ):
            role = Role.ARTICLE
    return role


def label_by_markup(blocks: Sequence[Block]) -> LabelledPage:
    """Label a page's blocks from its markup, or return ``[]`` if it has no ``article`` content."""
    labels = [
        infer_markup_role(block.path) is Role.ARTICLE
        and any(element.tag == "article" for element in block.path)
        and block.link_share < 0.9
        for block in blocks
    ]
    return list(zip(blocks, labels)) if any(labels) else []


class SyntheticPageGenerator:
    """Generates random pages from the given paragraphs, with labels known by construction."""

    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._chance = random.Random(seed)
        self._words = " ".join(paragraphs).split()
        # Pad with numeric placeholder tokens if the sample has too few words.
        self._words += [
            f"{n}." if n % 12 == 0 else str(n) for n in range(len(self._words), 2000)
        ]

    def page(self) -> LabelledPage:
        rng = self._chance
        hint_prob = rng.choice([1, 1, 0.7, 0.3, 0])
        root_path = self._wrapped(
            (Element("html"), Element("body"))[: rng.choice([0, 2, 2, 2])]
        )
        content_path = root_path + (
            (Element("main"),) if rng.random() < 0.3 * hint_prob else ()
        )
        page = self._furniture(root_path, hint_prob, rng.randint(0, 3))
        page += self._article(content_path, hint_prob)
        if rng.random() < 0.4:
            page += self._comments(content_path, hint_prob)
        return page + self._furniture(root_path, hint_prob, rng.randint(0, 3))

    def _article(self, parent_path: Path, hint_prob: float) -> LabelledPage:
        rng = self._chance
        has_hint = rng.random() < hint_prob
        if not has_hint:
            path = parent_path + (self._plain(),) * rng.randint(0, 1)
        elif rng.random() < 0.6:
            path = self._wrapped((*parent_path, Element(rng.choice(ARTICLE_TAGS))))
        else:
            path = self._wrapped((*parent_path, self._named("div", ARTICLE_WORDS)))
        page = [(self._block(path, "h1", 1, 14), True)] * (rng.random() < 0.8)
        paragraph_tag = rng.choice(["p", "p", "p", "div", ""])
        for index in range(rng.choice([1, 2, 4, 8, 12, 20])):
            leaf = rng.choice(_ARTICLE_LEAVES) if index else "p"
            if leaf == "p":
                min_words = rng.choice([1, 8, 25]) if index or has_hint else 25
                link_share = rng.choice([0, 0, 0.3 * rng.random()])
                page.append(
                    (
                        self._block(
                            path, paragraph_tag, min_words, 8 * min_words, link_share
                        ),
                        True,
                    )
                )
            else:
                num_siblings = (
                    rng.randint(2, 4) if leaf.endswith(("li", "td", "th")) else 1
                )
                page += [
                    (self._block(path, leaf, 1, 16), True) for _ in range(num_siblings)
                ]
            if rng.random() < 0.06:
                container_path = (*path, self._plain())
                page += (
                    self._furniture(path, 1, 1)
                    if hint_prob
                    else self._links(container_path)
                )
        return page

    def _furniture(
        self, parent_path: Path, hint_prob: float, num_regions: int
    ) -> LabelledPage:
        rng, page = self._chance, []
        for _ in range(num_regions):
            has_hint = rng.random() < hint_prob
            if not has_hint:
                region = self._plain()
            elif rng.random() < 0.5:
                region = Element(rng.choice(BOILERPLATE_TAGS))
            else:
                region = self._named(
                    rng.choice(["div", "div", "section", "p"]), BOILERPLATE_WORDS
                )
            path, leaf = self._wrapped((*parent_path, region)), rng.choice(
                ["", "", "p", "div"]
            )
            draw = rng.random()
            if draw < 0.45:
                page += self._links(path)
            elif draw < 0.65:
                page.append(
                    (
                        Block(
                            rng.choice(_BOILERPLATE_PHRASES),
                            0,
                            _extend_path(path, leaf),
                        ),
                        False,
                    )
                )
            elif has_hint:
                leaves = rng.choices(
                    [leaf, "h1", *_ARTICLE_LEAVES], k=rng.randint(1, 3)
                )
                page += [(self._block(path, leaf, 1, 100), False) for leaf in leaves]
            else:
                page.append(
                    (self._block(path, leaf, 1, 14, rng.choice([0, 0.5, 1])), False)
                )
        return page

    def _links(self, path: Path) -> LabelledPage:
        rng = self._chance
        leaf = rng.choice(["ul li", "ul li", "div", "p", ""])
        max_words = rng.choice([2, 2, 10])
        links = [
            self._block(path, leaf, 1, max_words, 1) for _ in range(rng.randint(1, 7))
        ]
        heading = [self._block(path, rng.choice(["h2", "h3"]), 1, 3)] * (
            rng.random() < 0.25
        )
        return [(block, False) for block in heading + links]

    def _comments(self, parent_path: Path, hint_prob: float) -> LabelledPage:
        rng = self._chance
        has_hint = rng.random() < max(hint_prob, 0.5)
        region = Element("section", ("comments",)) if has_hint else self._plain()
        path = (
            *parent_path,
            region,
            Element(rng.choice(["div", "li", "article"][: 2 + has_hint])),
        )
        blocks = [self._block(path[:-1], "h3", 1, 3)]
        for _ in range(rng.randint(1, 4)):
            blocks += [self._block(path, "div", 1, 4), self._block(path, "p", 4, 60)]
        return [(block, False) for block in blocks]

    def _block(
        self,
        path: Path,
        leaf: str,
        min_words: int,
        max_words: int,
        link_share: float = 0,
    ) -> Block:
        start = self._chance.randrange(len(self._words) - max_words)
        text = " ".join(
            self._words[start : start + self._chance.randint(min_words, max_words)]
        )
        is_prose = max_words > 16 and self._chance.random() < 0.8
        return Block(text + "." * is_prose, link_share, _extend_path(path, leaf))

    def _wrapped(self, path: Path) -> Path:
        return path + tuple(
            self._plain() for _ in range(self._chance.choice([0, 0, 0, 1, 2]))
        )

    def _plain(self) -> Element:
        """Return an element with no markup hints. Random names mimic generated class names."""
        name_options = [
            (),
            (self._chance.choice(_NEUTRAL_CLASS_NAMES),),
            (str(self._chance.random()),),
        ]
        tag = self._chance.choice(["div", "div", "div", "section", "td"])
        return Element(tag, self._chance.choice(name_options))

    def _named(self, tag: str, keywords: Sequence[str]) -> Element:
        return Element(tag, (self._chance.choice(keywords), *self._plain().names))


def _extend_path(path: Path, tags: str) -> Path:
    return path + tuple(map(Element, tags.split()))
