"""Prune low-importance DOM branches from a page, using element scores from its site's style tree."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from rosterflow.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    PROSE,
    SUSPECT,
    Element,
    Page,
)

# Fraction of a branch's importance that comes from its contents; the rest comes from its own presentation.
_ATTENUATION = 0.9
# Importance floor for text repeated across a whole site, so that a site of duplicate pages still yields articles.
_LEAST_IMPORTANCE = 0.02
# Branches below this fraction of the content root's importance are removed.
_NOISE = 0.3
# Score multiplier for content root candidates inside an article element, inside the main one, or under the headline.
_FAVOUR = 8
# Minimum number of leaf siblings with the same label that count as paragraphs, regardless of tag.
_PARAGRAPH_SIBLINGS = 3
# Maximum length of a byline, in characters. Longer blocks count as body text.
_SHORT_BLOCK = 60
_BOX_TAGS = frozenset({"div", "li", "article", "blockquote"})
# Common headings of sections after an article. A fallback for when page structure and site statistics miss them.
_APPENDIX = re.compile(
    r"(?:\d+ |no |readers?'? |user )?(?:comments?|replies)(?: \(\d+\))?:?|\d+ responses?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like"
    r"|(?:\d+ )?(?:kommentare|commentaires|coment[aá]rios|commenti|reacties|комментарии|评论|コメント)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


class _Line(NamedTuple):
    text: str
    is_heading: bool
    is_template: bool


@dataclass(slots=True, eq=False)
class _Branch:
    """An element and its descendants, excluding boilerplate. ``worth`` is its score: character count times importance.

    Only ``gross_worth`` includes boilerplate. ``fresh`` counts the characters that are neither link nor template text.
    """

    element: Element
    parent: "_Branch | None"
    in_article: bool = False
    in_main: bool = False
    chars: int = 0
    worth: float = 0.0
    own_worth: float = 0.0
    gross_worth: float = 0.0
    fresh: int = 0
    blocks: int = 0
    bylines: int = 0
    has_template: bool = False
    has_heading: bool = False
    has_paragraph: bool = False
    opens_appendix: bool = False
    has_headline: bool = False
    has_text_of_its_own: bool = False
    has_article: bool = False
    has_main: bool = False
    children: list["_Branch"] = field(default_factory=list)

    @property
    def is_prose(self) -> bool:
        return self.element.label in PROSE or self.element.tag in HEADINGS

    @property
    def running_text(self) -> float:
        """Score of the element's own text and paragraphs. Skips comments and teasers, which have their own containers."""
        label_counts = Counter(
            child.element.label for child in self.children if not child.children
        )
        return self.own_worth + sum(
            child.worth
            for child in self.children
            if child.element.tag not in HEADINGS
            and (
                child.element.tag in PROSE
                or not child.children
                and label_counts[child.element.label] >= _PARAGRAPH_SIBLINGS
            )
        )

    def adopt(self, child: "_Branch") -> None:
        self.children.append(child)
        self.chars += child.chars
        self.worth += child.worth
        self.has_headline |= child.has_headline
        self.has_text_of_its_own |= (
            child.has_text_of_its_own and child.element.role not in (ARTICLE, HEADER)
        )
        self.has_article |= child.has_article
        self.has_main |= child.has_main
        self.fresh += child.fresh
        self.blocks += child.blocks
        self.bylines += child.bylines
        self.has_template |= child.has_template
        self.has_heading |= child.has_heading
        self.has_paragraph |= child.has_paragraph

    def drop_comments(self, style_varies: bool) -> None:
        """Drop comments in any language: a trailing run of similar containers after body text or opening a section.

        The run must follow a template heading, or every container must have a non-template byline. A single container
        needs two signals; a section whose length varies across pages counts as a third possible signal.
        """
        start, containers = _find_trailing_containers(self.children)
        heading = (
            self.children[start - 1]
            if start and self.children[start - 1].element.tag in HEADINGS
            else None
        )
        if (
            not containers
            or heading
            and (heading.has_headline or not heading.has_template)
        ):
            return
        preceding = self.children[: start - bool(heading)]
        has_bylines = all(node.blocks > node.bylines > 0 for node in containers)
        is_plain = all(
            node.children and not node.has_template and node.element.tag != "li"
            for node in containers
        )
        num_signals = (
            bool(heading)
            + has_bylines
            + (len(containers) > 1 or style_varies and not preceding)
        )
        follows_text = any(
            child.element.tag == "p" and child.fresh for child in preceding
        )
        if (
            (has_bylines or is_plain)
            and num_signals > 1
            and (follows_text or heading and not preceding)
        ):
            self._drop_from(len(preceding))

    def drop_appendices(self) -> None:
        """Drop trailing sections whose headings indicate comments or related content."""
        for i in reversed(range(len(self.children))):
            child = self.children[i]
            if (
                child.has_headline
                or child.element.tag in HEADINGS
                and not child.opens_appendix
            ):
                return
            if child.opens_appendix:
                self._drop_from(i)

    def _drop_from(self, n: int) -> None:
        self.chars -= sum(child.chars for child in self.children[n:])
        self.worth -= sum(child.worth for child in self.children[n:])
        del self.children[n:]

    def lineage(self) -> Iterator["_Branch"]:
        """Yield this branch and then its ancestors, up to the root."""
        branch = self
        while branch:
            yield branch
            branch = branch.parent


def prune_boilerplate(
    page: Page, importance: Sequence[tuple[float, float]], novelty: Sequence[float]
) -> str:
    """Return the page text without boilerplate, given each element's presentation and content ``importance`` and each
    block's ``novelty``, all between 0 and 1.

    Blocks repeated across the site are removed regardless of tag, unless they are headings above retained text, are in
    a table whose other cells vary, or make up most of the article, which means the pages are duplicates.
    """
    branches = _score_branches(page, importance, novelty)
    content_root = _find_content_root(branches[0])
    article = _expand_to_article(content_root)
    content_path = set(content_root.lineage())

    def is_data_table(branch: _Branch) -> bool:
        return branch.element.tag == "table" and branch not in content_path

    def should_keep(branch: _Branch) -> bool:
        # By HTML convention, comments on an article are marked up as nested article elements.
        if (
            branch.element.role == ARTICLE
            and article.has_text_of_its_own
            and not branch.has_headline
        ):
            return not article.in_article
        if any(
            is_data_table(table) and table.fresh for table in (branch, *branch.children)
        ):
            return True
        return (
            branch.is_prose
            or branch.worth * content_root.chars
            >= _NOISE * content_root.worth * branch.chars
        )

    in_table, stack = {}, [article]
    while stack:
        branch = stack.pop()
        in_table[branch] = in_table.get(branch.parent) or is_data_table(branch)
        stack += (
            branch.children
            if in_table[branch]
            else filter(should_keep, branch.children)
        )

    content_lines = [
        _Line(
            block.text,
            branch.element.tag in HEADINGS,
            is_template=block_novelty < _NOISE and not in_table[branch],
        )
        for block, block_novelty in zip(page.blocks, novelty, strict=True)
        if (branch := branches[block.element]) in in_table
    ]
    return " ".join(line.text for line in _drop_template_lines(content_lines))


def _drop_template_lines(lines: list[_Line]) -> list[_Line]:
    novel_indices = [i for i, line in enumerate(lines) if not line.is_template]
    if (
        sum(line.is_template and not line.is_heading for line in lines)
        > len(novel_indices)
        or not novel_indices
    ):
        return lines
    return [
        line
        for line in lines[: novel_indices[-1] + 1]
        if line.is_heading or not line.is_template
    ]


def _find_trailing_containers(children: list[_Branch]) -> tuple[int, list[_Branch]]:
    """Return the start index and the trailing same-label containers without headings, unwrapping a shared wrapper."""

    def find_trailing_run(siblings: list[_Branch]) -> list[_Branch]:
        def is_matching_container(sibling: _Branch) -> bool:
            has_same_label = sibling.element.label == siblings[-1].element.label
            return (
                has_same_label
                and sibling.element.tag in _BOX_TAGS
                and not sibling.has_heading
            )

        return list(takewhile(is_matching_container, reversed(siblings)))

    containers = find_trailing_run(children)
    grandchildren = children[-1].children if children else []
    if len(containers) < 2 and len(find_trailing_run(grandchildren)) == len(
        grandchildren
    ) > len(containers):
        return len(children) - 1, grandchildren
    return len(children) - len(containers), containers


def _score_branches(
    page: Page, importance: Sequence[tuple[float, float]], novelty: Sequence[float]
) -> list[_Branch]:
    """Compute every branch's composite importance bottom-up. Link text and boilerplate score zero."""
    branches = [_Branch(page.elements[0], None)]
    for element in page.elements[1:]:
        parent = branches[element.parent]
        role = element.role
        branches.append(
            _Branch(
                element,
                parent,
                parent.in_article or role == ARTICLE,
                parent.in_main or role == MAIN,
            )
        )
    headlines = _find_headline_candidates(page)
    for (i, text, link_chars), block_novelty in zip(page.blocks, novelty, strict=True):
        branch, text_chars, is_novel = (
            branches[i],
            len(text) - link_chars * (i not in headlines),
            block_novelty >= _NOISE,
        )
        branch.chars += len(text)
        branch.own_worth += text_chars * max(
            min(importance[i][1], block_novelty), _LEAST_IMPORTANCE
        )
        branch.fresh += text_chars * is_novel
        branch.blocks += 1
        branch.bylines += (
            is_novel and len(text) <= _SHORT_BLOCK and text[-1] not in ".!?"
        )
        branch.has_template |= not is_novel
        branch.has_heading = branch.element.tag in HEADINGS
        is_body_text = (
            len(text) > _SHORT_BLOCK
            or branch.element.tag in PROSE
            and not branch.has_heading
        )
        branch.has_paragraph |= is_novel and is_body_text and 2 * link_chars < len(text)
        branch.worth = branch.gross_worth = branch.own_worth
        branch.has_text_of_its_own = branch.element.tag not in HEADINGS
        branch.opens_appendix = branch.element.tag in HEADINGS and bool(
            _APPENDIX.fullmatch(text)
        )
    page_score = sum(branch.worth for branch in branches)
    for i, branch in reversed(list(enumerate(branches))):
        branch.children.reverse()
        if branch.children:
            branch.drop_appendices()
            branch.drop_comments(style_varies=importance[i][0] >= _NOISE)
        if len(branch.children) > 1:
            branch.worth = (
                _ATTENUATION * branch.worth
                + (1 - _ATTENUATION) * importance[i][0] * branch.chars
            )
        branch.has_headline |= i in headlines and branch.worth > _NOISE * branch.chars
        branch.has_article |= branch.element.tag == "article"
        branch.has_main |= branch.element.role == MAIN
        if branch.parent:
            branch.parent.gross_worth += branch.gross_worth
            if branch.chars and not _is_boilerplate(branch, page_score):
                branch.parent.adopt(branch)
    return branches


def _find_headline_candidates(page: Page) -> set[int]:
    """Return the indices of h1 elements and of headings that make up most of the page title.

    If the title matches another heading, a linked h1 is treated as the site logo and excluded.
    """
    headings = [
        block for block in page.blocks if page.elements[block.element].tag in HEADINGS
    ]
    in_title = (
        block
        for block in headings
        if page.title.startswith(block.text) or page.title.endswith(block.text)
    )
    matches = {
        block.element for block in in_title if 2 * len(block.text) > len(page.title)
    }
    return matches | {
        i
        for i, _, link_chars in headings
        if page.elements[i].tag == "h1" and not (matches and link_chars)
    }


def _is_boilerplate(branch: _Branch, page_score: float) -> bool:
    """Classify a branch by its role, allowing for pages wrapped entirely in a form or a "sidebar-left" container.

    A ``SUSPECT`` role never overrides body text that varies across pages.
    """
    role = branch.element.role
    if branch.has_main or branch.has_headline and branch.has_article:
        return False
    if role == HEADER:
        return not (branch.in_article or branch.in_main)
    if role == SUSPECT:
        return not (
            branch.has_paragraph
            or branch.has_headline
            or branch.is_prose
            or branch.element.tag == "table"
        )
    return role == FURNITURE and not (
        branch.has_headline and branch.gross_worth > page_score / 2
    )


def _find_content_root(root: _Branch) -> _Branch:
    """Return the branch with the highest-scoring body text. Ties go to the outermost, then to the first."""

    def score_candidate(branch: _Branch) -> float:
        first_siblings = branch.parent.children[:2] if branch.parent else ()
        under_headline = branch.has_headline or any(
            other.has_headline and other.is_prose for other in first_siblings
        )
        headline_bonus = branch.has_headline and any(
            child.has_headline and child.is_prose for child in branch.children
        )
        # An article element is likely a teaser if it is one of several, or if the headline is outside it.
        signals = (
            branch.in_article * (2 - (len(articles) > 1) - root.has_headline)
            + branch.in_main
            + under_headline
        )
        return (branch.running_text + headline_bonus) * _FAVOUR**signals

    containers = [root]
    for branch in containers:
        containers += [
            child for child in branch.children if child.element.tag not in PROSE
        ]
    articles = [branch for branch in containers if branch.element.role == ARTICLE]
    with_headline = [branch for branch in articles if branch.has_headline]
    return (
        max(with_headline, key=lambda branch: branch.worth)
        if with_headline
        else max(containers, key=score_candidate)
    )


def _expand_to_article(content_root: _Branch) -> _Branch:
    """Expand the content root to its enclosing article element, or else to its headline and related sections."""
    if content_root.in_article:
        return next(
            branch
            for branch in content_root.lineage()
            if branch.element.role == ARTICLE
        )
    article = next(
        (branch for branch in content_root.lineage() if branch.has_headline),
        content_root.parent or content_root,
    )
    if article is content_root and content_root.element.tag == "section":
        article = content_root.parent
    node = content_root
    while node is not article:
        parent = node.parent
        related = [
            i
            for i, child in enumerate(parent.children)
            if child is node or _is_related_sibling(child, node)
        ]
        parent.children = parent.children[related[0] : related[-1] + 1]
        parent.worth, parent.chars, node = (
            content_root.worth,
            content_root.chars,
            parent,
        )
    return article


def _is_related_sibling(sibling: _Branch, branch: _Branch) -> bool:
    """Check if the sibling is a headline, a same-label section, or a paragraph whose parent starts with a heading."""
    if sibling.is_prose:
        return (
            sibling.has_headline or sibling.parent.children[0].element.tag in HEADINGS
        )
    return (
        sibling.has_headline
        or sibling.element.label == branch.element.label
        and sibling.running_text > 0
    )
