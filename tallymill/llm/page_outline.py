"""Score the containers that might hold a web page's article, and identify them by path.

A box flagged as boilerplate is excluded from its ancestors' text, but is not ruled out: containers
inside it remain candidates with a lower score, and the per-host vote can select any of them.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from tallymill.llm.page_markup import CONTAINER_TAGS, Page
from tallymill.llm.page_names import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    BoilerplateHint,
    Name,
    split_words,
)

# Fraction of a container's score that propagates to its parent. No decay applies inside an article.
DECAY = 0.6
# Lets an article, a main element or the title's container outscore a child that holds all the text.
MARKUP_BONUS = 1.8
# Score multiplier for containers inside a box with each boilerplate hint.
HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1.0,
    BoilerplateHint.TOPIC: 0.5,
    BoilerplateHint.LAYOUT: 0.5,
    BoilerplateHint.HEADER: 0.1,
    BoilerplateHint.FURNITURE: 0.1,
    BoilerplateHint.COMMENTS: 0.01,
    BoilerplateHint.HIDDEN: 0.0,
}

_TABLE_PART_TAGS = {"tbody", "td", "tfoot", "th", "thead", "tr"}
_LEGAL_NOTICE_PATTERN = re.compile(r"©|\(c\)|copyright\b", re.I)


@dataclass(slots=True, eq=False)
class Part:
    """A box with character counts for its extracted text: ``prose``, ``links`` and the total, ``chars``.

    ``all_prose`` includes flagged boxes other than comments; ``own_prose`` excludes nested containers.
    ``first`` is the index of its first block, and ``heading`` the index of its own first heading.
    """

    tag: str
    name: Name
    doubt: BoilerplateHint
    start: int
    parent: "Part | None" = None
    article: "Part | None" = None
    path: int = 0
    in_story: bool = False
    in_landmark: bool = False
    titled: bool = False
    has_menu: bool = False
    first: float = math.inf
    heading: float = math.inf
    prose: int = 0
    links: int = 0
    chars: int = 0
    all_prose: int = 0
    own_prose: int = 0
    score: float = 0.0
    trust: float = 1.0

    @property
    def worth(self) -> float:
        return (
            self.score
            * self.trust
            * MARKUP_BONUS ** ((self.tag in LANDMARK_TAGS) + self.titled)
        )

    @property
    def is_marked(self) -> bool:
        return self.titled or self.tag in LANDMARK_TAGS

    @property
    def is_unnamed(self) -> bool:
        """Whether this is a non-landmark element with no class or id. Such containers share a path only by chance."""
        return self.name.step == self.tag and self.tag not in LANDMARK_TAGS


class Outline:
    """A page's tree of scored boxes.

    A path lists the containers and flagged boxes from the body down, by tag and classes.
    """

    def __init__(self, markup: str):
        page = Page(markup)
        parts = {
            box: Part(box.tag, box.name, box.name.doubt, box.start)
            for box in page.boxes
        }
        self._parts = list(parts.values())
        self._blocks = [
            (parts[box], text, is_prose) for box, text, is_prose in page.blocks
        ]
        # Store paths as trie node ids so that deep nesting stays cheap.
        self._paths: dict[tuple[int, str], int] = {(-1, "body"): 0}
        for box in page.boxes[1:]:
            self._place(parts[box], parts[box.parent])
        self._count_blocks()
        self._doubt_replies()
        self._trust_wrappers()
        self._add_up()
        self._containers = [
            part
            for part in self._parts
            if (part.tag in CONTAINER_TAGS or not part.parent) and part.trust
        ]

    def best_path(self) -> str | None:
        """Return the path of the best-scoring container, or None if the page has no prose."""
        if not (best := self._best()):
            return None
        edges = list(self._paths)
        steps = []
        path_id = best.path
        while path_id >= 0:
            path_id, step = edges[path_id]
            steps.append(step)
        return ">".join(reversed(steps))

    def main_text(self, content_paths: Sequence[str] = ()) -> str:
        """Return the text under the first of ``content_paths`` on this page, falling back to the page's best path."""
        selected = self._chosen(content_paths)
        if not selected:
            return ""
        primary = max(selected, key=lambda part: part.worth)
        # Untitled articles next to a titled one are teasers.
        included = (
            {primary}
            if primary.is_unnamed
            else {
                part for part in selected if part.titled or not _is_titled_post(primary)
            }
        )
        included.update(
            part
            for part in self._parts
            if part.parent is primary.parent and self._continues(primary, part)
        )
        for part in self._parts:
            if part.parent in included and not part.doubt:
                included.add(part)
        blocks = [
            (text, is_prose or part.tag in HEADING_TAGS)
            for part, text, is_prose in self._blocks
            if part in included
        ]
        if primary.is_unnamed:
            # Trim leading and trailing link-only blocks, which may be unlabeled menus in an unnamed container.
            content_indices = [
                index for index, (_, is_content) in enumerate(blocks) if is_content
            ]
            blocks = (
                blocks[content_indices[0] : content_indices[-1] + 1]
                if content_indices
                else []
            )
        return "\n".join(text for text, _ in blocks)

    def _place(self, part: Part, parent: Part) -> None:
        part.parent, part.path = parent, parent.path
        part.article = parent.article or (parent if parent.tag == "article" else None)
        part.in_story = parent.in_story or parent.name.is_story
        part.in_landmark = parent.in_landmark or parent.name.is_post
        if part.tag in CONTAINER_TAGS or part.doubt:
            part.path = self._paths.setdefault(
                (parent.path, part.name.step), len(self._paths)
            )
        is_content_table_part = part.tag in _TABLE_PART_TAGS and part.in_landmark
        if BoilerplateHint.NONE < part.doubt < BoilerplateHint.HIDDEN and (
            is_content_table_part or self._is_named_after_heading(part)
        ):
            part.doubt = BoilerplateHint.NONE

    def _is_named_after_heading(self, part: Part) -> bool:
        leading_blocks = (
            self._blocks[part.start : part.start + 1] if part.name.slug else []
        )
        return any(
            owner.tag in HEADING_TAGS and split_words(text) == part.name.slug
            for owner, text, _ in leading_blocks
        )

    def _count_blocks(self) -> None:
        self._prose_before = [0]
        for index, (part, text, is_prose) in enumerate(self._blocks):
            prose_chars = len(text) * (is_prose and part.tag not in HEADING_TAGS)
            self._prose_before.append(self._prose_before[-1] + prose_chars)
            part.prose = part.own_prose = part.all_prose = part.prose + prose_chars
            part.chars, part.first = part.chars + len(text), min(part.first, index)
            part.score += len(text) * is_prose
            if part.tag in HEADING_TAGS:
                part.heading, part.titled = part.first, part.tag == "h1"
            elif not is_prose:
                part.links += len(text)

    def _doubt_replies(self) -> None:
        """Flag nested articles that follow the outer article's prose as comments.

        This applies if there are several of them, or if they have their own section or list item.
        """
        prose_before = self._prose_before
        trailing_articles = [
            part
            for part in self._parts
            if part.tag == "article"
            and part.article
            and prose_before[part.start] > prose_before[part.article.start]
        ]
        unflagged = [
            part
            for part in trailing_articles
            if not part.doubt and not part.parent.doubt
        ]
        counts_by_article = Counter(part.article for part in unflagged)
        for part in unflagged:
            section = part.parent
            if (
                section.start < part.start
                and prose_before[section.start] == prose_before[part.start]
            ):
                section.doubt = BoilerplateHint.COMMENTS
            elif counts_by_article[part.article] > 1 or section.tag == "li":
                part.doubt = BoilerplateHint.COMMENTS

    def _trust_wrappers(self) -> None:
        """Clear the layout hint on boxes that hold most of the prose, unless the article is marked up elsewhere."""
        for part in reversed(self._parts[1:]):
            part.parent.all_prose += part.all_prose * (
                part.doubt < BoilerplateHint.COMMENTS
            )
        wrappers = [
            part
            for part in self._parts
            if part.doubt == BoilerplateHint.LAYOUT and part.tag != "form"
        ]
        if not wrappers:
            return
        self._pass_trust_down()
        has_post_elsewhere = any(
            part.name.is_post and part.trust == 1 and part.all_prose
            for part in self._parts
        )
        prose_by_path = Counter()
        for part in wrappers:
            prose_by_path[part.path] += part.all_prose
        for part in wrappers:
            if 2 * prose_by_path[part.path] > self._parts[0].all_prose and (
                part.in_landmark or not has_post_elsewhere
            ):
                part.doubt = BoilerplateHint.NONE

    def _add_up(self) -> None:
        """Aggregate counts and scores bottom-up, visiting each box after its descendants and later siblings."""
        for part in reversed(self._parts[1:]):
            parent = part.parent
            is_container = part.tag in CONTAINER_TAGS
            parent.has_menu |= part.has_menu or part.tag == "nav"
            if _is_content_despite_hint(part):
                part.doubt = BoilerplateHint.NONE
            if part.doubt or not part.chars:
                continue
            parent.prose, parent.links = (
                parent.prose + part.prose,
                parent.links + part.links,
            )
            parent.chars, parent.first = parent.chars + part.chars, min(
                parent.first, part.first
            )
            parent.own_prose += 0 if is_container else part.own_prose
            parent.score += part.score * (
                DECAY if is_container and not part.article else 1
            )
            if parent.parent and (
                part.article
                or not is_container
                or not part.prose
                or part.name.doubt == BoilerplateHint.HEADER
            ):
                parent.heading, parent.titled = (
                    min(parent.heading, part.heading),
                    parent.titled or part.titled,
                )
        self._pass_trust_down()

    def _pass_trust_down(self) -> None:
        for part in self._parts[1:]:
            # A page has only one main element, so its ancestors are not treated as boilerplate.
            inherited_trust = (
                1.0 if part.tag == "main" and part.parent.trust else part.parent.trust
            )
            part.trust = min(inherited_trust, HINT_WEIGHTS[part.doubt])

    def _best(self) -> Part | None:
        """Return the top-scoring container, or an ancestor that adds its heading or is labeled as a post."""
        has_trusted_post = any(
            part.name.is_post and part.trust == 1 and part.prose
            for part in self._containers
        )
        candidates = [
            part
            for part in self._containers
            if part.score and self._may_be_story(part, has_trusted_post)
        ]
        best = part = max(candidates, key=lambda part: part.worth, default=None)
        while best and not best.is_marked and not part.doubt and part.parent:
            part = part.parent
            if part.tag in CONTAINER_TAGS and (
                part.name.is_post or part.titled or part.heading == part.first
            ):
                best = part
            elif part.tag in CONTAINER_TAGS and part.chars > best.chars:
                break
        return best

    def _may_be_story(self, part: Part, has_trusted_post: bool) -> bool:
        """Return whether a container is an article candidate.

        Inside a flagged box it needs positive evidence, such as a title, so a boilerplate-only page has no candidates.
        """
        if part.trust == 1:
            return True
        if part.trust == HINT_WEIGHTS[BoilerplateHint.LAYOUT]:
            return (
                part.titled
                or part.name.is_post
                or not part.doubt
                and 2 * part.prose > self._parts[0].all_prose
            )
        if has_trusted_post or not part.prose:
            return False
        return (
            part.titled
            and not part.doubt
            or part.name.is_post
            and part.trust > HINT_WEIGHTS[BoilerplateHint.COMMENTS]
        )

    def _chosen(self, content_paths: Sequence[str]) -> list[Part]:
        """Return the containers at the first usable path in ``content_paths``, or else at the page's best path.

        If the page marks up its article, paths that are empty or unnamed here belong to another template and are skipped.
        """
        best = self._best()
        has_marked_article = best and best.is_marked
        usable_path_ids = {
            part.path
            for part in self._containers
            if not has_marked_article or part.score and not part.is_unnamed
        }
        path_id = next(
            (
                path_id
                for path_id in map(self._find, content_paths)
                if path_id in usable_path_ids
            ),
            best and best.path,
        )
        return [part for part in self._containers if part.path == path_id]

    def _find(self, path: str) -> int | None:
        path_id = -1
        for step in path.split(">"):
            path_id = self._paths.get((path_id, step))
        return path_id

    def _continues(self, primary: Part, sibling: Part) -> bool:
        """Return whether ``sibling`` is the title of ``primary`` or another section of the same article."""
        if (
            sibling.doubt
            or not sibling.chars
            or _is_titled_post(primary)
            or primary.tag in LANDMARK_TAGS
        ):
            return False
        if sibling.tag == "h1":
            return not primary.titled and sibling.first < primary.first
        is_similar = (
            sibling.name.step == primary.name.step
            or sibling.tag == primary.tag == "section"
            or primary.name.is_story
            and sibling.name.is_story
            and not sibling.name.is_post
        )
        return (
            is_similar
            and sibling.prose > sibling.links
            and not _LEGAL_NOTICE_PATTERN.match(self._blocks[sibling.first][1])
        )


def _is_titled_post(part: Part) -> bool:
    return part.titled and part.name.is_post


def _is_content_despite_hint(part: Part) -> bool:
    """Return whether a flagged box is a topic section with more prose than links, or a header within or atop an article."""
    if part.doubt == BoilerplateHint.TOPIC:
        return part.prose > part.links
    introduces_content = (
        part.parent.tag == "section"
        or part.parent.tag != "body"
        and part.parent.own_prose > 0
    )
    in_content = (
        introduces_content or part.in_story or part.tag in _TABLE_PART_TAGS
    ) and not part.has_menu
    return part.doubt == BoilerplateHint.HEADER and (part.in_landmark or in_content)
