"""Build a host's page template from its equivalence classes and use it to extract article text."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

from tarnhouse.llm.html_outline import Element, TextBlock

# Tags that structure body text and therefore belong to their enclosing slot.
_FLOW_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre
    section table tbody tfoot th thead tr ul""".split()
)
# Minimum page count to treat text with a shared role as fixed; fewer could be a coincidence.
_PAGES_FOR_SHARED_ROLE = 8
# Slots with a distinct-text ratio below this are treated as rotating content, such as ads.
_ROTATING_NOVELTY = 0.25
# Score multipliers for text in the first article element, the headline's slot and repeated records.
_ARTICLE_WEIGHT = 20
_HEADLINE_WEIGHT = 8
_RECORD_WEIGHT = 0.25


class Template:
    """The structure and text shared by a host's pages. An empty template marks nothing as fixed.

    Each token is a mapping produced by `infer_templates`. A valid equivalence class becomes a
    template section if its elements are children of an enclosing section; otherwise it is ignored.
    """

    def __init__(self, tokens: Iterable[Mapping]):
        self.fixed: set[int] = set()
        self.records: set[int] = set()
        self.rotating: set[int] = set()
        self.usual_chars: dict[int, float] = {}
        children_by_parent = defaultdict(list)
        for token in tokens:
            children_by_parent[token["parent"]].append(token)

        field_counts: Counter[int] = Counter()
        stack = [(root, root, frozenset()) for root in children_by_parent[None]]
        while stack:
            element, section, path_vectors = stack.pop()
            role = element["token"]
            path_vectors = path_vectors | {element["vector"]}
            self.usual_chars[role] = element["novel_chars"] / element["occurrences"]
            if element["novel_chars"] < _ROTATING_NOVELTY * element["all_chars"]:
                self.rotating.add(role)
            # A repeated section with multiple fields is a record list, such as comments or teasers.
            field_counts[section["token"]] += element["all_chars"] > 0
            if (
                field_counts[section["token"]] > 1
                and section["occurrences"] > section["pages"]
            ):
                self.records.add(section["token"])
            for token in children_by_parent[role]:
                in_same_class = token["vector"] == element["vector"]
                if not token["is_text"]:
                    stack.append(
                        (token, section if in_same_class else token, path_vectors)
                    )
                elif in_same_class or (
                    token["vector"] in path_vectors
                    and token["pages"] >= _PAGES_FOR_SHARED_ROLE
                ):
                    self.fixed.add(token["token"])


def extract_article_text(
    elements: list[Element], blocks: list[TextBlock], template: Template
) -> str:
    """Return the text blocks of the page's main content slot, one per line."""
    boilerplate = _with_descendants(elements, _find_boilerplate(elements, blocks))
    blocks = [block for block in blocks if block.element not in boilerplate]
    candidates = [block for block in blocks if block.token() not in template.fixed]
    if not candidates:
        return ""
    slot_by_element = _assign_slots(elements)
    headline = next((block for block in candidates if block.element.tag == "h1"), None)
    articles = [e for e in elements if e.tag == "article" and e not in boilerplate]
    article_elements = _with_descendants(elements, set(articles[:1]))
    headline_slot_elements = _with_descendants(
        elements, {slot_by_element[headline.element]} if headline else set()
    )
    record_elements = _with_descendants(
        elements, {e for e in elements if e.role in template.records}
    )

    # Add each element's typical text length on this host so that short articles still score well.
    avg_chars = {
        b.element: template.usual_chars.get(b.element.role, 0) for b in candidates
    }
    slot_scores: Counter[Element] = Counter()
    excess_link_chars: Counter[Element] = Counter()
    for block in candidates:
        slot = slot_by_element[block.element]
        score = len(block.text) - block.link_chars + avg_chars.pop(block.element, 0)
        score *= _RECORD_WEIGHT if slot in record_elements else 1
        score *= _ARTICLE_WEIGHT if slot in article_elements else 1
        score *= (
            _HEADLINE_WEIGHT
            if slot in headline_slot_elements and block is not headline
            else 1
        )
        slot_scores[slot] += score
        excess_link_chars[slot] += 2 * block.link_chars - len(block.text)
    main_slot = max(slot_scores, key=slot_scores.get)
    ancestors = list(_iter_ancestors(main_slot))
    # If a record scores highest despite its penalty, the records are the article's sections.
    content_root = main_slot.parent if main_slot.role in template.records else main_slot
    content_root = next(
        (element for element in ancestors if element.tag == "article"), content_root
    )
    ancestor_roles = {element.role for element in ancestors}

    def should_exclude(element: Element) -> bool:
        if element.role in ancestor_roles:
            return False
        if element.role in template.records and element.tag in ("article", "div", "li"):
            return True
        is_slot = slot_by_element[element] is element
        return is_slot and (
            element.role in template.rotating or excess_link_chars[element] > 0
        )

    included = _with_descendants(elements, {content_root})
    included -= _with_descendants(elements, set(filter(should_exclude, included)))
    return "\n".join(
        block.text
        for block in candidates
        if block.element in included or block is headline
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements if selected else ():
        if element.parent in selected:
            selected.add(element)
    return selected


def _find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return elements flagged as boilerplate, unless they wrap a landmark and most of the text."""
    boilerplate = {element for element in elements if element.is_furniture}
    landmarks = {
        e.tag: e for e in reversed(elements) if e.tag in ("article", "h1", "main")
    }
    wrappers = boilerplate & {
        e for landmark in landmarks.values() for e in _iter_ancestors(landmark)
    }
    if wrappers:
        char_counts: Counter[Element | None] = Counter()
        for block in blocks:
            char_counts[block.element] += len(block.text) - block.link_chars
        for element in reversed(elements):
            char_counts[element.parent] += char_counts[element]
        boilerplate -= {
            element
            for element in wrappers
            if 2 * char_counts[element] > char_counts[None]
        }
    return boilerplate


def _assign_slots(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its slot: the element itself, or its parent's slot for flow content."""
    sibling_counts = Counter((element.parent, element.role) for element in elements)
    containers = {element.parent for element in elements}
    slot_by_element = {}
    for element in elements:
        is_paragraph = element.parts == 1 and element not in containers
        is_repeated = (
            element.tag == "td" or sibling_counts[element.parent, element.role] > 1
        )
        is_flow_content = element.tag in _FLOW_TAGS or is_paragraph and is_repeated
        slot_by_element[element] = (
            slot_by_element[element.parent] if is_flow_content else element
        )
    return slot_by_element
