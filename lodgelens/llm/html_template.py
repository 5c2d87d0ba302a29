"""Build a host's template from its equivalence classes and use it to extract a page's main text."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from lodgelens.llm.html_blocks import TEXT_BLOCK_TAGS, TextBlock, Element

# Score multiplier for text in an article or main element, or in a container with the headline.
_CONTENT_MARKUP_BONUS = 4

# A slot is treated as a menu above this link density, and as repetitive boilerplate (e.g. ads) if
# its text diversity is below this fraction of the article's.
_MAX_LINK_DENSITY = 0.8
_MIN_TEXT_DIVERSITY = 0.1

# When unlabeled, these tags are exempt from the link density and text diversity checks.
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre th".split())

Page = Sequence[Element | TextBlock]


@dataclass(slots=True)
class Node:
    """A template token. Element nodes have a ``name`` and statistics for the text in their slot."""

    token: int
    holder: int | None
    name: str | None
    n_occurrences: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_distinct_chars: int = 0

    @property
    def content(self) -> float:
        """Estimated character count of unique, non-link text."""
        return self.n_distinct_chars * (1 - self.n_linked / max(self.n_chars, 1))


class Template:
    """A host's valid equivalence classes. Falls back to per-page statistics if there are none.

    A class is properly nested if each of its text blocks is inside one of its own elements. The
    blocks of a frequently republished article also share an occurrence vector, but they are inside
    elements of other classes, so they are still treated as content.
    """

    def __init__(self, classes: Sequence[Sequence[Node]] = ()):
        self._elements = {
            node.token: node for nodes in classes for node in nodes if node.name
        }
        self._orders: list[list[int]] = []
        self._fixed_chars: Counter[int] = Counter()
        for nodes in classes:
            texts = [node for node in nodes if not node.name]
            class_tokens = {node.token for node in nodes}
            if texts and not any(
                class_tokens.isdisjoint(_iter_ancestors(n.holder, self._elements))
                for n in texts
            ):
                self._orders.append([node.token for node in nodes])
                for node in texts:
                    self._fixed_chars[node.holder] += node.n_chars
        self._class_of = {
            token: class_idx
            for class_idx, order in enumerate(self._orders)
            for token in order
        }

    def main_text(self, page: Page) -> str:
        """Return the text in the page's article slots, one block per line."""
        nodes = _build_page_nodes(page) | self._elements
        containers = _map_containers(nodes)
        main_token = _find_main_container(page, nodes, containers)
        if main_token is None:
            return ""

        slots = [
            nodes[token]
            for token, container in containers.items()
            if container == main_token
        ]
        n_chars = sum(slot.n_chars for slot in slots)
        diversity = sum(slot.n_distinct_chars for slot in slots) / n_chars
        # If most of the main text is identical across pages, the host only has duplicates of one
        # page, so template text is not removed.
        has_variable_text = (
            2 * sum(self._fixed_chars[slot.token] for slot in slots) < n_chars
        )
        fixed_tokens = self._fixed_tokens(page) if has_variable_text else set()

        def is_content(block: TextBlock) -> bool:
            parent = block.holder
            slot = nodes[block.holder.token]
            is_prose = block.is_headline or (
                parent.name in _PROSE_TAGS and not parent.label
            )
            is_menu = (
                slot.n_linked > _MAX_LINK_DENSITY * slot.n_chars and block.n_linked
            )
            is_repetitive = (
                slot.n_distinct_chars < _MIN_TEXT_DIVERSITY * diversity * slot.n_chars
            )
            return block.token not in fixed_tokens and (
                is_prose or not (is_menu or is_repetitive)
            )

        filtered_page = [
            item for item in page if isinstance(item, Element) or is_content(item)
        ]
        article_blocks = _select_article_blocks(
            filtered_page, main_token, {slot.token for slot in slots}
        )
        return "\n".join(block.text for block in article_blocks)

    def _fixed_tokens(self, page: Page) -> set[int]:
        """Return the tokens of classes that appear on this page only as complete, ordered runs."""
        tokens_by_class = defaultdict(list)
        for item in page:
            if item.token in self._class_of:
                tokens_by_class[self._class_of[item.token]].append(item.token)
        ordered_classes = (
            tokens
            for class_idx, tokens in tokens_by_class.items()
            if tokens
            == self._orders[class_idx] * (len(tokens) // len(self._orders[class_idx]))
        )
        return {token for tokens in ordered_classes for token in tokens}


def _build_page_nodes(page: Page) -> dict[int, Node]:
    """Build nodes with per-page statistics, as a fallback for elements not in the template."""
    nodes = {}
    for item in page:
        if isinstance(item, Element):
            if item.token not in nodes:
                nodes[item.token] = Node(
                    item.token, item.holder and item.holder.token, item.name
                )
            nodes[item.token].n_occurrences += 1
        elif not item.holder.is_furniture:
            slot = nodes[item.holder.token]
            slot.n_distinct_chars = slot.n_chars = slot.n_chars + len(item.text)
            slot.n_linked += item.n_linked
    return nodes


def _iter_ancestors(token: int | None, nodes: Mapping[int, Node]) -> Iterator[int]:
    while token in nodes:
        yield token
        token = nodes[token].holder


def _map_containers(nodes: Mapping[int, Node]) -> dict[int, int]:
    """Map the token of each element with text to the token of its layout container.

    A repeated layout element is treated as a paragraph of its parent. Elements whose container is
    not in ``nodes`` belong to other pages and are skipped.
    """
    containers = {}
    for slot in nodes.values():
        if slot.n_chars:
            is_repeated = (
                slot.n_occurrences > nodes.get(slot.holder, slot).n_occurrences
            )
            ancestors = _iter_ancestors(
                slot.holder if is_repeated else slot.token, nodes
            )
            container = next(
                (t for t in ancestors if nodes[t].name not in TEXT_BLOCK_TAGS), None
            )
            if container is not None:
                containers[slot.token] = container
    return containers


def _find_main_container(
    page: Page, nodes: Mapping[int, Node], containers: Mapping[int, int]
) -> int | None:
    """Return the token of the page's container with the highest average content score."""
    content = Counter()
    for token, container in containers.items():
        content[container] += nodes[token].content / nodes[container].n_occurrences
    article_elements = _map_to_subtree_roots(
        page, lambda element: element.name in ("article", "main")
    )
    scores = {
        item.token: content[item.token]
        * _CONTENT_MARKUP_BONUS ** (item in article_elements or item.has_headline)
        for item in page
        if isinstance(item, Element) and item.token in content
    }
    return max(scores, key=scores.get, default=None)


def _map_to_subtree_roots(
    page: Page, is_root: Callable[[Element], bool]
) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self matching ``is_root``, if it has one."""
    roots = {}
    for item in page:
        if isinstance(item, Element) and (
            root := item if is_root(item) else roots.get(item.holder)
        ):
            roots[item] = root
    return roots


def _select_article_blocks(
    page: Page, main_token: int, slot_tokens: set[int]
) -> list[TextBlock]:
    """Return the blocks under the article root, from the headline to the last main slot.

    The article root is the nearest element enclosing the main container that is an ``<article>`` or
    contains the headline. Trailing content in separate layout elements, such as comments, is
    excluded.
    """
    root_by_element = _map_to_subtree_roots(
        page, lambda e: e.name == "article" or (e.has_headline and bool(e.holder))
    )
    main_elements = [
        item for item in page if isinstance(item, Element) and item.token == main_token
    ]
    roots = {root_by_element.get(element, element) for element in main_elements}
    article_elements = _map_to_subtree_roots(page, roots.__contains__)
    containers = _map_to_subtree_roots(
        page, lambda e: e in roots or e.token == main_token or e.name == "div"
    )

    end_idx = max(
        i
        for i, item in enumerate(page)
        if (
            item.holder.token in slot_tokens
            if isinstance(item, TextBlock)
            else item.token == main_token
        )
    )
    blocks = []
    for i, block in enumerate(page):
        if not isinstance(block, TextBlock):
            continue
        parent = block.holder
        if block.is_headline and (i <= end_idx or parent in article_elements):
            blocks = [
                *(earlier for earlier in blocks if earlier.holder.token in slot_tokens),
                block,
            ]
        elif parent in article_elements and not parent.is_furniture:
            is_article_body = (
                parent.token in slot_tokens
                or containers[parent] in roots
                or containers[parent].token == main_token
            )
            if i <= end_idx or is_article_body or parent.name == "pre":
                blocks.append(block)
    return blocks
