"""Track open elements while parsing a page, accounting for HTML's optional end tags."""

from collections import defaultdict
from collections.abc import Iterable

from courtform.functions.elements import VOID_ELEMENTS

# Start tags that implicitly close an open paragraph.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Maps a list item tag to (open items it implicitly closes, containers that start a new scope and keep outer items open).
_IMPLIED_END_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "option": (("option",), ("select", "datalist")),
}


class OpenElementStack:
    """Stack of open elements in one table cell or outside all tables. Each tag takes amortized constant time."""

    def __init__(self) -> None:
        self._tags: list[str] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def __len__(self) -> int:
        return len(self._tags)

    def make_way_for(self, tag: str) -> None:
        """Close any elements that the given start tag implicitly ends."""
        if tag in _BLOCK_ELEMENTS:
            self.close("p")
        if tag in _IMPLIED_END_RULES:
            item_depth, container_depth = map(self._innermost, _IMPLIED_END_RULES[tag])
            if item_depth > container_depth:
                self.cut_to(item_depth)

    def open(self, tag: str) -> None:
        """Push an element onto the stack, unless it is a void element."""
        if tag not in VOID_ELEMENTS:
            self._depths[tag].append(len(self._tags))
            self._tags.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag name and its descendants. Unmatched end tags are ignored."""
        if depths := self._depths.get(tag):
            self.cut_to(depths[-1])

    def cut_to(self, depth: int) -> None:
        """Close all but the outermost ``depth`` elements."""
        while len(self._tags) > depth:
            self._depths[self._tags.pop()].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=-1
        )
