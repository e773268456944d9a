"""Reference HTML parsing helpers built on the standard library's ``HTMLParser``."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta", "col"}
CELL_TAGS = {"td", "th"}
SECTION_TAGS = {"thead", "tbody", "tfoot"}
CLOSED_BY_START = {
    **dict.fromkeys(CELL_TAGS, CELL_TAGS),
    "tr": CELL_TAGS | {"tr"},
    **dict.fromkeys(SECTION_TAGS, CELL_TAGS | SECTION_TAGS | {"tr"}),
    "li": {"li"},
    "p": {"p"},
}


@dataclass
class ParseEvent:
    kind: str
    value: str
    attributes: dict = field(default_factory=dict)
    start: int = 0
    end: int = 0


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def elements(self, *tags):
        return [
            child
            for child in self.children
            if isinstance(child, Node) and child.tag in tags
        ]


def parse_events(html):
    events = []
    line_starts = [0] + [match.end() for match in re.finditer("\n", html)]

    class EventRecorder(HTMLParser):
        def place(self):
            line, column = self.getpos()
            return line_starts[line - 1] + column

        def handle_starttag(self, tag, attrs):
            attributes = {name: value or "" for name, value in reversed(attrs)}
            events.append(
                ParseEvent(
                    "start",
                    tag,
                    attributes,
                    self.place(),
                    self.place() + len(self.get_starttag_text()),
                )
            )

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)

        def handle_endtag(self, tag):
            events.append(ParseEvent("end", tag, start=self.place()))

        def handle_data(self, data):
            events.append(ParseEvent("text", data))

    parser = EventRecorder()
    parser.feed(html)
    parser.close()
    return events


def extract_hrefs(html):
    return [
        event.attributes.get("href")
        for event in parse_events(html)
        if (event.kind, event.value) == ("start", "a")
    ]


def title(html):
    in_title, text = False, ""
    for event in parse_events(html):
        if event.kind == "text" and in_title:
            text += event.value
        elif (event.kind, event.value) == ("start", "title"):
            in_title = True
        elif (event.kind, event.value) == ("end", "title") and in_title:
            break
    return re.sub("[ \t\n\r\f]+", " ", text).strip(" ")


def extract_inner_html(html, element_id, descendant_class=None):
    tags = [event for event in parse_events(html) if event.kind != "text"]

    def find_end_offset(index):
        depth = 0
        for event in tags[index:]:
            if event.value == tags[index].value:
                depth += 1 if event.kind == "start" else -1
                if depth == 0:
                    return event.start
        return len(html)

    for outer_index, event in enumerate(tags):
        if event.attributes.get("id") == element_id:
            if descendant_class is None:
                return html[event.end : find_end_offset(outer_index)]
            end = find_end_offset(outer_index)
            for index, child in enumerate(tags):
                if (
                    event.end <= child.start < end
                    and descendant_class in child.attributes.get("class", "").split()
                ):
                    return html[child.end : find_end_offset(index)]
    return None


def build_visible_tree(html):
    stack = [Node("root", {})]
    for event in parse_events(html):
        table_depth = max(
            (depth for depth, node in enumerate(stack) if node.tag == "table"),
            default=0,
        )
        if event.kind == "text":
            stack[-1].children.append(event.value)
        elif event.kind == "end":
            open_depths = [
                depth
                for depth, node in enumerate(stack)
                if node.tag == event.value and depth >= table_depth
            ]
            del stack[open_depths[-1] if open_depths else len(stack) :]
        else:
            tags_to_close = CLOSED_BY_START.get(event.value, ())
            open_depths = [
                depth
                for depth, node in enumerate(stack)
                if node.tag in tags_to_close and depth > table_depth
            ]
            del stack[open_depths[0] if open_depths else len(stack) :]
            node = Node(event.value, event.attributes)
            is_extra_header = node.tag == "tr" and {"over_header", "thead"} & set(
                node.attributes.get("class", "").split()
            )
            is_hidden = "display:none" in node.attributes.get("style", "").replace(
                " ", ""
            )
            if not (is_extra_header or is_hidden or node.tag in ("script", "style")):
                stack[-1].children.append(node)
            if node.tag not in VOID_TAGS:
                stack.append(node)
    return stack[0]


def build_cell_grid(rows):
    grid = {}
    for y, row in enumerate(rows):
        x = 0
        for cell in row.elements(*CELL_TAGS):
            while (y, x) in grid:
                x += 1
            for dy in range(int(cell.attributes.get("rowspan", 1))):
                for dx in range(int(cell.attributes.get("colspan", 1))):
                    grid[y + dy, x + dx] = " ".join(cell.text().split()) or None
    return [
        {x: text for (row, x), text in grid.items() if row == y}
        for y in range(len(rows))
    ]


def tables(html):
    """Return each table's header and data rows, keyed by table id."""
    tables_by_id = {}
    for table in build_visible_tree(html).descendants():
        if (
            table.tag != "table"
            or not table.attributes.get("id")
            or table.attributes["id"] in tables_by_id
        ):
            continue
        rows = {section: [] for section in SECTION_TAGS}
        for child in table.elements("tr", *SECTION_TAGS):
            rows["tbody" if child.tag == "tr" else child.tag] += (
                [child] if child.tag == "tr" else child.elements("tr")
            )
        head, body, foot = (
            build_cell_grid(rows["thead"]),
            build_cell_grid(rows["tbody"]),
            build_cell_grid(rows["tfoot"]),
        )
        if not head:
            while body and not rows["tbody"][len(head)].elements("td"):
                head.append(body.pop(0))
        width = max((x + 1 for row in head + body + foot for x in row), default=0)
        header = [(head[-1] if head else {}).get(x) for x in range(width)]
        tables_by_id[table.attributes["id"]] = header, [
            [row.get(x) for x in range(width)] for row in body + foot
        ]
    return tables_by_id
