"""The main text of web pages, chosen by boosted trees over the nodes of each page.

The nodes are the block elements of a page and the runs of text between them.  Trees
score how likely a node holds article text, from its text and link density, the words
in its attributes, its depth and its siblings.  Decoding then takes the best choice in
which a dropped element keeps nothing inside it.  The trees learn from made-up pages in
which the article is known.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwise.llm.boosted_trees import BoostedTrees
from barwise.llm.text_blocks import table

# Elements that start a new line; all others run within the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
# Elements whose content is never text of the page.  A head needs no place here: all text that it may hold lies in
# such elements, and any other text or element ends it.
HIDDEN = frozenset("""script style template noscript title svg annotation annotation-xml iframe object select button
    textarea""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of these kinds ends when the next one of its group starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}}
# Inside these, a new element ends none that was opened outside.
KEEPS_OPEN = frozenset("ul ol dl table div section article".split())
MARK = "\ue000"
TRAINING_PAGES = 1000


@dataclass
class Node:
    tag: str
    parent: int
    tokens: list[str]
    text: str = ""
    linked: int = 0


@functools.lru_cache(maxsize=20_000)
def attribute_tokens(value: str) -> tuple[str, ...]:
    """The words in a class name or similar: ``postBody-main`` gives post, body, main."""
    return tuple(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value))


class OpenElements:
    """The open elements with a value each, innermost last; how deep they are nested costs no time."""

    def __init__(self, marked: Callable[[int, str], bool]):
        self.items: list[tuple[int, str]] = []
        self.number: Counter[str] = Counter()
        # Places of the elements that ``marked`` picks.
        self.marked, self.marks = marked, []

    def push(self, value: int, tag: str) -> None:
        if self.marked(value, tag):
            self.marks.append(len(self.items))
        self.items.append((value, tag))
        self.number[tag] += 1

    def cut(self, at: int) -> list[tuple[int, str]]:
        """End the elements from a place on, and return them."""
        gone = self.items[at:]
        del self.items[at:]
        self.number.subtract(tag for _, tag in gone)
        while self.marks and self.marks[-1] >= at:
            self.marks.pop()
        return gone

    def last(self, tag: str) -> int:
        """The place of the innermost element with a tag, or -1."""
        at = len(self.items) - 1 if self.number[tag] else -1
        while at >= 0 and self.items[at][1] != tag:
            at -= 1
        return at


class PageNodes(HTMLParser):
    """Collects the nodes of a page in page order; a text run is a node tagged ``#``.

    A hidden element without an end tag ends at the next block or at the end of its parent.
    Whether the end tag is missing shows only later, so such a page is read twice.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.unclosed = frozenset()
        self.read(page)
        if self.left_open:
            self.unclosed = frozenset(self.left_open)
            self.reset()
            self.read(page)

    def read(self, page: str) -> None:
        self.nodes, self.links = [Node("body", -1, [])], 0
        self.open = OpenElements(lambda _, tag: tag == "p" or tag in ENDED_BY or tag in KEEPS_OPEN)
        self.open.push(0, "body")
        self.run, self.run_tokens, self.run_linked = [], [], 0
        # The open elements from the outermost hidden one on, hidden ones with their number on the page.
        self.hidden, self.n_hidden, self.left_open = OpenElements(lambda number, _: number > 0), 0, []
        self.inline = defaultdict(int)
        self.feed(page)
        self.left_open += [number for number, _ in self.hidden.items if number]
        # Markup that the page leaves open at its end is no text, but text after it is.
        if not self.hidden.items and self.rawdata and not self.rawdata.startswith("<"):
            self.handle_data(html.unescape(self.rawdata))
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.nodes.append(Node("#", self.open.items[-1][0], self.run_tokens, text, self.run_linked))
        self.run, self.run_tokens, self.run_linked = [], [], 0

    def leave(self, at: int) -> None:
        """End the hidden elements from a place on that had no end tag."""
        self.left_open += [number for number, _ in self.hidden.cut(at) if number]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            while self.hidden.marks and self.hidden.items[self.hidden.marks[-1]][0] in self.unclosed:
                self.hidden.cut(self.hidden.marks[-1])
        if tag in HIDDEN:
            self.n_hidden += 1
            self.hidden.push(self.n_hidden, tag)
            return
        if self.hidden.items:
            if tag not in VOID:
                self.hidden.push(0, tag)
            return
        tokens = [t for name, value in attributes if value and name in ("class", "id", "role", "itemprop")
                  for t in attribute_tokens(value)]
        if tag in BLOCKS:
            self.end_run()
            if tag == "body":
                self.nodes[0].tokens += tokens
                return
            for at in reversed(self.open.marks):
                own = self.open.items[at][1]
                if own == "p" or tag in ENDED_BY.get(own, ()):
                    self.open.cut(at)
                    break
                if own in KEEPS_OPEN:
                    break
            self.nodes.append(Node(tag, self.open.items[-1][0], tokens))
            if tag not in VOID:
                self.open.push(len(self.nodes) - 1, tag)
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.run.append(" ")
        if tag not in BLOCKS:
            self.run_tokens += tokens
            self.inline[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden.items:
            if (at := self.hidden.last(tag)) >= 0:
                self.leave(at + 1)
                self.hidden.cut(at)
                return
            if not self.inline[tag] and not self.open.number[tag]:
                return
            self.leave(0)
        if self.inline[tag]:
            self.inline[tag] -= 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.end_run()
            if (at := self.open.last(tag)) > 0:
                self.open.cut(at)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden.items:
            self.run.append(data)
            if self.links:
                self.run_linked += len(data)


@dataclass
class Habits:
    """How often nodes with a tag or attribute word hold article text, from training."""
    tags: dict[str, float] = field(default_factory=dict)
    tokens: dict[str, float] = field(default_factory=dict)


def node_features(nodes: list[Node], habits: Habits) -> np.ndarray:
    """One row of features per node."""
    n = len(nodes)
    chars, linked, inner, marks, children = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
    order = [0] * n
    for k in range(n - 1, -1, -1):
        node = nodes[k]
        if node.text:
            chars[k], linked[k] = len(node.text), node.linked
            marks[k] = node.text.count(".") + node.text.count(",")
        if k:
            up = node.parent
            chars[up] += chars[k]
            linked[up] += linked[k]
            marks[up] += marks[k]
            inner[up] += inner[k]
            children[up] += 1
    seen, before, rows, above = [0] * n, [0] * n, [], []
    total = max(chars[0], 1)
    for k, node in enumerate(nodes):
        scores = [habits.tokens.get(t, 0.5) for t in node.tokens]
        low, high, tag = min(scores, default=0.5), max(scores, default=0.5), habits.tags.get(node.tag, 0.5)
        up, deep, tag_low, tag_high, token_low, token_high = node.parent, 0, tag, tag, low, high
        if k:
            deep, a, b, c, d = above[up]
            tag_low, tag_high, token_low, token_high = min(tag, a), max(tag, b), min(low, c), max(high, d)
            order[k], seen[up] = seen[up], seen[up] + 1
        above.append((deep + 1, tag_low, tag_high, token_low, token_high))
        rows.append((tag, low, high, tag_low, tag_high, token_low, token_high, deep, order[k],
                     children[up] if k else 0, children[k], chars[k], linked[k] / max(chars[k], 1),
                     chars[k] / inner[k], marks[k] / max(chars[k], 1), chars[k] / total,
                     chars[k] / max(chars[up], 1) if k else 1, before[up] if k else 0,
                     node.tag == "#"))
        if k:
            before[up] = chars[k]
    return np.array(rows, np.float64)


def decode(nodes: list[Node], odds: np.ndarray) -> list[str]:
    """The texts of the kept runs, under the best choice without a kept node in a dropped one."""
    n = len(nodes)
    keep, drop = odds.tolist(), (-odds).tolist()
    for k in range(n - 1, 0, -1):
        up = nodes[k].parent
        keep[up] += max(keep[k], drop[k])
        drop[up] += drop[k]
    kept, out = [True] * n, []
    for k in range(1, n):
        kept[k] = kept[nodes[k].parent] and keep[k] > drop[k]
        if kept[k] and nodes[k].text:
            out.append(nodes[k].text)
    return out


# Words that pages use in class names and ids, by the part of the page that they name.
PARTS = {
    "article": "article post entry content story body main text prose page single",
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc tabs links pagination",
    "header": "header masthead top logo branding topbar hero",
    "footer": "footer copyright legal bottom colophon imprint",
    "aside": "sidebar aside related widget recommended trending popular more teaser",
    "notice": "notice cookie cookies consent banner alert gdpr privacy newsletter subscribe promo popup modal paywall",
    "ad": "ad ads advert advertisement sponsor sponsored adslot promoted",
    "form": "form search login signup contact register",
    "comments": "comments comment replies reply respond disqus discussion thread responses",
    "share": "share social sharing follow tags meta byline",
}


def made_up_page(seed: int) -> str:
    """A page of random words for training; its article text carries a mark."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        out = ["".join(r.choices("etaoinshrdlucmfwypvbgkäéñ", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(w + r.choice([",", ".", "", "", "", "", ""]) for w in out).capitalize() + r.choice([".", ".", ""])

    def named(part: str, tag: str | None = None) -> tuple[str, str]:
        tag = tag or r.choice(["div", "div", "section"])
        name = r.choice(PARTS[part].split())
        if r.random() < 0.4:
            name += r.choice(["-", "_", " "]) + r.choice(["wrap", "box", "area", "inner", "list", "block", name])
        return f'<{tag} {r.choice(["class", "class", "id"])}="{name}">', f"</{tag}>"

    def other(part: str) -> str:
        tag = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(part)
        plain = tag and r.random() < 0.5
        start, end = (f"<{tag}>", f"</{tag}>") if plain else named(part, tag if tag and r.random() < 0.3 else None)
        if part in ("nav", "share") or part in ("aside", "header", "footer") and r.random() < 0.4:
            inner = "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(r.randint(1, 9))) + "</ul>"
        elif part == "form":
            inner = f"<label>{words(1, 4)}</label><input><p>{words(1, 12)}</p>"
        elif part == "comments":
            inner = f"<h3>{words(1, 3)}</h3>" + "".join(f"<div><p>{words(1, 60)}</p></div>" for _ in range(r.randint(1, 6)))
        else:
            inner = "".join(r.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(words(2, 30)) for _ in range(r.randint(1, 3)))
        return start + inner + end

    def main() -> str:
        out = [f"<h1>{MARK}{words(2, 12)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 13, 25])):
            kind = r.random()
            text = MARK + words(1, r.choice([3, 12, 60, 150]))
            if kind < 0.75:
                out.append(f"<p>{'<b>' if r.random() < 0.1 else ''}{text}</p>")
            elif kind < 0.82:
                out.append(f"<h2>{text}</h2>")
            elif kind < 0.88:
                out.append("<ul>" + "".join(f"<li>{MARK}{words(1, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.92:
                out.append(f"<blockquote><p>{text}</p></blockquote>")
            elif kind < 0.95:
                out.append("<table><tr>" + "".join(f"<td>{MARK}{words(1, 5)}</td>" for _ in range(4)) + "</tr></table>")
            elif kind < 0.97:
                out.append(f'<p>{text} <a href="/x">{words(1, 4)}</a> {words(1, 9)}</p>')
            else:
                out.append(other(r.choice(["ad", "aside", "notice", "share"])))
        if r.random() < 0.15:
            out.append(other(r.choice(["comments", "share", "form"])))
        return "".join(out)

    shape = r.random()
    start, end = ("<article>", "</article>") if shape < 0.45 else ("<main>", "</main>") if shape < 0.55 else \
        ("", "") if shape < 0.6 else named("article", r.choice(["div", "article", "section", "main"]))
    parts = [p for p in PARTS if p != "article"]
    before = [other(r.choice(["nav", "header", "ad", "notice", "form", "aside"])) for _ in range(r.randint(0, 4))]
    after = [other(r.choice(parts)) for _ in range(r.randint(0, 4))]
    page = "".join(before) + start + main() + end + "".join(after)
    if r.random() < 0.3:
        page = f"<div>{page}</div>"
    return f"<html><head><title>{words(2, 8)}</title></head><body>{page}</body></html>"


def train(pages: int = TRAINING_PAGES) -> tuple[Habits, BoostedTrees]:
    """Learn from made-up pages which nodes hold article text."""
    parsed, labels = [], []
    tags, tokens = defaultdict(lambda: [1, 2]), defaultdict(lambda: [1, 2])
    for seed in range(pages):
        nodes = PageNodes(made_up_page(seed)).nodes
        label = [MARK in node.text for node in nodes]
        for k in range(len(nodes) - 1, 0, -1):
            label[nodes[k].parent] |= label[k]
            nodes[k].text = nodes[k].text.replace(MARK, "")
        for node, own in zip(nodes, label):
            for counts, names in ((tags, [node.tag]), (tokens, node.tokens)):
                for name in names:
                    counts[name][0] += own
                    counts[name][1] += 1
        parsed.append(nodes)
        labels.append(label)
    habits = Habits({k: a / b for k, (a, b) in tags.items()}, {k: a / b for k, (a, b) in tokens.items()})
    x = np.concatenate([node_features(nodes, habits) for nodes in parsed])
    return habits, BoostedTrees().fit(x, np.concatenate(labels).astype(float))


def extract(pages: list[str], habits: Habits, trees: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    parsed = [PageNodes(page).nodes for page in pages]
    odds = trees.log_odds(np.concatenate([node_features(nodes, habits) for nodes in parsed])) if pages else np.zeros(0)
    ends = np.cumsum([len(nodes) for nodes in parsed])
    return ["\n".join(decode(nodes, odds[end - len(nodes):end])) for nodes, end in zip(parsed, ends)]


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, ``text`` and ``n_chars``.

    White space within a block becomes one space, blocks are joined by one line feed.  A
    null or empty page, or one without an article, gives an empty text.  Repeated rows
    give equal results; other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(train())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = extract([p or "" for p in part.column("html").to_pylist()], *model.value)
                yield table(page_id=part.column("page_id"), url=part.column("url"), text=pa.array(texts, pa.string()),
                            n_chars=np.array([len(t) for t in texts], np.int64))

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
