"""Main text of web pages by gradient-boosted trees over the page's block elements.

Every block element gets features of its own subtree (text, links, tags), of
its tag and attribute words and those of the elements around it, of its depth
and of its siblings. Boosted trees give the probability that main text lies in
it. Decoding picks the most likely labels of a whole page under one rule: an
element without main text has none below it, so an element is never kept
inside one that is dropped.

The trees are trained on pages composed from common page layouts, whose main
text is known by construction. Scripts, styles and the page title are never
text. Null and empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from pulsecube.llm.dom import BlockTree
from pulsecube.llm.staging import table

#: Words of tags, classes, ids and roles that hint at what an element is for.
HINTS = {
    "menu": "nav navigation menu breadcrumb breadcrumbs toc pagination pager tabs toolbar skip",
    "frame": "footer foot copyright colophon masthead banner topbar legal",
    "header": "header head",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion outbrain taboola",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall",
    "aside": "aside sidebar side widget related recommended share sharing social tags popular trending complementary",
    "comment": "comment comments reply replies respond disqus discussion reader",
    "form": "form search login fieldset input",
    "main": "article main content post entry story body text blog page",
    "prose": "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption",
    "list": "ul ol li dl dt dd table tr td th",
}
_HINT_OF = {word: at for at, words in enumerate(HINTS.values()) for word in words.split()}
#: Class names that state a property of what they stand on, such as has-sidebar, comments-open or tag-popular.
_STATE = re.compile(r"(?:has|with|without|no|is|tag|category|type|format|status)[-_].*|.*[-_](?:open|closed|enabled|disabled|left|right|active)")
MAIN_TEXT = "data-main-text"
PAGES_AT_ONCE = 200


def hints(attributes: dict[str, str | None]) -> set[int]:
    """What the class, id and role of an element say it is for, as places in ``HINTS``."""
    names = " ".join(filter(None, (attributes.get(key) for key in ("class", "id", "role")))).split()
    kept = " ".join(name for name in names if not _STATE.fullmatch(name.lower()))
    return {_HINT_OF[word] for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", kept).lower()) if word in _HINT_OF}


def is_advert(attributes: dict[str, str | None]) -> bool:
    return list(HINTS).index("advert") in hints(attributes)


def page_tree(html: str | None) -> BlockTree:
    """The blocks of a page without adverts inside lines."""
    return BlockTree(html, is_advert)


def _frames(tree: BlockTree) -> np.ndarray:
    """Whether an element frames the page: it holds at least half of the text and the article's beginning.

    Class names there speak of the whole page, not of what the element is for.
    """
    comment, n = list(HINTS).index("comment"), len(tree.tags)
    chars, begins = np.zeros(n), np.zeros(n, bool)
    for node, text, _ in tree.blocks:
        chars[node] += len(text)
    for at in range(n - 1, -1, -1):
        tag = tree.tags[at]
        begins[at] |= tag in ("h1", "main") or tag == "article" and comment not in hints(tree.attributes[at])
        if at:
            chars[tree.parents[at]] += chars[at]
            begins[tree.parents[at]] |= begins[at]
    return begins & (2 * chars >= chars[0]) | np.isin(tree.tags, ["page", "html", "body"])


def node_features(tree: BlockTree) -> np.ndarray:
    """One row of features per block element."""
    n, parents = len(tree.tags), np.array(tree.parents)
    own, around = np.zeros((n, len(HINTS))), np.zeros((n, len(HINTS)))
    for at, (tag, attributes, frame) in enumerate(zip(tree.tags, tree.attributes, _frames(tree))):
        for hint in (set() if frame else hints(attributes)) | ({_HINT_OF[tag]} if tag in _HINT_OF else set()):
            own[at, hint] = 1
        if at:
            around[at] = np.maximum(around[parents[at]], own[parents[at]])
    chars, links, words, blocks, below = (np.zeros(n) for _ in range(5))
    for node, text, link_text in tree.blocks:
        chars[node] += len(text)
        links[node] += link_text
        words[node] += text.count(" ") + 1
        blocks[node] += 1
    own_chars = chars.copy()
    for at in range(n - 1, 0, -1):
        for sums in (chars, links, words, blocks):
            sums[parents[at]] += sums[at]
        below[parents[at]] += below[at] + 1
    parent = np.maximum(parents, 0)
    siblings = np.bincount(parents[1:], minlength=n)
    other = np.maximum(own, around)[:, :list(HINTS).index("main")].max(axis=1)  # any hint at something but main text
    return np.column_stack([
        own, around, other, np.log1p(chars), np.log1p(own_chars), links / np.maximum(chars, 1), chars / np.maximum(blocks, 1),
        words / np.maximum(blocks, 1), chars / (below + 1), below, tree.depths, siblings[parent],
        chars / np.maximum(chars[parent], 1),
    ])


class Forest:
    """Boosted regression trees as arrays, read from the printed form of a fitted model."""

    def __init__(self, trees: list[str], weights: list[float]):
        self.weights, self.trees = weights, [self.read(text) for text in trees]

    @staticmethod
    def read(text: str) -> np.ndarray:
        """Rows of (feature, threshold, left, right, value); leaves have feature -1."""
        lines = iter([line.strip() for line in text.splitlines()[1:] if line.strip()])
        nodes: list[list[float]] = []

        def add() -> int:
            line, at = next(lines), len(nodes)
            nodes.append([-1, 0, at, at, 0])
            if line.startswith("Predict:"):
                nodes[at][4] = float(line.split(":")[1])
                return at
            feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            left = add()
            next(lines)  # the matching Else
            nodes[at] = [int(feature), float(threshold), left, add(), 0]
            return at

        add()
        return np.array(nodes, float)

    def probability(self, features: np.ndarray) -> np.ndarray:
        rows, margin = np.arange(len(features)), np.zeros(len(features))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(features), int)
            while (inner := tree[at, 0] >= 0).any():
                left = features[rows, tree[at, 0].astype(int)] <= tree[at, 1]
                at = np.where(inner, np.where(left, tree[at, 2], tree[at, 3]), at).astype(int)
            margin += weight * tree[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


def decode(parents: list[int], probability: np.ndarray) -> np.ndarray:
    """The most likely labels in which every element with main text lies in elements with main text."""
    chance = np.clip(probability, 1e-6, 1 - 1e-6)
    dropped, kept = np.log(1 - chance), np.log(chance)
    for at in range(len(parents) - 1, 0, -1):
        kept[parents[at]] += max(kept[at], dropped[at])
        dropped[parents[at]] += dropped[at]
    keep = kept > dropped
    for at in range(1, len(parents)):
        keep[at] &= keep[parents[at]]
    return keep


def main_texts(pages: Iterable[str | None], forest: Forest) -> list[str]:
    """For each page its kept text blocks in page order, with an empty line between them."""
    trees = [page_tree(html) for html in pages]
    if not trees:
        return []
    ends = np.cumsum([len(tree.tags) for tree in trees])
    chances = np.split(forest.probability(np.concatenate([node_features(tree) for tree in trees])), ends[:-1])
    kept = [decode(tree.parents, chance) for tree, chance in zip(trees, chances)]
    return ["\n\n".join(text for node, text, _ in tree.blocks if keep[node]) for tree, keep in zip(trees, kept)]


def composed_page(rng: random.Random) -> str:
    """A page of random words in a common layout; elements of the main text carry ``MAIN_TEXT``."""
    def words(low: int, high: int) -> str:
        count = int(low * (high / low) ** rng.random())
        return " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(1, 9))) for _ in range(count)) + rng.choice([".", "", "!"])

    def prose(low: int = 2, high: int = 200) -> str:
        inner = words(low, high)
        return f"<b>{inner}</b>" if rng.random() < 0.1 else inner.replace(" ", ' <a href="#">x</a> ', rng.random() < 0.2)

    def links(tag: str = "ul") -> str:
        return f"<{tag}>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 12))) + f"</{tag}>"

    def wrapped(content: str, *openings: str) -> str:
        opening = rng.choice(openings)
        return f"<{opening}>{content}</{opening.split()[0]}>"

    def extra(kind: str) -> str:
        some = "".join(f"<p>{words(3, 60)}</p>" for _ in range(rng.randint(1, 4)))
        short = rng.choice([words(3, 40), f"<p>{words(3, 40)}</p>"])
        return {
            "menu": lambda: wrapped(links(), "nav", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumb"'),
            "header": lambda: wrapped(rng.choice(["", links()]) + f"<h1>{words(1, 5)}</h1>", "header", 'div class="header"', 'div id="masthead"'),
            "footer": lambda: wrapped(rng.choice([short, links() + short]), "footer", 'div class="footer"', 'div id="site-footer"'),
            "advert": lambda: wrapped(short, 'div class="ad"', 'div class="advert"', 'section class="sponsored"', 'div id="ad-top"'),
            "notice": lambda: wrapped(short, 'div class="cookie-notice"', 'div id="consent"', 'div class="newsletter"', 'div role="alert"'),
            "aside": lambda: wrapped(rng.choice([links(), some]), "aside", 'div class="sidebar"', 'div class="related"', 'section class="share"'),
            "form": lambda: f'<form><label>{words(1, 5)}</label><input name="q"><p>{words(1, 12)}</p></form>',
            "comments": lambda: wrapped(
                f"<h3>{words(1, 3)}</h3>" + "".join(wrapped(f"<p>{words(2, 120)}</p>", "div class=\"comment\"", "li", "article class=\"comment\"")
                                                  for _ in range(rng.randint(1, 8))),
                'section class="comments"', 'div id="comments"', 'ol class="comment-list"'),
        }[kind]()

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p {MAIN_TEXT}>{prose()}</p>"
        if kind < 0.85:
            return f"<h2 {MAIN_TEXT}>{words(1, 8)}</h2>"
        if kind < 0.9:  # such as the sources of an article
            return "<ul>" + "".join(f'<li {MAIN_TEXT}><a href="#">{words(1, 12)}</a></li>' for _ in range(rng.randint(1, 8))) + "</ul>"
        if kind < 0.95:
            return "<ul>" + "".join(f"<li {MAIN_TEXT}>{prose(2, 30)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        return wrapped(f"<p {MAIN_TEXT}>{prose()}</p>", "blockquote", "div", "section")

    title = rng.choice(["", f"<h1 {MAIN_TEXT}>{words(1, 12)}</h1>", f"<h1 {MAIN_TEXT}>{words(1, 12)}</h1>",
                        f"<header><h1 {MAIN_TEXT}>{words(1, 12)}</h1></header>"])
    parts = [block() for _ in range(int(1 + 25 * rng.random() ** 3))]
    for kind in rng.sample(["advert", "aside", "form", "notice"], rng.choice([0, 0, 0, 1, 2])):
        parts.insert(rng.randint(0, len(parts)), extra(kind))
    if rng.random() < 0.15:
        parts.append(extra("comments"))
    article = wrapped(title + "".join(parts), "article", "article", "main", 'div class="content"', 'div id="post"', 'div class="entry-content"', "div")
    if rng.random() < 0.3:
        article = wrapped(article, "main", "div", 'div class="wrapper"', "section", 'div class="layout sidebar"')
    before = [extra(kind) for kind in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.45]
    after = [extra(kind) for kind in ("comments", "aside", "advert", "form", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    body = rng.choice(["body", "body", 'body class="single page-template"', 'body class="sidebar comments popular"'])
    return f"<html><{body}>{''.join(before)}{article if rng.random() < 0.97 else ''}{''.join(after)}</body></html>"


def main_text_labels(tree: BlockTree) -> np.ndarray:
    """Whether marked main text lies in each element."""
    labels = np.array([MAIN_TEXT in attributes for attributes in tree.attributes], float)
    for at in range(len(labels) - 1, 0, -1):
        labels[tree.parents[at]] = max(labels[tree.parents[at]], labels[at])
    return labels


@lru_cache(maxsize=4)
def trained_forest(spark: SparkSession, pages: int = 1500, trees: int = 20, seed: int = 5) -> Forest:
    """Trees fitted to ``pages`` composed pages; once per session."""
    rng = random.Random(seed)
    composed = [page_tree(composed_page(rng)) for _ in range(pages)]
    rows = pd.DataFrame({
        "features": np.concatenate([node_features(tree) for tree in composed]).tolist(),
        "label": np.concatenate([main_text_labels(tree) for tree in composed]),
    })
    data = spark.createDataFrame(rows, "features array<double>, label double").coalesce(2)
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, minInstancesPerNode=10, seed=seed).fit(
        data.select(array_to_vector("features").alias("features"), "label"))
    return Forest([tree.toDebugString for tree in model.trees], model.treeWeights)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    forest = pages.sparkSession.sparkContext.broadcast(trained_forest(pages.sparkSession))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch[start:start + PAGES_AT_ONCE]
                texts = main_texts(part["html"], forest.value)
                yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {id_type}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(table(spark, folder, "pages"))
