"""Extract the main text of web pages with a graphical model over the DOM tree.

Every node is boilerplate, content, or a wrapper that holds both. Its own potential looks at such
things as its tag, its class names, its share of the page's text and its density of links. The
parent-child potentials let that evidence travel: a one-word paragraph stays because it sits in the
article, and a long reader comment goes because it sits in the comment section. The runs of text
whose content marginal is above one half are the main text.
"""

import zlib
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from viewledger.llm import dom, page_parts
from viewledger.llm.hashing import MULTIPLIER, iter_text_chunks, mix64
from viewledger.llm.linear import average_shard_weights
from viewledger.llm.rows import stored
from viewledger.llm.tree_model import Forest, TreeModel, fit_tree_model

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

_FEATURE_BITS = 15

# Where a node lies relative to a landmark of its page.
_NO_LANDMARK, _AT, _AROUND, _INSIDE, _BEFORE, _AFTER = range(6)

_CONTROL_TAGS = ("input", "button", "select")
_SECTION_TAGS = ("article", "form", "header", "main")
_SIDE_SECTION_TAGS = ("aside", "footer", "nav")


class ParsedPages:
    """The trees of some pages as one forest."""

    def __init__(self, pages: Sequence[bytes]):
        trees = [dom.parse(page.decode(errors="replace")) for page in pages]
        sizes = np.array([len(tree) for tree in trees])
        self.nodes = [node for tree in trees for node in tree]
        self.bounds = np.append(0, np.cumsum(sizes))
        self._root = np.repeat(self.bounds[:-1], sizes)
        parents = (
            np.array([node.parent for node in self.nodes]).clip(min=0) + self._root
        )
        self.forest = Forest(parents, np.array([node.depth for node in self.nodes]))

    def features(self) -> np.ndarray:
        """Return for each template of features the hashed number of its value at each node."""
        nodes = self.nodes
        forest = self.forest
        root = self._root
        parent = self.forest.parents
        tag = _encode_labels([node.tag for node in nodes])
        names = _encode_labels([node.names for node in nodes])
        hints = {
            names: page_parts.hint(names) for names in {node.names for node in nodes}
        }
        hint = np.array([hints[node.names] for node in nodes])
        section = forest.inherited(
            tag * np.isin(tag, _encode_labels(_SECTION_TAGS + _SIDE_SECTION_TAGS))
        )
        own_chars = np.array([len(node.text) for node in nodes])
        own_prose = own_chars - [node.link_chars for node in nodes]
        is_text = own_chars > 0
        chars, prose, runs = map(forest.subtree_sums, (own_chars, own_prose, is_text))
        has_control = (
            forest.subtree_sums(np.isin(tag, _encode_labels(_CONTROL_TAGS))) > 0
        )
        _, kin = np.unique(
            mix64(parent) + mix64(tag << 32 | names), return_inverse=True
        )

        # Three landmarks: the headline, the smallest element around it with further prose, and the
        # element with the most prose in paragraphs of its own.
        marked = (hint == page_parts.BOILERPLATE_HINT) | np.isin(
            tag, _encode_labels(_SIDE_SECTION_TAGS)
        )
        unmarked = ~forest.inherited(marked)
        prominence = (prose > 0) * (
            1 + unmarked + (section == _encode_labels(["article"]))
        )
        is_heading = 4 * (tag == _encode_labels(["h1"])) + (
            tag == _encode_labels(["h2"])
        )
        company = 4 + _ratio_bucket(prose[parent], prose[root])
        headline = self._bearing(is_heading * prominence * company)
        following = forest.subtree_sums(own_prose * unmarked * (headline == _AFTER))
        story = self._bearing(
            (headline == _AROUND) * (following > 0) * (forest.depths + 1)
        )
        holder = np.where(tag[parent] == _encode_labels(["p"]), parent[parent], parent)
        bulk = self._bearing(np.bincount(holder, own_prose * unmarked, len(nodes)))

        links = _ratio_bucket(chars - prose, chars)
        length = _log2_bucket(chars / runs.clip(min=1))
        templates = (
            (tag,),
            (forest.inherited(names), names == 0),
            (forest.inherited(hint), section, unmarked),
            (hint,),
            (tag, hint),
            (tag, tag[parent]),
            (is_text, length),
            (is_text, links),
            (tag, links),
            (is_text, _ratio_bucket(prose, prose[root])),
            (is_text, _log2_bucket(runs), length // 2),
            (
                is_text,
                _log2_bucket(runs).clip(max=3),
                _log2_bucket(np.bincount(kin)[kin]) > 1,
                tag,
            ),
            (has_control, headline),
            (is_text, headline, bulk),
            (tag, headline, headline[parent]),
            (hint, headline, bulk),
            (tag, bulk, bulk[parent]),
            (tag, story, story[parent], names == 0),
            (is_text, story, bulk, links > 3),
        )
        return np.stack(
            [_hash_feature(number, values) for number, values in enumerate(templates)]
        )

    def states(self, main_texts: Sequence[str]) -> np.ndarray:
        """Return each node's true state, given each page's main text with a line for each block."""
        is_content = []
        for first, end, main_text in zip(self.bounds, self.bounds[1:], main_texts):
            blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
            is_content += [node.text in blocks for node in self.nodes[first:end]]
        content = self.forest.subtree_sums(np.array(is_content))
        runs = self.forest.subtree_sums(
            np.array([bool(node.text) for node in self.nodes])
        )
        return np.select(
            [content == 0, content < runs], [BOILERPLATE, WRAPPER], CONTENT
        )

    def _bearing(self, merit: np.ndarray) -> np.ndarray:
        """Say where each node lies relative to the first node of the greatest merit on its page."""
        number = np.arange(len(merit))
        starts = self.bounds[:-1]
        page = np.searchsorted(starts, self._root)
        best = np.maximum.reduceat(merit, starts)[page]
        landmark = np.minimum.reduceat(
            np.where(merit == best, number, len(merit)), starts
        )[page]
        is_landmark = number == landmark
        around = self.forest.subtree_sums(is_landmark) > 0
        inside = self.forest.inherited(is_landmark)
        cases = [best == 0, is_landmark, around, inside, number < landmark]
        return np.select(cases, [_NO_LANDMARK, _AT, _AROUND, _INSIDE, _BEFORE], _AFTER)


def train_extractor(labelled: DataFrame, max_pages: int = 20_000) -> TreeModel:
    """Learn from pages with html and main_text, which has a line for each block of the article.

    At most ``max_pages`` distinct pages, a uniform sample, are learnt from. Rows with a null in
    either column are ignored. A model that has seen no page extracts nothing.
    """
    order = xxhash64("html", "main_text").alias("order")
    pages = labelled.select(order, col("html").alias("text"), "main_text").dropna()
    chosen = pages.select("order").distinct().orderBy("order").limit(max_pages)
    examples = stored(pages.join(broadcast(chosen), "order").distinct())
    feature_count = 1 << _FEATURE_BITS

    def learn(shard: pa.Table) -> np.ndarray:
        main_texts = iter(shard["main_text"].to_pylist())
        batches = []
        for chunk in iter_text_chunks(shard["text"]):
            parsed = ParsedPages(chunk)
            states = parsed.states([next(main_texts) for _ in chunk])
            batches.append((parsed.forest, parsed.features(), states))
        return fit_tree_model(batches, len(STATES), feature_count).weights.ravel()

    weights = average_shard_weights(
        examples, learn, len(STATES) * (feature_count + len(STATES))
    )
    return TreeModel(weights.reshape(len(STATES), -1))


def with_main_text(
    pages: DataFrame, model: TreeModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add, or replace, the column text: the content blocks of html, joined by single spaces.

    Every page is read whole and on its own, without a shuffle. A null or empty page, or one without
    content, has an empty text. Broken markup is repaired as ``dom.parse`` describes. All rows,
    repeated ones too, and all other columns stay; an empty table stays empty.
    """

    @arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        texts = [
            extract_main_texts(chunk, model, min_marginal)
            for chunk in iter_text_chunks(htmls)
        ]
        return pa.concat_arrays(texts)

    return pages.withColumn("text", main_text("html"))


def extract_main_texts(
    pages: Sequence[bytes], model: TreeModel, min_marginal: float = 0.5
) -> pa.Array:
    """Extract from some UTF-8 pages, inside a task."""
    parsed = ParsedPages(pages)
    marginals, _ = model.infer(parsed.forest, parsed.features())
    kept = (marginals[CONTENT] > min_marginal).tolist()
    texts = []
    for first, end in zip(parsed.bounds, parsed.bounds[1:]):
        content = compress(parsed.nodes[first:end], kept[first:end])
        texts.append(" ".join(node.text for node in content if node.text))
    return pa.array(texts, pa.string())


def _encode_labels(labels: Sequence[str]) -> np.ndarray:
    codes = {label: zlib.crc32(label.encode()) for label in set(labels)}
    return np.array([codes[label] for label in labels])


def _log2_bucket(numbers: np.ndarray) -> np.ndarray:
    return np.frexp(numbers)[1].clip(max=10)


def _ratio_bucket(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.ceil(5 * part / whole.clip(min=1))


def _hash_feature(template: int, values: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(values[0]), template + 1, np.uint64)
    for value in values:
        hashes = hashes * MULTIPLIER + value.astype(np.uint64)
    return (mix64(hashes) >> (64 - _FEATURE_BITS)).astype(np.int32)
