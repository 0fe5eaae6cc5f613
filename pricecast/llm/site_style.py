"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged by container path. A container is important if its layout varies
across pages, and its text is important if the words, links and tags vary. Both measures are
entropies over the host's pages, computed with two aggregations, so a site never has to fit in one
task. Low-importance subtrees are the site's template and are pruned from each page. Rotating ads
may rarely repeat on a small host, so the trees of all hosts in a registered domain are also merged,
and text takes the lower of its host-level and domain-level importance.

Entropy gives no signal for a host with one page, and reader comments vary as much as articles do.
Markup hints therefore raise or lower a subtree's importance, unless disabled. A page's core node,
the longest text after weighting by both hints and entropy, is always kept.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.llm.domains import SuffixRules, registered_domain
from pricecast.llm.page_tree import Block, Node, parse_page
from pricecast.llm.rows import unique_column_name
from pricecast.llm.words import whole_text
from pricecast.sources.scratch import materialize

# A container with n layouts takes ATTENUATION ** (n - 1) of its importance from its children.
ATTENUATION = 0.9

# Fraction of importance lost by link-only text, and by a subtree marked up as boilerplate.
LINK_PENALTY = MARKUP_PENALTY = 0.5

# Importance multiplier for subtrees inside the article that contains the core node.
ARTICLE_BONUS = 1.5

# Minimum length for text clearly marked up as boilerplate to be the core node outside an article.
MIN_BOILERPLATE_CORE_CHARS = 200

# Estimated size of one row of a broadcast lookup table.
_ROW_BYTES = 200
_MAX_BUFFERED_FEATURES = 1_000_000

# Maps a node key to (its own importance term, the weight of its children's importance).
StyleTree = Mapping[int, tuple[float, float]]


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Build the merged trees: `node`, `parent`, `pages`, `styles`, `presentation` and `content`.

    For a container on m pages, `presentation` is the base-m entropy of its layout `styles`. For a
    text node, `content` is one minus the mean entropy, over those pages, of its distinct words, link
    targets and tags. A node on a single page scores 1. Duplicate pages within a host count once.

    Domain-level nodes use the key from `parse_page`, and host-level nodes use that key XOR the
    host's hash. Both levels are counted from a single shuffle.
    """
    schema = (
        "node long, parent long, is_text boolean, host long, value string, pages double"
    )
    observations = _with_copy_counts(pages).mapInArrow(_count_node_observations, schema)
    group_keys = ("node", "parent", "is_text")
    page_count = F.col("pages")
    value_counts = (
        observations.withColumn("value", F.xxhash64("value"))
        .repartition("node", "value")
        .withColumn("host", F.explode(F.array("host", F.lit(0))))
        .groupBy(*group_keys, "host", "value")
        .agg(F.rint(F.sum("pages")).alias("pages"))
        .withColumns(
            {name: F.col(name).bitwiseXOR(F.col("host")) for name in ("node", "parent")}
        )
    )
    nodes = value_counts.groupBy(*group_keys).agg(
        F.when(F.col("is_text"), F.max(page_count))
        .otherwise(F.sum(page_count))
        .cast("long")
        .alias("pages"),
        F.count("*").alias("values"),
        F.sum(page_count * F.log(page_count)).alias("style_sum"),
        F.sum(F.log(page_count)).alias("feature_sum"),
    )
    style_concentration = F.try_divide("style_sum", page_count * F.log(page_count))
    # Exclude the sentinel value that a text node emits on every page only to count its pages.
    mean_feature_entropy = (F.try_divide("feature_sum", F.log(page_count)) - 1) / (
        F.col("values") - 1
    )
    return nodes.select(
        "node",
        "parent",
        "pages",
        F.when(~F.col("is_text"), F.col("values")).alias("styles"),
        F.when(~F.col("is_text"), 1 - F.coalesce(style_concentration, F.lit(0))).alias(
            "presentation"
        ),
        F.when(F.col("is_text"), 1 - F.coalesce(mean_feature_entropy, F.lit(0))).alias(
            "content"
        ),
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.7,
    min_pages: int = 3,
    use_markup: bool = True,
) -> DataFrame:
    """Add `text` to pages (`url`, `html`): the main blocks in page order, separated by blank lines.

    A subtree is pruned if its importance is below `threshold` times that of the page's core node.
    Nodes on fewer than `min_pages` pages of their host are treated as unique. With `use_markup`,
    tags, roles and class names also affect the score. Character references are decoded, and
    whitespace inside a block is collapsed to one space.

    Pages are parsed in full, even if malformed or deeply nested. A null or empty page yields an
    empty string. Pages without a host are grouped as one site. Duplicate rows are all kept and count
    as one page. Ties for the core node go to the first text. Other columns are preserved, but an
    existing `text` column is overwritten. Empty input returns an empty result.
    """
    spark = pages.sparkSession
    child_weight = F.coalesce(
        F.pow(F.lit(ATTENUATION), F.col("styles") - 1), F.lit(0.0)
    )
    own_importance = F.coalesce("content", (1 - child_weight) * F.col("presentation"))
    tree = build_style_tree(pages).filter(F.col("pages") >= min_pages)
    tree = materialize(
        tree.select("node", own_importance.alias("own"), child_weight.alias("weight"))
    )

    tree_col = unique_column_name(pages, "tree")
    join_key = unique_column_name(pages, "page")
    if _fits_broadcast(tree):
        global_tree = _to_style_tree(tree.toArrow().columns)
        pages = pages.withColumn(
            tree_col, F.lit(None).cast(f"array<{tree.schema.simpleString()}>")
        )
    else:
        # Too large to broadcast: join each page to its own nodes and let Spark split skewed keys.
        global_tree = {}
        node = F.explode(_node_keys()).alias("node")
        nodes = pages.select(_page_hash().alias(join_key), node).join(tree, "node")
        nodes_by_page = nodes.groupBy(join_key).agg(
            F.collect_set(F.struct(*tree.columns)).alias(tree_col)
        )
        pages = pages.join(
            materialize(nodes_by_page), _page_hash() == F.col(join_key), "left"
        ).drop(join_key)
    broadcast_tree = spark.sparkContext.broadcast(global_tree)

    @F.arrow_udf("string")
    def extract(
        domains: pa.Array, hosts: pa.Array, htmls: pa.Array, trees: pa.Array
    ) -> pa.Array:
        texts = []
        for domain, host, html, page_tree in zip(
            domains.to_pylist(), hosts.to_pylist(), htmls, trees
        ):
            style_tree = (
                _to_style_tree(page_tree.values.flatten())
                if page_tree.is_valid
                else broadcast_tree.value
            )
            nodes, blocks = parse_page(domain, html.as_py())
            node_stats = _compute_importances(nodes, host, style_tree)
            texts.append(
                _render_text(
                    blocks,
                    _select_content_nodes(nodes, *node_stats, threshold, use_markup),
                )
            )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(*_page_columns(), tree_col)).drop(tree_col)


def _site() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(
        F.make_valid_utf8(F.regexp_extract(whole_text("url"), host_pattern, 1))
    )


def _page_columns() -> list[Column]:
    """Return the columns for a page's `domain`, hashed `host` and `html`."""
    return [
        registered_domain(_site(), SuffixRules().suffix(_site())).alias("domain"),
        F.xxhash64(_site()).alias("host"),
        F.make_valid_utf8(whole_text("html")).alias("html"),
    ]


def _page_hash() -> Column:
    return F.xxhash64(_site(), whole_text("html"))


def _fits_broadcast(df: DataFrame) -> bool:
    return df.count() * _ROW_BYTES <= settings.broadcast_bytes(df.sparkSession)


def _to_style_tree(columns: list) -> StyleTree:
    nodes, *values = (column.to_pylist() for column in columns)
    return dict(zip(nodes, zip(*values)))


def _with_copy_counts(pages: DataFrame) -> DataFrame:
    """Select `_page_columns` plus `copies`, the count used to weight each row by 1 / `copies`.

    Weighting avoids shuffling the pages. Falls back to `dropDuplicates` if there are too many
    duplicated pages to broadcast their hashes.
    """
    hashed = pages.select(*_page_columns(), _page_hash().alias("page"))
    duplicates = materialize(
        hashed.groupBy("page").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    if not _fits_broadcast(duplicates):
        return (
            hashed.dropDuplicates(["page"]).withColumn("copies", F.lit(1)).drop("page")
        )
    return (
        hashed.join(F.broadcast(duplicates), "page", "left")
        .fillna({"copies": 1})
        .drop("page")
    )


def _count_node_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count pages per (container, layout) and per (text node, feature)."""
    counters, n_buffered = defaultdict(Counter), 0
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("domain", "host", "copies"))
        for html, domain, host, copies in zip(batch["html"], *metadata):
            for node in parse_page(domain, html.as_py())[0]:
                values = (
                    ["", *node.features()] if node.is_text else ["/".join(node.layout)]
                )
                parent = node.parent and node.parent.key
                counters[node.key, parent, node.is_text, host, copies].update(values)
                n_buffered += len(values)
            if n_buffered + 10 * len(counters) > _MAX_BUFFERED_FEATURES:
                yield _counts_to_batch(counters)
                counters, n_buffered = defaultdict(Counter), 0
    if counters:
        yield _counts_to_batch(counters)


def _counts_to_batch(counters: Mapping[tuple, Counter]) -> pa.RecordBatch:
    node, parent, is_text, host, copies = zip(*counters)
    parent = pa.array(parent, pa.int64())
    nodes = pa.record_batch(
        {"node": node, "parent": parent, "is_text": is_text, "host": host}
    )
    node_idx = np.repeat(
        np.arange(len(counters)), [len(counter) for counter in counters.values()]
    )
    values = pa.array(
        [value for counter in counters.values() for value in counter], pa.string()
    )
    counts = np.array(
        [count for counter in counters.values() for count in counter.values()]
    )
    weighted_counts = pa.array(counts / np.array(copies)[node_idx])
    return (
        nodes.take(node_idx)
        .append_column("value", values)
        .append_column("pages", weighted_counts)
    )


def _node_keys() -> Column:
    @F.arrow_udf("array<long>")
    def node_keys(domains: pa.Array, hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        keys = [
            [
                node.key ^ salt
                for node in parse_page(domain, html.as_py())[0]
                for salt in (host, 0)
            ]
            for domain, host, html in zip(domains.to_pylist(), hosts.to_pylist(), htmls)
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return node_keys.asNondeterministic()(*_page_columns())


def _select_content_nodes(
    nodes: list[Node],
    importance: dict,
    char_counts: Counter,
    threshold: float,
    use_markup: bool,
) -> set[Node]:
    """Select the path from the root to the core node, plus the important subtrees attached to it."""
    core = _find_core_node(nodes, importance, char_counts, use_markup)
    if core is None:
        return set()
    selected, node = {core}, core
    while node := node.parent:
        # Keep the direct text of an article containing the core node, even if the site repeats it.
        selected |= {node, node.text} if use_markup and node.in_article else {node}
    for node in nodes:
        score = importance[node] * (_markup_weight(node, core) if use_markup else 1)
        if node.parent in selected and score >= threshold * importance[core]:
            selected.add(node)
    return selected


def _compute_importances(
    nodes: list[Node], host: int, tree: StyleTree
) -> tuple[dict[Node, float], Counter]:
    """Compute each subtree's importance and text length, weighting children by their length."""
    importance = {}
    char_counts = Counter()
    weighted_sums = Counter()
    for node in reversed(nodes):
        if node.is_text:
            char_counts[node] = sum(map(len, node.runs))
            content, _ = min(
                tree.get(key, (1.0, 0.0)) for key in (node.key ^ host, node.key)
            )
            importance[node] = content * (
                1 - LINK_PENALTY * node.link_chars / char_counts[node]
            )
        else:
            own_importance, child_weight = tree.get(node.key ^ host, (0.0, 1.0))
            importance[node] = own_importance + child_weight * weighted_sums[
                node
            ] / max(char_counts[node], 1)
        char_counts[node.parent] += char_counts[node]
        weighted_sums[node.parent] += char_counts[node] * importance[node]
    return importance, char_counts


def _find_core_node(
    nodes: list[Node], importance: dict, char_counts: Counter, use_markup: bool
) -> Node | None:
    """Return the text node with the greatest weighted length.

    Weights are cubed because lengths vary far more than weights do.
    """
    confidence, scores = {None: 1.0}, {}
    for node in nodes:
        confidence[node] = confidence[node.parent] * (
            1 - MARKUP_PENALTY * node.doubt * use_markup
        )
        n_content_hints = use_markup * (node.in_article + node.in_main)
        is_boilerplate = confidence[node] <= 1 - MARKUP_PENALTY and not n_content_hints
        if node.is_text and not (
            is_boilerplate and char_counts[node] < MIN_BOILERPLATE_CORE_CHARS
        ):
            weight = confidence[node] * ARTICLE_BONUS**n_content_hints
            scores[node] = char_counts[node] * (weight * (1 + importance[node])) ** 3
    return max(scores, key=scores.get, default=None)


def _markup_weight(node: Node, core: Node) -> float:
    """Return the markup-based importance multiplier for a subtree, relative to the core node."""
    is_outside = core.in_article > node.in_article or core.in_main > node.in_main
    boilerplate_score = 1.0 if is_outside else node.doubt
    bonus = (
        ARTICLE_BONUS
        if core.in_article and node.in_article and boilerplate_score < 1
        else 1
    )
    return bonus * (1 - MARKUP_PENALTY * boilerplate_score)


def _render_text(blocks: list[Block], content_nodes: set[Node]) -> str:
    texts = (
        "".join(run for leaf, run in block if leaf in content_nodes) for block in blocks
    )
    return "\n\n".join(filter(None, (" ".join(text.split()) for text in texts)))
