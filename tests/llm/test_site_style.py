"""Tests that the style tree removes site templates and markup hints catch boilerplate that entropy misses."""

import math
import random
from collections import Counter
from itertools import groupby, zip_longest

from pricecast.llm.site_style import extract_main_text, build_style_tree
from pricecast.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)


def article(n: int) -> list[str]:
    return [
        " ".join(generate_prose(n * 10 + block, 20).split())
        for block in range(2 + n % 3)
    ]


def make_non_semantic_page(n: int, site: str) -> str:
    """Build an HTML page whose tags and class names do not distinguish content from boilerplate."""
    banner = '<div class="x0">Closed on Sundays</div>' if n % 2 else ""
    return (
        f'<body>{banner}<div class="x1"><ul><li>Home<li>About {site}</ul></div><div class="x2">'
        f'<div class="x3">{"".join(f"<p>{block}" for block in article(n))}</div>'
        f'<div class="x4"><p>Popular on {site}</p></div></div><div>Made by {site}</div>'
    )


def extract_page_texts(spark, rows: list[tuple], **options) -> dict:
    extracted_df = extract_main_text(
        create_df(spark, SCHEMAS["pages"], rows).repartition(3), **options
    )
    return {row.page_id: row.text for row in extracted_df.collect()}


def test_style_tree_removes_template_without_markup_hints(spark, either_limits):
    rows = [
        (
            n,
            f"https://user@{'AaB'[n % 3]}.test:80/{n}",
            make_non_semantic_page(n, "aab"[n % 3]),
        )
        for n in range(24)
    ]
    single_page_site = (99, "http://c.test/", make_non_semantic_page(0, "a"))
    texts = extract_page_texts(spark, [*rows, single_page_site], use_markup=False)
    assert "Made by a" in texts.pop(99)
    assert texts == {n: "\n\n".join(article(n)) for n in range(24)}


def test_style_tree_matches_reference(spark, either_limits):
    def make_element(depth: int) -> tuple:
        children = [make_element(depth - 1) for _ in range(rng.randint(0, depth))]
        return (
            rng.choice(["div", "section"]),
            rng.sample("abcdefg", rng.randint(0, 3)),
            children,
        )

    def render_html(tag: str, words: list, children: list) -> str:
        return f"<{tag}>{' '.join(words)}{''.join(render_html(*child) for child in children)}</{tag}>"

    def merge_nodes(nodes: list[tuple]):
        """Yield style tree rows for one container and its descendants, merged across a site's pages."""
        styles = Counter(
            tuple(tag for tag, _ in groupby(c[0] for c in node[2])) for node in nodes
        )
        yield len(nodes), len(styles), entropy(styles.values(), len(nodes), 1), None
        if texts := [words for _, words, _ in nodes if words]:
            word_entropies = [
                entropy([1] * n, len(texts), 0)
                for n in Counter(sum(texts, [])).values()
            ]
            yield len(texts), None, None, 1 - sum(word_entropies) / len(word_entropies)
        for tag in ("div", "section"):
            children_per_node = [
                [child for child in node[2] if child[0] == tag] for node in nodes
            ]
            for aligned_children in zip_longest(*children_per_node):
                yield from merge_nodes([child for child in aligned_children if child])

    def entropy(counts, base: int, default: int) -> float:
        probabilities = [count / sum(counts) for count in counts]
        return (
            float(default)
            if base == 1
            else -sum(p * math.log(p, base) for p in probabilities)
        )

    def normalise_rows(rows) -> list:
        return sort_rows(
            [round(v, 7) + 0.0 if isinstance(v, float) else v for v in row]
            for row in rows
        )

    rng = random.Random(0)
    hosts = {
        host: {render_html(*(e := make_element(3))): e for _ in range(12)}
        for host in ("a.x", "b.x", "y")
    }
    roots = {
        host: [("", [], [e]) for e in pages.values()] for host, pages in hosts.items()
    }
    sites = [*roots.values(), roots["a.x"] + roots["b.x"], roots["y"]]
    rows = [
        (0, f"http://{host}.test", html)
        for host, pages in hosts.items()
        for html in pages
    ]
    tree = build_style_tree(
        create_df(spark, SCHEMAS["pages"], rows + rows[::3] * 2).repartition(3)
    ).collect()
    assert normalise_rows(row[2:] for row in tree) == normalise_rows(
        row for site in sites for row in merge_nodes(site)
    )
    assert {row.parent for row in tree} <= {None, *(row.node for row in tree)}


def test_nesting_depth_and_duplicate_crawls_do_not_affect_extraction(spark):
    rows = [
        (
            depth + n,
            f"http://d{depth}.test/",
            "<div>" * depth + make_non_semantic_page(n, "a"),
        )
        for depth in (0, 30, 1_500)
        for n in range(10)
    ]
    variant_page = make_non_semantic_page(0, "a").replace("x3", "own")
    texts = extract_page_texts(
        spark, rows + [(15, "http://d0.test/", variant_page)] * 3, use_markup=False
    )
    assert texts == {page_id: "\n\n".join(article(page_id % 15)) for page_id in texts}


def test_markup_hints_remove_boilerplate_and_preserve_article(spark):
    def make_page(n: int) -> str:
        return (
            f"<title>t</title><style>p{{}}</style><script>var p='</p>'</script><header>Site {n}</header><nav>{n}</nav>"
            f"<div class='top-ad'>Buy {n}</div><main><article><header><h1>Title&nbsp;{n}</h1></header><!-- <p>no -->"
            f"<p><b>A &amp; B<br>c\n\td<p>Said on every page<ul><li>x<i>y</i> <span class=sponsored>ad</span>z</ul>"
            f"<form><p>Join {n}</form><section id=comments><article><p>Reply {n}</article></section></article>"
            f"<div>Teaser {n}</div></main><aside>More {n}</aside><footer>&copy; {n}"
        )

    texts = extract_page_texts(
        spark, [(n, "http://a.test/", make_page(n)) for n in range(6)]
    )
    assert texts == {
        n: f"Title {n}\n\nA & B c d\n\nSaid on every page\n\nxy z" for n in range(6)
    }


def test_preserves_article_with_boilerplate_like_wrappers_or_topic_classes(spark):
    article_html = "<article><p>Story</p><form><p>Join</p></form></article>"
    comments_html = (
        '<div id="comments"><form><article><p>Reply</p></article></form></div>'
    )
    pages = [
        f"<form><p>Log in</p>{article_html}{comments_html}</form>",
        '<form><p>Log in</p><div role="main"><p>Story</p></div></form>',
        f'<div class="content-sidebar-wrap"><main>{article_html}</main><p>Links</p></div>',
        '<div class="has-sidebar"><p>Story</p><div class="no-print sidebar">Links</div></div>',
        '<article class="post tag-cookies category-social"><p>Story</p></article>',
        '<article class="post comments-open"><p>Story</p></article>',
        f'<div class="layout sidebar-right">{article_html}<aside>Links</aside></div>',
    ]
    rows = [(n, f"http://site{n}.test/", html) for n, html in enumerate(pages)]
    assert extract_page_texts(spark, rows) == dict.fromkeys(range(len(pages)), "Story")


def test_preserves_sections_with_boilerplate_like_ids_and_body_next_to_teaser(spark):
    first, second = article(0)
    pages = [
        f'<article><p>{first}<h2 id="related-work">Work</h2><section id="social-impact">Impact</section>',
        f'<div><p>{first}<p>{second}</div><article><a href="/next">Read this next</a></article>',
        '<div class="ad">Buy</div><article></article><footer>Made by us</footer>',
    ]
    texts = extract_page_texts(
        spark, [(n, f"http://site{n}.test/", html) for n, html in enumerate(pages)]
    )
    assert texts == {0: f"{first}\n\nWork\n\nImpact", 1: f"{first}\n\n{second}", 2: ""}


def test_extraction_handles_edge_cases(spark):
    long_text = " ".join(generate_prose(1, 30_000).split())
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "no host", "plain &lt;text", "plain <text"),
        (3, "http://b.test", "<div>" * 3000 + "deep</span></p>", "deep"),
        (4, "http://c.test", f"<p>{long_text}", long_text),
        (5, "http://d.test", "<![x]><![if x]><p>a<script>never closed", "a"),
        *[(6, "http://e.test", "<div>All pages alike</div>", "All pages alike")] * 4,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            create_df(spark, SCHEMAS["pages"], [case[:3] for case in cases])
        )
    ).cache()
    assert sort_rows(
        extracted_df.select("page_id", "url", "html", "text").collect()
    ) == sort_rows(cases)
    assert_conflicting_columns_preserved(extracted_df)


def test_empty_table(spark):
    assert extract_page_texts(spark, []) == {}
