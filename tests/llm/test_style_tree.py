"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    make_df,
    random_text,
    read_rows,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    executed_plan,
    collect_rows,
    session_options,
)
from valuelink.llm import dom, queries
from valuelink.llm.style_tree import build_style_trees, extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"

# All layouts are filled from the same synthetic fields; only ``title`` and ``body`` belong to the article.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        <p class=byline>{other}</p></header>{body}<aside>{other}</aside><footer>{other}</footer>
        <section id=comments><article><p>{long}</p></article></section></article></main><form>{other}</form>""",
    "named": """<div id="page" class="with-sidebar"><div class=topNav>{links}</div><div class="post"><h1>{title}</h1>
        <div class="ad-slot">{other}</div>{body}</div><div class="reader_comments"><p>{long}</p></div></div>
        <div class="cookie-bar">{other}</div>""",
    "unnamed": """<div>{links}</div><div><p>{fixed}</p><p>Second {fixed}</p></div><div><h1>{title}</h1>{body}
        <p class=q7>Tell your friends.</p><div><p>Also {fixed}</p></div></div>
        <div><div><p>{other}</p></div><div><p>{other} too</p></div></div><div>Imprint {fixed}</div>""",
    "table": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<td><p>{fixed}<tr><td>Imprint {fixed}</table>""",
    "apart": """<div><h1>Site</h1></div><div><div><h1>{title}</h1></div><div><div>{body}</div></div></div>
        <div><p>{fixed}</p></div>""",
}


def make_site(layout: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, expected article text) tuple for each page of a site."""
    rng = random.Random(layout)
    boilerplate, pages = random_text(rng, 120), []
    for page_id in range(num_pages):
        title, *paragraphs = (
            random_text(rng, n_words)
            for n_words in [5, *rng.sample(range(20, 60), rng.randint(1, 4))]
        )
        links = "".join(
            f'<li><a href="/{i}">{random_text(rng, 2)}</a>' for i in range(6)
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        fields = {
            "links": f"<ul>{links}</ul>",
            "other": random_text(rng, 12),
            "long": random_text(rng, 400),
            "fixed": boilerplate,
        }
        source = LAYOUTS[layout].format(title=title, body=body, **fields)
        pages.append(
            (
                f"https://{layout}.example/{page_id}",
                source,
                "\n\n".join([title, *paragraphs]),
            )
        )
    return pages


def make_pages_df(pages):
    return make_df(
        [(page_id, url, source) for page_id, (url, source, *_) in enumerate(pages)],
        PAGES_SCHEMA,
    )


def extract_texts(pages) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_by_id(
            extract_main_text(make_pages_df(pages)), "page_id"
        )
    ]


def expected_article_text(source: str) -> str:
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def reference_style_tree(pages: list[tuple]) -> list[tuple]:
    """Merge pages of nested (label, text, children) tuples level by level and return each shared node's metrics."""
    num_pages, metrics = len(pages), []
    styles = Counter(
        tuple(label for label, _ in groupby(child[0] for child in nodes[0][2]))
        for nodes in pages
    )
    texts_by_page = [[text for _, text, _ in nodes if text] for nodes in pages]
    doc_freq = Counter(text for texts in texts_by_page for text in set(texts))
    if num_pages > 1:
        presentation = -sum(
            count / num_pages * math.log(count / num_pages, num_pages)
            for count in styles.values()
        )
        weighted_counts = (
            [(len(text) / len("".join(texts)), doc_freq[text]) for text in texts]
            for texts in texts_by_page
            if texts
        )
        entropies = [
            sum(weight * math.log(count, num_pages) for weight, count in pairs)
            for pairs in weighted_counts
        ]
        metrics.append(
            (
                num_pages,
                len(styles),
                presentation,
                1 - sum(entropies) / max(len(entropies), 1),
            )
        )
    child_groups = defaultdict(lambda: defaultdict(list))
    for page_id, nodes in enumerate(pages):
        for *_, children in nodes:
            for i, child in enumerate(children):
                rank = (
                    0
                    if child[0] == "p"
                    else [sibling[0] for sibling in children[:i]].count(child[0])
                )
                child_groups[child[0], rank][page_id].append(child)
    return metrics + [
        node
        for group in child_groups.values()
        for node in reference_style_tree(list(group.values()))
    ]


def blocks(source: str) -> list[str]:
    return [text for _, text in dom.parse(source).blocks]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<P>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&#xE9; 1 < 2",
            ["a bc d", "<e> &amp; éé 1 < 2"],
        ),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            "<div>a<br>b<br> <br>c<hr>d<ul><li>e<li>f</ul>g</div>",
            ["a b", "c", "d", "e", "f", "g"],
        ),
        (
            "<p>a<span hidden><span>x</span>y</span>b<button>x</button><svg/>c<div style='display: none'>x",
            ["abc"],
        ),
        (
            "<pre><span class=comment># kept</span></pre></div></p>tail<a href='",
            ["# kept", "tail"],
        ),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65; &#xD800;", ["\ufffd A \ufffd"]),
    ],
)
def test_parses_visible_text_blocks(source, expected):
    assert blocks(source) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p> </p> <div </div> <nav> <li> <td> <svg> <a> = ' \" <!-- & x <br>".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        text and text == " ".join(text.split()) for text in blocks("".join(fragments))
    )


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_extracts_articles_from_all_layouts(spark, options):
    pages = [page for layout in LAYOUTS for page in make_site(layout, 12)]
    with session_options(spark, options):
        assert extract_texts(pages) == [article for *_, article in pages]


def test_keeps_content_with_boilerplate_like_names(spark):
    body = random_text(random.Random(0), 40)
    comments = f"<div id=comments><p>{random_text(random.Random(1), 200)}</p></div>"
    sources = [
        '<article class="post category-social comments-open"><h1>one</h1><p>{body}<p>Related work</article>',
        '<div class="story has-sidebar no-ads"><h2>one</h2><p>{body}<p>Related work</div>',
        "<article><h1 class=page-header>one</h1><p>{body}<h2 class=sectionHeader>Related work</h2></article>",
        "<div class=post><div class=post-header><h1>one</h1><p>byline</div><p>{body}<p>Related work</div>",
        "<article><h1>one</h1><p>{body}<section id=related-work><h2>Related work</h2></section></article>",
        "<article><h1>one</h1><blockquote><p>{body}<footer>Related work</footer></blockquote></article>",
        "<article><article><h1>one</h1><p>{body}<p>Related work</article></article>",
    ]
    pages = [(None, source.format(body=body) + comments) for source in sources]
    assert extract_texts(pages) == [f"one\n\n{body}\n\nRelated work"] * len(pages)


def test_removes_comments_and_ads_inside_article(spark):
    body, boilerplate = (random_text(random.Random(seed), 40) for seed in range(2))
    fragments = [
        "<div itemprop=comment><p>{}</div>",
        '<div aria-label="Reader comments"><p>{}</div>',
        "<ins data-ad-slot=3>{}</ins>",
        "<div class=adbox>{0}</div><div id=cookiebanner>{0}</div><div class=sitefooter>{0}</div>",
        "<section><h3>3 Comments</h3><div><p>{0}</div></section><div><h3>Leave a reply:</h3><p>{0}</div>",
        "<section id=related-posts><h3>Related posts</h3><p>{}</section>",
        "<section id=newsletter><h3>Newsletter</h3><p>{}</section>",
        "<section><article><p>{0}</article><article><p>{0} too</article></section>",
    ]
    pages = [
        (
            None,
            f"<article><h1>one</h1><p>{body}</p>{fragment.format(boilerplate)}</article>",
        )
        for fragment in fragments
    ]
    assert extract_texts(pages) == [f"one\n\n{body}"] * len(pages)


def test_keeps_page_specific_article_text_regardless_of_class_or_id(spark):
    cases = {
        '<article><h1>{0}</h1><p>at <span class="share-price">{1}</span> {2}</article>': "{0}|at {1} {2}",
        "<article><h1>{0}</h1><p>see <a class=ad>{1}</a><span id=comments> {2}</span></article>": "{0}|see {1} {2}",
        '<article><h1>{0}</h1><h2><span id="Social_policy">{1}</span></h2><p>{2}</article>': "{0}|{1}|{2}",
        '<article><p>{0}<table><tr class="header"><th>Year<th>{1}<tr><td>{2}</table></article>': "{0}|Year|{1}|{2}",
        '<article><h1>{0}</h1><p>{1}<section id="search"><h2>Search</h2><p>{2}</article>': "{0}|{1}|Search|{2}",
        '<article><h1>{0}</h1><p>{1}<div class="ad-hoc-committee">{2}</div></article>': "{0}|{1}|{2}",
        "<main><div><h1>{0}</h1><p>{1}</p></div><div><p>{2}</p></div></main>": "{0}|{1}|{2}",
        "<div><div><h1>{0}</h1><p>{1}</p></div><div><div><p>{2}</p></div></div></div>": "{0}|{1}|{2}",
        "<article><header><h1>{0}</h1><p>{1}</p><p>By Jo</p></header><p>{2}</article>": "{0}|{1}|{2}",
        "<article><p>{0}<div class=share>Tell a friend</div><div class=social-row><a>{1}</a></div><p>{2}": "{0}|{2}",
        "<article><p>{0}</p><span class=ad>{1}</span><div class=post-comments><p>{1}</div><p>{2}": "{0}|{2}",
    }
    rng, pages = random.Random(7), []
    for host, (source, article) in enumerate(cases.items()):
        for texts in (
            [random_text(rng, n_words) for n_words in (6, 15, 40)] for _ in range(12)
        ):
            page = f"<nav>menu</nav><div class=ad>{random_text(rng, 9)}</div>{source.format(*texts)}<footer>end</footer>"
            pages.append(
                (f"//{host}.example", page, article.format(*texts).replace("|", "\n\n"))
            )
    assert extract_texts(pages) == [article for *_, article in pages]


def test_section_shared_by_only_two_pages_is_not_boilerplate(spark):
    pages = make_site("semantic", 12)
    section = random_text(random.Random(8), 30)
    for i in (0, 1):
        url, source, article = pages[i]
        pages[i] = (
            url,
            source.replace("<aside>", f"<div><p>{section}</div><aside>"),
            f"{article}\n\n{section}",
        )
    assert extract_texts(pages) == [article for *_, article in pages]


def test_random_sites_match_reference_tree_and_drop_only_boilerplate(spark):
    rng = random.Random(9)

    def make_template(depth: int) -> tuple:
        """Generate a random element and its children, each with fixed, page-specific or no text."""
        kind = rng.choice(["fixed", "own", "own"]) if depth == 0 else None
        children = [
            make_template(rng.randrange(depth))
            for _ in range(rng.randint(1, 3) * (depth > 0))
        ]
        return (
            rng.choice(["div", "div.a", "div.b"]),
            kind,
            random_text(rng, 8),
            children,
        )

    def fill_template(
        label: str, kind: str | None, boilerplate: str, children: list
    ) -> tuple:
        paragraphs = [
            ("p", f"own {random_text(rng, 9)}", [])
            for _ in range(rng.randint(1, 3) * (kind == "own"))
        ]
        optional = [("div.c", f"own {random_text(rng, 5)}", [])] * (
            kind == "own" and rng.random() < 0.4
        )
        return (
            label,
            boilerplate if kind == "fixed" else "",
            [*paragraphs, *(fill_template(*child) for child in children), *optional],
        )

    def render_html(label: str, text: str, children: list) -> str:
        tag, _, css_class = label.partition(".")
        return f"<{tag} class='{css_class}'>{text}{''.join(render_html(*child) for child in children)}</{tag}>"

    pages, expected = [], []
    for host in range(25):
        layout = ("article", "own", "", [make_template(3), make_template(0)])
        bodies = [fill_template(*layout) for _ in range(rng.randint(2, 9))]
        expected += reference_style_tree([[("body", "", [body])] for body in bodies])
        pages += [(f"//{host}.example", render_html(*body)) for body in bodies]
    actual = collect_rows(
        build_style_trees(make_pages_df(pages)).select(
            "pages", "styles", "presentation", "content"
        )
    )
    assert sorted(actual) == sorted(
        tuple(round(metric, 4) for metric in node) for node in expected
    )
    assert extract_texts(pages) == [
        "\n\n".join(re.findall("own [^<]*", source)) for _, source in pages
    ]


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark):
    def strip_semantic_markup(source: str) -> str:
        return re.sub(
            r"(</?)(?:nav|article|footer)\b",
            r"\1div",
            source.replace(' class="ad"', ""),
        )

    pages = [
        (page["url"], page["html"]) for page in read_rows(data_dir("sf0.1"), "pages")
    ]
    articles = [expected_article_text(source) for _, source in pages]
    assert (
        extract_texts([(url, strip_semantic_markup(source)) for url, source in pages])
        == articles
    )

    # The sample pages rotate their footers. Use one footer per host, in a div that looks like article content.
    footers, pages_with_footer = {}, []
    for url, source in pages:
        footer = footers.setdefault(
            url.split("/")[2].lower(), re.search("(?s)<footer>(.*)</footer>", source)[1]
        )
        pages_with_footer.append(
            (
                url,
                strip_semantic_markup(
                    source.replace("</article>", f"<div><p>{footer}</div></article>")
                ),
            )
        )
    texts = extract_texts(
        pages_with_footer + [(None, source) for _, source in pages_with_footer]
    )
    assert texts[: len(pages)] == articles and not set(texts[len(pages) :]) & set(
        articles
    )


def test_html_is_not_reparsed_or_shuffled(spark):
    with session_options(spark, NO_BROADCAST_CONF):
        plan = executed_plan(extract_main_text(make_pages_df(make_site("unnamed", 3))))
    assert "html" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("count", [2, 8])
def test_detecting_unmarked_boilerplate_requires_site_style_tree(spark, count):
    pages = make_site("unnamed", count)
    texts = extract_texts(pages + [(None, source) for _, source, _ in pages])
    assert texts[:count] == [article for *_, article in pages]
    assert all(
        text != article
        for text, (*_, article) in zip(texts[count:], pages, strict=True)
    )


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, options):
    pages = [
        ("//large.example", *page)
        for _, *page in make_site("unnamed", 8) + make_site("semantic", 200)
    ]
    with session_options(spark, options):
        assert extract_texts(pages) == [article for *_, article in pages]


def test_removes_boilerplate_from_many_equally_common_layouts(spark):
    pages = [
        (
            "//large.example",
            f"<div class={ascii_lowercase[i % 25]}>{source}</div>",
            article,
        )
        for i, (_, source, article) in enumerate(make_site("unnamed", 100))
    ]
    assert extract_texts(pages) == [article for *_, article in pages]


def test_computes_entropies_for_small_site(spark):
    sources = [
        f"<h2>same</h2><h3>{i}</h3><h4>{i % 2}</h4>{'<p></p>' * (i % 2)}"
        for i in range(4)
    ]
    rows = [
        (0, f"HTTP://user@A.example:80/{n}", source)
        for n, source in enumerate(sources + sources[:1] * 9)
    ]
    nodes_df = (
        build_style_trees(make_df(rows, PAGES_SCHEMA))
        .filter("pages = 4")
        .drop("host", "node", "pages")
    )
    assert_rows_equal(
        nodes_df, [(0.5, 2, 1.0), (0.0, 1, 0.0), (0.0, 1, 1.0), (0.0, 1, 0.5)]
    )


def test_duplicates_and_near_duplicates_keep_article_text(spark):
    semantic_pages = make_site("semantic", 3)
    named_pages = make_site("named", 5)
    url, source, article = semantic_pages[0]
    near_duplicates = [
        (
            url,
            source.replace("<aside>", f"<p>No. {n}</p><aside>"),
            f"{article}\n\nNo. {n}",
        )
        for n in range(40)
    ]
    pages = semantic_pages + near_duplicates + named_pages + named_pages[:1] * 40
    assert extract_texts(pages) == [article for *_, article in pages]


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    paragraphs = [random_text(random.Random(seed), 30) for seed in range(8_000)]
    pages = [
        (None, None, ""),
        ("no url", "", ""),
        ("http://a.example", "just text", "just text"),
        (
            "http://b.example",
            "<nav>menu</nav><article></article><div>elsewhere</div>",
            "",
        ),
        ("http://c.example", "<div>" * 20_000 + "deep", "deep"),
        (
            "http://d.example",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (
            "http://e.example",
            "<article><p>one</p></article><article><p>two</p></article>",
            "one",
        ),
        (
            "http://f.example",
            "<form><nav>menu</nav><article>wrapped text</article></form>",
            "wrapped text",
        ),
        (
            "http://g.example",
            "<section><p>first part</section><section><p>end</section>",
            "first part\n\nend",
        ),
    ]
    assert extract_texts(pages) == [article for *_, article in pages]


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    df = make_df(
        [("//a.example", "<p>x", 1, 2, 3)] * 2,
        "url string, html string, text int, host int, nodes int",
    )
    assert_rows_equal(extract_main_text(df), [("//a.example", "x", 2, 3)] * 2)
    assert_rows_equal(extract_main_text(df.limit(0)), [])


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in read_rows(data_dir("sf0.1"), "pages"):
        text = expected_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, data_dir("sf0.1")), expected)
