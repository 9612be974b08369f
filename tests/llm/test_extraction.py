"""Wrapper induction extracts articles from synthetic sites, with and without semantic markup."""

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.llm import wrappers
from adweir.llm.dom import parse
from adweir.llm.extraction import extract_main_text, induce_wrappers
from adweir.llm.wrappers import (
    MAX_SLOTS,
    Slot,
    absorb,
    main_text,
    match_trees,
    page_slots,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
    words,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_TEXT = generate_text("legal", 150)
TAGS = "a article b br div form h1 h2 li main nav p section table td tr ul".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<div class=x>",
    "<p class=y>",
]
HTML_FRAGMENTS += ["one", " two\n", "&amp;", " "] * 5

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <div class="cookieBanner">{ad}</div>
        <main class="has-sidebar"><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{ad}</div><form><p>Write to us</p></form><section>{articles}</section>
        </article><aside>{ad}</aside></main><footer>{ad}</footer>""",
    "meaningless names": """<div class="a1">{menu}</div><div class="q"><div class="k">{ad}</div>
        <div class="z"><h1>{title}</h1><div class="t">{body}<p>Thanks for reading!</p>
        <div class="u">Tell a friend</div></div></div><div class="y">{comments}</div></div>
        <div class="f"><p>{legal}</p></div>""",
    "no names": """<div>{menu}</div><div>{ad}</div><div><h1>{title}</h1>{body}</div>
        <div><p>{legal}</p></div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{ad}
        <tr><td colspan=3>{legal}</table></form>""",
    "paragraph divs": """<div id="x">{menu}</div><div class="b"><h1>{title}</h1>{divs}</div>
        <div class="y">{comments}</div><div>{legal}</div>""",
    "bare divs": "<div>{menu}</div><div><h1>{title}</h1>{bare}</div><div>{ad}</div>",
    "split body": """<div class="post-header"><h1>{title}</h1></div><div class="e"><p>{first}</div>
        <div class="k">{ad}</div><div class="m">{rest}</div><div class="f"><p>{legal}</p></div>""",
    "comments inside": "<article><h1>{title}</h1>{body}<div>{comments}</div></article>",
}


def site(layout, num_pages):
    """Yield ``(html, expected_text)`` for each page of a synthetic site."""
    for page_index in range(num_pages):
        title = generate_text(f"title {page_index}", 5)
        paragraphs = [
            generate_text(f"{page_index} {n}", 30) for n in range(1 + page_index % 4)
        ]
        comments = [
            generate_text(f"remark {page_index} {n}", 25) for n in range(page_index % 5)
        ]
        parts = {
            "title": title,
            "body": "".join(f"<p>{text}" for text in paragraphs),
            "divs": "".join(f"<div class=g>{text}</div>" for text in paragraphs),
            "bare": "".join(f"<div>{text}</div>" for text in paragraphs),
            "first": paragraphs[0],
            "rest": "".join(f"<p>{text}" for text in paragraphs[1:]),
            "menu": " ".join(
                f'<a href="/{word}">{word}</a>' for word in words(page_index, 40)
            ),
            "ad": generate_text(f"ad {page_index}", 12),
            "legal": LEGAL_TEXT,
            "articles": "".join(
                f"<article><p>{text}</p></article>" for text in comments
            ),
            "comments": "".join(
                f"<div class=c><div class=n>Kim</div><p>{text}</p></div>"
                for text in comments
            ),
        }
        html = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout].format(**parts)}"
        yield html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("limit", [1 << 20, 0], ids=["broadcast", "salted join"])
def test_extracts_exact_article_text(spark, limit):
    pages = [
        (f"https://h{n}.test/", *page)
        for n, layout in enumerate(LAYOUTS)
        for page in site(layout, 25)
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]

    actual = collect_by_id(
        extract_main_text(
            create_df(spark, rows, PAGES_SCHEMA), max_broadcast_bytes=limit
        ),
        "page_id",
    )

    assert [(url, actual[page_id]["text"]) for page_id, url, _ in rows] == [
        (url, text) for url, _, text in pages
    ]


def test_wrappers_do_not_depend_on_partitioning(spark):
    urls = ["http://Site.test/a", "https://user@site.test:8080?x"]
    rows = [
        (n, urls[n % 2], html)
        for n, (html, _) in enumerate(site("meaningless names", 200))
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA)

    (wrapper,) = records(induce_wrappers(pages_df))

    assert wrapper["host"] == "site.test"
    assert records(induce_wrappers(pages_df.repartition(5))) == [wrapper]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt;\n b&#233;&nbsp;<b>c</b>d<br>e</p>", "a &lt; bé cd\ne"),
        ("<p>a<script>x='</p>'</script><!-- <p> -->b<style>p{}</style>", "ab"),
        (
            "<P title='>'>1 < 2 <span hidden>no <span>no</span></span><button>Go</button>",
            "1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><p>d <a href=x>e</a></p></div></article>",
            "a\nb\nc\nd e",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("plain <a" + " <a" * 50_000, "plain"),
        ("<nav>menu</nav><footer>end", ""),
    ],
    ids=["references", "code", "hidden", "lists", "deep", "unclosed", "no article"],
)
def test_extracts_single_page_without_wrapper(html, text):
    assert main_text(page_slots(parse(html)), None) == text


def extract_site_texts(pages):
    slot_trees = [Slot.loads(page_slots(parse(html)).dumps()) for html in pages]
    wrapper = reduce(absorb, slot_trees)
    return [main_text(page_slots(parse(html)), wrapper) for html in pages]


def test_long_articles_with_mixed_blocks_are_not_truncated():
    html = "<article>" + "<p>text<ul><li>a<li>b</ul>" * 4_000

    assert (
        extract_site_texts([html, f"{html}<p>end"])[1] == "text\na\nb\n" * 4_000 + "end"
    )


@pytest.mark.parametrize("sections", [130, 600])
def test_removes_trailing_boilerplate_from_long_pages_of_varying_length(sections):
    articles = [
        [
            (generate_text(f"{seed} {n}", 8), generate_text(f"item {seed} {n}", 3))
            for n in range(size)
        ]
        for seed, size in enumerate(range(sections, sections + 42, 7))
    ]
    bodies = [
        "".join("<p>{}<ul><li>{}</ul>".format(*pair) for pair in pairs)
        for pairs in articles
    ]

    texts = extract_site_texts(
        [f"<article>{body}<div class=u>Tell a friend" for body in bodies]
    )

    assert texts == ["\n".join(map("\n".join, pairs)) for pairs in articles]


def test_tree_matching_does_not_depend_on_dp_table_representation(monkeypatch):
    rng = random.Random(0)

    def generate_tree(width):
        children = (generate_tree(width // 8) for _ in range(rng.randint(0, width)))
        return rng.choice("abc"), tuple(children)

    pairs = [
        (("body", generate_tree(30)[1]), ("body", generate_tree(30)[1]))
        for _ in range(200)
    ]
    expected = [match_trees(*pair) for pair in pairs]
    monkeypatch.setattr(wrappers, "_PLAIN_CELLS", 0)
    monkeypatch.setattr(wrappers, "_CELLS_AT_ONCE", 40)
    match_trees.cache_clear()

    assert [match_trees(*pair) for pair in pairs] == expected


def test_preserves_article_text_on_near_duplicate_pages():
    articles = [["Title", LEGAL_TEXT, generate_text(seed, 10)] for seed in range(20)]

    texts = extract_site_texts(
        ["<h1>{}</h1><p>{}<p>{}".format(*blocks) for blocks in articles]
    )

    assert texts == ["\n".join(blocks) for blocks in articles]


def test_preserves_all_paragraphs_of_long_near_duplicate_articles(spark):
    shared_paragraphs = [generate_text(n, 3 if n % 3 == 0 else 30) for n in range(200)]
    articles = [
        [f"Title {seed}", *shared_paragraphs, generate_text(f"own {seed}", 10)]
        for seed in range(8)
    ]
    pages = [f"<h1>{title}</h1><p>{'<p>'.join(blocks)}" for title, *blocks in articles]
    rows = [(n, "http://a.test", html) for n, html in enumerate(pages)]

    actual = collect_by_id(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id"
    )

    expected = ["\n".join(blocks) for blocks in articles]
    assert [actual[n]["text"] for n in range(8)] == expected
    assert extract_site_texts(pages) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_malformed_html_yields_normalized_text(pages):
    for text in extract_site_texts(pages):
        assert "<" not in text
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_tree_matching_preserves_order_and_prefers_larger_subtrees():
    leaf = ("p", ())
    subtree = ("div", (("p", ()), ("p", ())))

    size, pairs = match_trees(
        ("body", (leaf, ("div", ()), subtree)), ("body", (subtree, leaf))
    )

    assert (size, pairs) == (4, ((2, 0),))


def test_wrapper_size_is_bounded_for_dissimilar_pages():
    def build_slot_tree(seed):
        return page_slots(
            parse("".join(f"<div class={name}>x</div>" for name in words(seed, 60)))
        )

    wrapper = build_slot_tree(0)
    for seed in range(1, 20):
        absorb(wrapper, build_slot_tree(seed))

    assert len(list(wrapper.walk())) <= MAX_SLOTS


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 50) for n in range(6_000)]
    rows = [(1, "http://a.test", None), (2, None, ""), (None, "no url", "<p>alone")]
    rows += [(3, "http://a.test", "<p>copied")] * 9 + [
        (4, "http://a.test", "<p>".join(["", *paragraphs]))
    ]

    actual = records(
        extract_main_text(
            with_colliding_columns(create_df(spark, rows, PAGES_SCHEMA), "text")
        )
    )

    assert [row["text"] for row in actual] == [
        "",
        "",
        "alone",
        *["copied"] * 9,
        "\n".join(paragraphs),
    ]
    assert_colliding_columns_preserved(actual)
