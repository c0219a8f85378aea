"""Tests for wrapper inference and main-text extraction on synthetic sites."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.llm.html_extraction import extract_main_text, infer_wrappers
from ridgepole.llm.html_tokens import TextBlock, parse_html
from ridgepole.llm.main_text import extract_article_text
from ridgepole.llm.wrappers import (
    Term,
    generalise,
    match_wrapper,
    build_page_expression,
)
from ridgepole.runtime import small_table
from tests.llm.samples import to_multiset, generate_text, with_clashing_columns

PAGE_TEMPLATES = {
    "semantic": """<!DOCTYPE html><title>{title}</title><script>if (a<b) x="</p>"</script>
        <header><h1>Site</h1><p>{noise}</header><nav>{menu}</nav><!-- <p>{noise}</p> -->
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{noise}</div>
        {rest}<form><label>Name</label><p>{noise}</p></form><footer>{noise}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{long_noise}</aside>""",
    "classes": """<form id="page"><div class="wrap has-sidebar"><div id="top-menu">{menu}</div>
        <div class="cookieBanner">{noise}</div><h1 class="title">{title}</h1>
        <div class="entry-content">{first}<p hidden>{noise}</p>{rest}<ul>{menu}</ul></div>
        <div class="comment-list">{comments}</div>
        <div class="sidebar">{long_noise}</div></div></form>""",
    "nameless": """<div><ul>{menu}</ul></div><div>{noise}</div>
        <div><div><h1>{title}</h1>{first}{rest}<p>Follow this site for more of the same.</p></div>
        <div><h3>Readers say</h3>{comments}</div></div><div><p>{legal}</p></div>""",
    "obfuscated": """<div class="k1">{menu}</div><div class="qz"><h1>{title}</h1>
        <div class="xv">{first}</div><div class="pw">Get our letter every week.</div>
        <div class="xv">{rest}</div></div><div class="mm">{comments}</div>
        <div class="zz">{legal}</div>""",
    "split": """<div class="b7"><h1>{title}</h1><div class="part1">{most}</div>
        <div class="promo">{noise}</div><div class="part2">{last}</div></div><div>{noise}</div>""",
    "grid": """<div class=row><p>{noise}</div><div class=row><article><h1>{title}</h1>{first}{rest}
        <div><h3>3 Comments</h3>{comments}</div></article></div><div class=row><p>{noise}</div>""",
    "table": """<table><tr><td colspan=2>Welcome to the site<tr><td>{menu}<td><h2>{title}</h2>
        {first}{rest}<tr><td colspan=2>{legal}</table>""",
}


def make_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [
        generate_text((layout, page_number, i), 30 + 7 * i if i else 6)
        for i in range(3 + page_number % 4)
    ]
    comments = (generate_text((page_number, i), 25) for i in range(page_number % 5))
    html = PAGE_TEMPLATES[layout].format(
        title=blocks[0],
        first=f"<p>{blocks[1]}</p>",
        rest="".join(f"<p>{block}</p>" for block in blocks[2:]),
        most="".join(f"<p>{block}</p>" for block in blocks[1:-1]),
        last=f"<p>{blocks[-1]}</p>",
        menu="".join(
            f'<li><a href="/{i}">{generate_text(i, 2)}</a>'
            for i in range(4 + page_number % 2)
        ),
        comments="".join(
            f"<div class=c><h4>reader{page_number}</h4><p>{comment}</div>"
            for comment in comments
        ),
        noise=generate_text(("noise", page_number), 12),
        long_noise=generate_text(("long", page_number), 400),
        legal=generate_text("legal", 300),
    )
    return html, "\n\n".join(blocks)


def learn_site_wrapper(*pages: str) -> Term:
    wrapper, *expressions = (build_page_expression(parse_html(html)) for html in pages)
    for expression in expressions:
        generalise(wrapper, expression)
    return Term.loads(wrapper.dumps())


def extract_page_text(html: str, *site_pages: str) -> str:
    page = build_page_expression(parse_html(html))
    if site_pages:
        match_wrapper(page, learn_site_wrapper(*site_pages))
    return extract_article_text(page)


def test_mismatches_become_optionals_repeats_and_slots():
    wrapper = learn_site_wrapper(
        "<h1>One</h1><section>a</section><footer>Same</footer>",
        "<h1>Two</h1><aside>x</aside><section>b</section><section>c</section><footer>Same</footer>",
    )
    assert wrapper.pattern() == (
        "<body><h1>#slot</>(<aside>#text</>)?(<section>#slot</>)+<footer>#text</></>"
    )


TAGS = st.sampled_from(["nav", "main", "ul"])
TREES = st.recursive(
    st.just("x"),
    lambda children: st.lists(st.tuples(TAGS, children), max_size=5).map(
        lambda elements: "".join(
            f"<{tag}>{content}</{tag}>" for tag, content in elements
        )
    ),
    max_leaves=10,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TREES, min_size=1, max_size=5))
def test_wrapper_matches_all_training_pages(pages):
    def serialize(node) -> str:
        if isinstance(node, TextBlock):
            return "#"
        return f"<{node.tag}>{''.join(map(serialize, node.children))}</>"

    pattern = re.sub("#text|#slot", "#", learn_site_wrapper(*pages).pattern())
    assert all(re.fullmatch(pattern, serialize(parse_html(html))) for html in pages)


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_articles_with_site_wrapper(layout):
    pages, articles = zip(
        *(make_page(layout, page_number) for page_number in range(12))
    )
    assert tuple(extract_page_text(html, *pages) for html in pages) == articles


@pytest.mark.parametrize("layout", ["semantic", "classes"])
def test_extracts_article_with_semantic_markup_from_single_or_duplicate_pages(layout):
    html, article = make_page(layout, 3)
    assert extract_page_text(html) == extract_page_text(html, *[html] * 6) == article


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a &amp;lt; b&#233;&nbsp;\n <b>c</b>d<br>e<p>f", "a &lt; bé cd e\n\nf"),
        (
            "<p title='a > b'>1 < 2 <i style='display:none'>no<i>!</i></i>yes",
            "1 < 2 yes",
        ),
        ("one<br> <br>two<hr>three</p></div>", "one\n\ntwo\n\nthree"),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ("<p>see <a href=x>this</a> for more<style>p{}", "see this for more"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("a &#" + "9" * 5_000 + "; <!-- open" + "<a " * 50_000, "a \ufffd"),
    ],
    ids=range(8),
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("depth", [70, 3_000])
def test_handles_boilerplate_and_end_tags_at_any_depth(depth):
    first, second, last = (generate_text(i, 40) for i in range(3))
    boilerplate = "<nav>Menu</nav><aside>Aside</aside><div class=comments>Remark</div>"
    nested_html = f"{'<div>' * depth}<p>{second}</p>{boilerplate}{'</div>' * depth}"
    html = f"<div class=content><h1>Title</h1><p>{first}</p>{nested_html}<p>{last}</p></div>"
    assert (
        extract_page_text(html)
        == extract_page_text(html, html, html)
        == f"Title\n\n{first}\n\n{second}\n\n{last}"
    )
    assert learn_site_wrapper(html, html).pattern().count("<div") == depth + 2


def test_handles_multiple_hosts_and_edge_case_rows(spark):
    samples = [
        (f"http://{name}.test/{i}", *make_page(name, i))
        for name in PAGE_TEMPLATES
        for i in range(12)
    ]
    samples += [
        (None, *make_page("semantic", 1)),
        ("http://table.test/x", None, ""),
        ("x", "", ""),
    ]
    samples += [
        ("http://long.test/", "<p>word " * 20_000, "\n\n".join(["word"] * 20_000))
    ]
    rows = [*enumerate(samples), (0, samples[0]), (None, samples[1])]
    schema = "page_id long, url string, html string"
    pages_df = small_table(
        spark, ((i, url, html) for i, (url, html, _) in rows), schema
    )
    result_df = extract_main_text(with_clashing_columns(pages_df))
    assert to_multiset(result_df, "page_id", "url", "text") == Counter(
        (i, r[0], r[2]) for i, r in rows
    )

    wrapper_dfs = [infer_wrappers(df) for df in (pages_df, pages_df.orderBy("html"))]
    assert to_multiset(wrapper_dfs[0], "host", "wrapper") == to_multiset(
        wrapper_dfs[1], "host", "wrapper"
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def make_page_with_boxes(page_number: int, box_ids: range) -> tuple[str, str]:
    """Return a page with fixed boilerplate and one distinct div per box ID, and its article text."""
    html, article = make_page("nameless", page_number)
    class_names = (
        str(box_id).translate(str.maketrans("0123456789", "bcdfghjklm"))
        for box_id in box_ids
    )
    return (
        f"{html}<aside>{''.join(f'<div class=x{name}>box</div>' for name in class_names)}",
        article,
    )


def test_infers_wrappers_from_large_and_varied_pages(spark):
    sites = {
        "large": [range(600 + i) for i in range(8)],
        "larger": [range(1_100 + i) for i in range(8)],
        "varied": [range(200 * i, 200 * i + 200) for i in range(70)],
        "uneven": [range(i) for i in range(8)] + [range(3_000)],
    }
    samples = [
        (f"http://{name}.test/{i}", *make_page_with_boxes(i, box_ids))
        for name, box_ranges in sites.items()
        for i, box_ids in enumerate(box_ranges)
    ]
    rows = ((i, url, html) for i, (url, html, _) in enumerate(samples))
    pages_df = small_table(spark, rows, "page_id long, url string, html string")
    wrappers_df = infer_wrappers(pages_df)
    text_by_url = dict(
        extract_main_text(pages_df, wrappers_df).select("url", "text").collect()
    )
    assert sum(text_by_url[url] == article for url, _, article in samples) == len(
        samples
    )

    family_counts = to_multiset(wrappers_df, "host")
    assert family_counts["large.test",] == family_counts["larger.test",] == 1
    assert 1 < family_counts["varied.test",] < 35
    rerun_df = infer_wrappers(pages_df.orderBy("html"))
    assert to_multiset(rerun_df, "host", "family", "wrapper") == to_multiset(
        wrappers_df, "host", "family", "wrapper"
    )
