"""Tests for main text extraction. All sites, pages and malformed HTML are synthetic."""

import numpy as np
import pytest

from tabletree.llm import main_text
from tabletree.llm.suffix_array import find_repeated_substrings, suffix_array
from tabletree.sources.tables import create_small_df
from tests.llm.corpus import to_sorted_rows, generate_text

COOKIE_NOTICE = "We use cookies to improve your experience on every page of this site"
MARKUP_CASES = {
    "<p>a &amp; b&nbsp;\n <b>c</b>d &lt;p&gt; 1 < 2<p>e<br>f": "a & b cd <p> 1 < 2\ne\nf",
    '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">text': "text",
    "<header>h</header><nav>n</nav>x<article><h1>head</h1><p>body</article><footer>f</footer>": "head\nbody",
    "<article><header><h1>head</h1>by me</header>body<article>reply</article></article>": "head\nbody",
    '<div class="has-sidebar"><p>body</p><div id="right-sidebar">s</div></div><aside>a</aside>': "body",
    '<main><p>body</p><section class="comments"><article>reply</article></section><form>f</form></main>x': "body",
    '<p>one <span class="ad">buy</span>two<p hidden>no<p style="display: none">no<p><button>b</button>': "one two",
    '<ul><li><a href="/">Home</a><li><a href="/x">News</a></ul><p>see <a href="/y">this</a> too': "see this too",
    "</div><article><p>cut off in a <a href='/": "cut off in a",
    "<div>" * 5_000 + "deep": "deep",
    f"<p>{generate_text(1, 300_000)}": generate_text(1, 300_000),
    '<div>x</div><div id=content><h1>head</h1>body</div><div class="post-date">today</div>': "head\nbody",
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, pages):
    rows = (
        dict(zip(["page_id", "url", "html"], page), text="mine", host="mine")
        for page in pages
    )
    return create_small_df(
        spark, rows, "page_id long, url string, html string, text string, host string"
    )


def run_extraction(spark, pages):
    return to_sorted_rows(
        main_text.extract_main_text(make_pages_df(spark, pages))
        .select("page_id", "text")
        .collect()
    )


def make_site_pages(host, n_pages, template):
    return [
        (
            f"https://{host}/{page}",
            template.format(generate_text(page, 40)),
            generate_text(page, 40),
        )
        for page in range(n_pages)
    ]


def assert_extracts(spark, cases):
    actual = run_extraction(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    )
    assert actual == to_sorted_rows(enumerate(text for _, _, text in cases))


def test_parses_html_like_a_browser(spark):
    assert_extracts(spark, [(None, html, text) for html, text in MARKUP_CASES.items()])


@pytest.mark.parametrize("group_bytes", [main_text.GROUP_BYTES, 12_000])
def test_removes_untagged_boilerplate_per_host(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(main_text, "GROUP_BYTES", group_bytes)
    menu = "".join(
        f"<div>{item}</div>"
        for item in "Home News Sport Travel Food Jobs About Contact".split()
    )
    cases = [
        *make_site_pages(
            "large.example", 100, f"{menu}<div>{{}}</div><div>{COOKIE_NOTICE}</div>"
        ),
        *make_site_pages(
            "small.example",
            2,
            "<div>{}</div><div>All the rights to these words are reserved</div>",
        ),
        *make_site_pages(
            "marked.example", 10, f"<article><p>{{}}<p>{COOKIE_NOTICE}</article>"
        ),
        (
            "https://other.example/",
            f"<div>{COOKIE_NOTICE}</div><div>they say</div>",
            f"{COOKIE_NOTICE}\nthey say",
        ),
    ]
    assert_extracts(spark, cases)


@pytest.mark.parametrize("group_bytes", [main_text.GROUP_BYTES, 9_000, 100])
def test_boilerplate_detection_is_independent_of_host_partitioning(
    spark, monkeypatch, group_bytes
):
    monkeypatch.setattr(main_text, "GROUP_BYTES", group_bytes)
    below_threshold_text = (
        "This remark is on one page too few to belong to the template"
    )
    below_threshold_pages = make_site_pages(
        "a.example", 11, f"<p>{{}}<p>{below_threshold_text}"
    )
    cases = [
        *(
            (url, html, f"{text}\n{below_threshold_text}")
            for url, html, text in below_threshold_pages
        ),
        *make_site_pages("a.example", 23, f"<p>{{}}<p>{COOKIE_NOTICE}")[11:],
        *make_site_pages("a.example", 60, "<p>{}")[23:],
    ]
    assert_extracts(spark, cases)


def test_pages_are_parsed_and_shuffled_once(spark):
    result_df = main_text.extract_main_text(
        make_pages_df(
            spark, [(page, "a.example", f"<p>{COOKIE_NOTICE}") for page in range(3)]
        )
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("ArrowEvalPython") == 1


def test_preserves_text_of_quotations_and_duplicate_pages(spark):
    pages_with_quote = make_site_pages(
        "a.example", 4, f"<article>{{}}<p>{COOKIE_NOTICE}"
    )
    pages_with_quote = [
        (url, html, f"{text}\n{COOKIE_NOTICE}") for url, html, text in pages_with_quote
    ]
    plain_pages = make_site_pages("b.example", 10, f"<p>{{}}<p>{COOKIE_NOTICE}")
    assert_extracts(
        spark,
        [
            *pages_with_quote,
            *make_site_pages("a.example", 10, "<article>{}"),
            *plain_pages,
            *[plain_pages[0]] * 4,
        ],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    page = (None, "not a url", f"<p>{COOKIE_NOTICE}")
    assert run_extraction(spark, [page, page]) == [(None, COOKIE_NOTICE)] * 2
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize("size, symbols", [(0, 1), (1, 1), (50, 1), (400, 2), (400, 6)])
def test_suffix_array_sorts_suffixes_and_groups_repeated_substrings(size, symbols):
    tokens = np.random.default_rng(0).integers(symbols, size=size)
    assert suffix_array(tokens).tolist() == sorted(
        range(size), key=lambda start: tokens[start:].tolist()
    )

    positions_by_ngram = {}
    for start in range(size - 3):
        positions_by_ngram.setdefault(tuple(tokens[start : start + 4]), []).append(
            start
        )
    for min_count in (1, 2, 3):
        starts, offsets = find_repeated_substrings(tokens, 4, min_count)
        actual = [
            sorted(starts[begin:end].tolist())
            for begin, end in zip(offsets, offsets[1:])
        ]
        assert sorted(actual) == [
            group for group in positions_by_ngram.values() if len(group) >= min_count
        ]
