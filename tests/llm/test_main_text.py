"""Tests for HTML parsing, tree inference and main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from costloom.llm.dom import parse_html
from costloom.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from costloom.llm.queries import article_texts, read_table
from costloom.llm.tree_model import Forest, TreeModel
from tests.llm.support import documents, get_physical_plan, generate_text, records
from tests.support import get_data_folder


def blocks(page: str) -> list[str]:
    return [
        node.text for node in parse_html(page, re.compile("advert").search) if node.text
    ]


def labelled_page(seed: int) -> tuple[str, str]:
    main_blocks = [
        generate_text(seed, 4),
        *(generate_text(seed * 9 + n, 3 + 20 * (n % 3)) for n in range(2 + seed % 4)),
    ]
    paragraphs = "".join(f"<p>{text}" for text in main_blocks[1:])
    page = f"""<div><a href=/>{generate_text(1, 1)}</a> <a href=/>{generate_text(2, 2)}</a></div>
        <div class=post><h1>{main_blocks[0]}</h1><div class=ad>{generate_text(-seed, 20)}</div>{paragraphs}</div>
        <div id=comments><div><p>{generate_text(seed + 999, 300)}</p></div></div><footer>© x</footer>"""
    return page, "\n".join(main_blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages = [labelled_page(seed) for seed in range(30)] + [(None, "x"), ("", "")]
    return fit_extractor(spark.createDataFrame(pages, "html string, main_text string"))


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        (
            "<P>a\n <b>b</B>c<br>d<p>&lt;e&gt;&nbsp;&amp;amp; &#233;",
            ["a bc d", "<e> &amp; é"],
        ),
        ('<script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><p>yes', ["yes"]),
        (
            '<title>t</title><p title="a>b">1 < 2 <i hidden>no</i> ok</p><p>&nbsp;',
            ["1 < 2 ok"],
        ),
        ("<div>a<p>b</p>c</span></div><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ('<div style="display: none"><div>no</div>no</div>yes<script>never', ["yes"]),
        ("<div>a <span class=advert>b <span>c</span> d</span></div>", ["a", "b c d"]),
        (f"<p>a&#{'9' * 5000};<a href='", ["a�"]),
    ],
)
def test_parses_malformed_and_edge_case_html(page, wanted):
    assert blocks(page) == wanted


def test_belief_propagation_marginals_match_full_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    features = rng.integers(0, 5, (2, 8))
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    expected = np.zeros((8, 3))
    for states in map(np.array, product(range(3), repeat=8)):
        edge_weights = model.pair_weights[states[parents], states][depths > 0]
        expected[range(8), states] += np.exp(
            model.feature_weights[features, states].sum() + edge_weights.sum()
        )
    beliefs = model.infer(Forest(parents, depths), features)
    np.testing.assert_allclose(beliefs.marginals, expected / expected[0].sum())
    assert beliefs.log_normalizer == pytest.approx(np.log(expected[0].sum()))


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark, model):
    cases = [labelled_page(seed) for seed in range(50, 60)]
    page, main_text = cases[0]
    extra_paragraphs = [generate_text(n, 30) for n in range(4000)]
    extra_html = "".join(f"<p>{text}" for text in extra_paragraphs)
    cases.append(
        (
            page.replace("</div>\n        <div id", f"{extra_html}</div><div id"),
            "\n".join([main_text, *extra_paragraphs]),
        )
    )
    cases += [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<div>" * 9000, ""),
    ]
    pages_df = documents(spark, ["mine"] * len(cases), html=[page for page, _ in cases])
    result_df = extract_main_text(pages_df.union(pages_df), model)
    actual = [(row["text"], row["n_chars"]) for row in records(result_df, "doc_id")]
    assert (
        actual[::2]
        == actual[1::2]
        == [(main_text, len(main_text)) for _, main_text in cases]
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_scores_class_and_id_names_by_learned_words(spark, model):
    assert (
        min(map(model.names.odds, ["ad", "topAds", "reader_comments", "adcomments"]))
        > 2
    )
    assert max(map(model.names.odds, ["post", "road", "commentary", "admiral"])) <= 0

    page, main_text = labelled_page(71)
    first_word, rest = main_text.split("\n")[2].split(" ", 1)
    page_variants = [
        page.replace("class=post", "class=road-commentary"),
        page.replace(
            f"{first_word} {rest}",
            f"{first_word}<span class=ad> Buy boots! </span> {rest}",
        ),
    ]
    pages_df = documents(spark, page_variants, url=["u"] * 2).toDF(
        "page_id", "html", "url"
    )
    labelled_df = spark.createDataFrame(
        map(labelled_page, range(30)), "html string, main_text string"
    )
    assert [row["text"] for row in records(article_texts(pages_df, labelled_df))] == [
        main_text
    ] * 2


def test_fits_extractor_on_labels_derived_from_markup(spark):
    pages_df = read_table(spark, get_data_folder("sf0.01"), "pages")
    model = fit_extractor(label_by_markup(pages_df.where("page_id % 2 = 0")))
    for row in records(extract_main_text(pages_df.where("page_id % 2 = 1"), model)):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert row["text"] == "\n".join(filter(None, lines))
