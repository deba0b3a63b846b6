import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from offerlake.llm import queries
from offerlake.llm.main_text import extract_main_text, train_extractor
from offerlake.llm.page_layouts import generate_example_pages
from offerlake.llm.page_trees import Forest
from offerlake.llm.tree_model import STATES, TreeModel
from tests.llm.corpus import SCHEMAS, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_sorted_tuples,
)

ONE, TWO, OTHER = (f"{generate_text(seed, 45)}." for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"

# Handwritten synthetic pages as (HTML, expected main text) pairs.
HANDWRITTEN_CASES = [
    (
        f"""<header><h1>The Daily Example</h1><nav>{NAV_LINKS_HTML}</nav></header><div id="cookieBanner"><p>We use cookies to
        improve this site.</p><button>OK</button></div><main><article><h1>Rain &amp; sun</h1><p>{ONE}
        <div class="ad-box">Buy two boots now and get a third for free.</div>
        <h2>Later</h2><p>Yes.<p>{TWO}</article><section id=comments>
        <h2>2 comments</h2><article class=comment><p>{OTHER} {OTHER}</article></section></main><aside><p>{OTHER}</aside>
        <footer><p>All rights reserved.</footer>""",
        f"Rain & sun {ONE} Later Yes. {TWO}",
    ),
    (
        f"""<div class="top menu">{NAV_LINKS_HTML}</div><div class=container><div class="post"><h2>A title</h2><p>{ONE}</p>
        <ul><li>first point<li>second point</ul><p>{TWO}</p><div class="share-buttons"><a href=x>Share</a></div></div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div><div id=footer>Made by us</div>""",
        f"A title {ONE} first point second point {TWO}",
    ),
    (
        f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3><h1>No hints here</h1><p>{ONE}</p><p>{TWO}</p></div>
        <div class=x4>{NAV_LINKS_HTML}</div></div><div class=x5>&copy; 2020 Example</div>""",
        f"No hints here {ONE} {TWO}",
    ),
    (
        f"""<article><h1>Forms</h1><p>{ONE}</p><form><p>Get our weekly letter.</p><label>Email</label><input>
        <select><option>Daily</select></form><p>un<b>bro</b>ken<span hidden>x<span>y</span>z</span><br>line&nbsp;
        <script>"</p>"</script><!-- note -->end.</p></article>""",
        f"Forms {ONE} unbroken line end.",
    ),
    (
        f"""<form id=site><div class="layout with-sidebar"><div class=menu>{NAV_LINKS_HTML}</div><div class=story><h1>Wrapped
        </h1><p>{ONE}<p>{TWO}</div><div class=sidebar><p>{OTHER}</div></div></form>""",
        f"Wrapped {ONE} {TWO}",
    ),
    (f"<p>{ONE}</p>", ONE),
    (ONE, ONE),
    ("<html><body><p>Hello world</p></body></html>", "Hello world"),
    (f"<nav>{NAV_LINKS_HTML}</nav><footer>&copy; Example</footer>", ""),
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_extractor(spark.read.parquet(f"{data_dir}/pages.parquet"))


def predict_main_blocks(model, pages):
    forest = Forest(pages)
    return forest.blocks(model.content_marginals(forest) >= 0.5)


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    forest = Forest(["<div><p>a</p>b</div>c", "d"])
    model = TreeModel()
    model.edge_weights, potentials = rng.normal(size=(2, 3, 3)), rng.normal(
        size=(len(forest.tags), 3)
    )
    nodes = np.arange(len(potentials))
    has_parent = forest.parents >= 0
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(STATES, repeat=len(nodes))):
        edge_scores = model.edge_weights[
            forest.is_leaf.astype(int), states[forest.parents], states
        ][has_parent]
        expected[nodes, states] += np.exp(
            potentials[nodes, states].sum() + edge_scores.sum()
        )
    assert model.marginals(forest, potentials)[0] == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


def test_extracts_article_text_from_every_page(spark, data_root):
    expected = read_rows(data_root / "sf0.1", "pages")
    for page in expected:
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        page["text"] = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        page["n_chars"] = len(page["text"])
    assert_same_rows(queries.main_text(spark, str(data_root / "sf0.1")), expected)


@pytest.mark.parametrize(
    ("html", "text"), HANDWRITTEN_CASES, ids=range(len(HANDWRITTEN_CASES))
)
def test_generalizes_to_out_of_distribution_pages(model, html, text):
    assert " ".join(predict_main_blocks(model, [html])[0]) == text


def test_accuracy_on_held_out_layouts(model):
    pages, labels = zip(*generate_example_pages(300, seed=1))
    predicted, expected = (
        {(n, b) for n, page in enumerate(x) for b in page}
        for x in (predict_main_blocks(model, pages), labels)
    )
    assert len(predicted & expected) / len(predicted | expected) > 0.96


def test_handles_malformed_long_and_deeply_nested_pages(spark, model):
    pages = [
        None,
        "",
        "<",
        "<title>only",
        f"<article><p>{ONE}&#{'1' * 5000};<p",
        "<div>" * 5000 + f"<p>{ONE}",
    ]
    pages += ["<article>" + f"<p>{ONE}" * 20_000]
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)] + [
        (None, "u", ONE)
    ] * 2
    actual = collect_sorted_tuples(
        extract_main_text(
            with_conflicting_columns(create_dataframe(spark, SCHEMAS["pages"], rows)),
            model,
        )
    )
    assert actual[:4] == [
        (None, "u", [ONE]),
        (None, "u", [ONE]),
        (0, None, []),
        (1, None, []),
    ]
    assert [blocks for _, _, blocks in actual[5:]] == [
        [],
        [f"{ONE}�"],
        [ONE],
        [ONE] * 20_000,
    ]


def test_site_specific_labels_override_default_layouts(spark):
    def generate_labelled_page(seed):
        main_text = generate_text(seed + 99, 9)
        return (
            f"<div class=kopf><p>{generate_text(seed, 60)}.</div><aside>{main_text}</aside>",
            [main_text],
        )

    labelled_df = create_dataframe(
        spark,
        "html string, main array<string>",
        [*map(generate_labelled_page, range(60)), (None, None)],
    )
    html, blocks = generate_labelled_page(1000)
    assert predict_main_blocks(
        train_extractor(labelled_df, "main", layouts=60), [html]
    ) == [blocks]
