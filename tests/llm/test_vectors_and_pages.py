"""Vector links against brute force, and page text, over rows made up for the tests."""

from __future__ import annotations

import numpy as np

from forumlake.llm import page_text, vector_neighbors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbors, "VECTORS_PER_LIST", 60)
    monkeypatch.setattr(vector_neighbors, "BLOCK", 40)
    monkeypatch.setattr(vector_neighbors, "VISITORS", 50)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    x = np.concatenate([rng.normal(size=(150, 16)), centre + 0.12 * rng.normal(size=(100, 16)), np.ones((5, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_neighbors.link(vectors, "vec_id", "embedding").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1000 + len(odd)))
    assert vector_neighbors.link(vectors.where("false"), "vec_id", "embedding").count() == 0


def test_vectors_of_every_size_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [0.0, 1.0])]
    found = vector_neighbors.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


def test_page_parts():
    page = page_text.Page("""<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
        <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">OK?</div>
        <main><h1>Fish &amp; chips</h1><p>One <b>bold
        word<p>Two<br>lines &#233;<div id="comments"><p>First!</p></div><form>Mail</form></main><footer>(c)</footer>""")
    assert page.main_text(set()) == "Fish & chips\nOne bold word\nTwo lines é"
    assert page_text.Page("").main_text(set()) == ""
    assert page_text.Page("<p>a<script>'</p>'").main_text(set()) == "a"


def test_titles_in_names_do_not_hide_text():
    page = page_text.Page("""<main><h2 id="market-share">Market share</h2><p id="notice">Sales rose.</p>
        <section id="related-work"><h2 id="search">Search</h2><p>Others looked.</p></section>
        <div class="market-share">A table</div><div class="share-buttons">Post this</div><div class="ad">Buy</div>
        <div role="search">Find</div></main>""")
    assert page.main_text(set()) == "Market share\nSales rose.\nSearch\nOthers looked.\nA table"


def test_site_template_goes(spark):
    box = "<div><p>Call us today</p><p>Offers</p></div>"
    rows = [(i, f"http://shop.example/{i}", f"<body>{box}<div><p>Text number {i}</p></div></body>") for i in range(8)]
    rows += [(20, "http://other.example/", f"<body>{box}</body>"), (21, None, None), (22, "::bad url", "<p>x</p>"), (23, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages, "page_id", "url", "html").collect()}
    assert got == {**{i: f"Text number {i}" for i in range(8)}, 20: "Call us today\nOffers", 21: "", 22: "x", 23: ""}
