"""URL rules, page texts, fingerprints, mixing and the language model on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import language_model as L
from starloom.llm.fingerprints import edit_study, within_radius
from starloom.llm.mixing import mix_to_targets
from starloom.llm.page_text import extract_text, main_text
from starloom.llm.url_filter import filter_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.b.com/x"), ("allow", "b.com/")]


def test_longest_url_rule_wins(spark):
    cases = {
        "http://WWW.Example.net/en/1?q": ("allow", "example.net/en/"), "http://example.net/en": ("block", "net/"),
        "http://badexample.net/en/": ("block", "net/"), "http://net": ("allow", None), "https://a.b.com/xyz": ("block", "a.b.com/x"),
        "https://c.b.com/xyz": ("allow", "b.com/"), "b.com/": ("allow", None), None: ("allow", None), "x://?a://net/": ("allow", None),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string").withColumn("host", F.lit("old"))
    found = {r["url"]: (r["verdict"], r["rule"]) for r in filter_urls(pages, RULES).collect()}
    assert found == cases
    with pytest.raises(ValueError):
        filter_urls(pages, [("deny", "net/")])


PAGE = """<html><head><title>t</title></head><body><div class="site-header">Shop</div><div id="top">Welcome to us</div>
<div class="box"><h2>{title}</h2><p>{a} &amp; <b>bold</b>
 text<p>{b}<div class="comments"><p>First!</p></div></div><div>All rights kept</div><script>var a = "<p>";</script></body></html>"""


def test_template_text_is_left_out(spark):
    long = "words that differ from page to page "
    rows = [(i, "http://h.org/", PAGE.format(title=f"Title {i}", a=long * 2 + str(i), b=f"More {i}")) for i in range(12)]
    rows += [(98, None, None), (99, "http://other.org", "<p>alone &lt;3<p> <br>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    for i in range(12):
        assert found[i] == f"Title {i}\n\n{long * 2}{i} & bold text\n\nMore {i}"
    assert found[98] == "" and found[99] == "alone <3"
    assert extract_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    copy = "<body><div><h1>{}</h1><p>A long paragraph that all copies share.</p><blockquote>Quoted</blockquote></div></body>"
    article = "<body><article><h1>{}</h1><p>Terms apply to all.</p></article></body>"
    rows = [(i, "http://copies.org/", copy.format("Title")) for i in range(40)] + [(40, "http://copies.org/", copy.format("Edited"))]
    rows += [(50 + i, "http://articles.org/", article.format(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert found[40] == "Edited\n\nA long paragraph that all copies share.\n\nQuoted"
    assert found[55] == "5\n\nTerms apply to all."


def test_article_is_kept_whole():
    html = "<nav>m</nav><article><header><h1>T</h1></header><p>a<br>b</p><ul><li>1<li>2</ul><aside>x</aside></article><p>out</p>"
    assert main_text(html) == "T\n\na b\n\n1\n\n2"
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_names_of_layouts_drop_no_article():
    body = "<div class='{}'><article class='social'><p>a <span class='ad'>buy</span> b</p><div class='comments'><article>c</article></div></article></div>"
    for name in ("has-sidebar", "no-comments", "sidebar", "widget"):
        assert main_text(body.format(name)) == "a b"
    assert main_text("<div class='with-sidebar'><p>text</p></div><div class='wide sidebar'>menu</div>") == "text"


def test_text_beside_the_largest_container_is_kept():
    html = "<body><h1>Title</h1><div><p>{}</p></div><div><p>The end.</p></div></body>".format("many words " * 20)
    assert main_text(html) == "Title\n\n" + ("many words " * 20).strip() + "\n\nThe end."


def test_fingerprints_of_edited_texts(spark):
    texts = ["", None, "é" * 10, "same words here", "same words here", "one two three four five six"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in edit_study(docs).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""  # descending keys; after the last comes the first
        third = len(text) // 3
        want = text[: len(text) - third] + following[:third]
        assert found[i]["edited_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
    assert found[3]["fingerprint"] == found[4]["fingerprint"] and found[4]["near_next"] == 1.0
    assert edit_study(docs.limit(0)).count() == 0


def test_all_fingerprints_within_the_radius(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-(1 << 62), 1 << 62, 40)
    near = [int(v) ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False)) for v in values for n in (1, 3, 4)]
    stored = spark.createDataFrame([(int(v),) for v in [*values, *near]], "fingerprint bigint")
    found = {(r["asked"], r["found"]) for r in within_radius(stored, stored, 3).collect()}
    every = [int(v) for v in [*values, *near]]
    assert found == {(a, b) for a in every for b in every if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}


def test_mixing_reaches_the_targets(spark):
    rows = [(i, "uno dos tres" if i % 4 == 0 else "one two three four", "es" if i % 4 == 0 else "en") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, " ", None)], "doc_id bigint, text string, domain string")
    found = mix_to_targets(docs, docs, {"en": 1, "es": 1, "absent": 5})
    shares = {r["domain_pred"]: r["t"] for r in found.groupBy("domain_pred").agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("t")).collect()}
    assert abs(shares["en"] / shares["es"] - 1) < 0.05
    assert found.where("doc_id >= 900 and rate = 1 and n_tokens = 0").count() == 2
    assert mix_to_targets(docs, docs.limit(0), {"en": 1}).where("rate = 1").count() == docs.count()
    assert mix_to_targets(docs.limit(0), docs, {"en": 1}).count() == 0


def test_language_model_is_a_distribution(spark, monkeypatch):
    monkeypatch.setattr(L, "HEAD", 4)
    texts = ["a b a b c", "A b d", "a b e f", "a x", None, "", "new words a b", "d e", "e d"]
    docs = spark.createDataFrame([(i, t, i >= 6) for i, t in enumerate(texts)], "doc_id bigint, text string, held_out boolean")
    model = L.fit_language_model(docs, L.count_words(docs))
    words = {r["key"]: r for r in model.words.where("trained > 0").collect()}
    gains = {(r["context"], r["word"]): r["gain"] for r in model.pairs.collect()}
    for context, row in words.items():
        after = [10 ** (row["left"] + w["shared"] + gains.get((context, word), 0)) for word, w in words.items()]
        assert np.isclose(sum(after) + 10 ** row["left"] * model.unseen, 1, atol=1e-4)
    found = {r["doc_id"]: r for r in L.score_texts(docs).collect()}
    assert found[6]["n_tokens"] == 5 and found[6]["n_known"] == 3 and found[4]["n_tokens"] == 1
    assert found[4]["score"] == found[5]["score"] < 0
    # rare words tell what follows them: "d e" has the words of "e d", but only its end after "e" is new
    assert found[7]["base_score"] == pytest.approx(found[8]["base_score"]) and found[7]["score"] != pytest.approx(found[8]["score"])
    assert L.score_texts(docs.limit(0)).count() == 0
    assert L.score_texts(docs.withColumn("held_out", F.lit(True))).count() == len(texts)


def test_tables_follow_their_distribution(monkeypatch):
    random = np.random.default_rng(1)
    cases = [(n, pull, discount) for n in (2, 50, 400) for pull in (0.01, 1.0, 40.0) for discount in (0.3, 0.9)]
    drawn = [L.draw_tables(np.full(20_000, n), np.full(20_000, pull), discount, random).mean() for n, pull, discount in cases]
    monkeypatch.setattr(L, "TABULATED", 400)
    exact = [(L._shares(np.array([n]), np.array([pull]), discount) @ np.arange(401))[0] for n, pull, discount in cases]
    assert np.allclose(drawn, exact, rtol=0.03)
