"""Language, toxicity and main-text operators: held-out accuracy and odd input."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from keelson.llm import jobs
from keelson.llm.language_id import fit_languages, identify_languages
from keelson.llm.main_text import main_text
from keelson.llm.toxicity import fit_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.language_id(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    row = found.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[0] > 0.97 and row[1] > 200


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "abc abd", "x"), (2, "zyx zyy", "y"), (3, None, "x"), (4, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["x", "y", "und", "und"]
    none = identify_languages(docs, fit_languages(docs.filter("false"))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic is not null")
    row = jobs.toxicity(spark, sf001).filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()
    assert row[0] >= 0.9


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up words; those that begin with 'grubb' stand for insults."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [f"{rng.choice('abcdef')}{rng.choice('lmnr')}{rng.choice('aeiou')}{rng.choice('stk')}" for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = "grubb" + rng.choice(["el", "on", "it", "ar"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_spans_and_unseen_endings(spark, insults):
    model = fit_toxicity(insults, insults)
    docs = spark.createDataFrame([(1, "alas Grubbers, blot"), (2, "alas blot"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert [(s.start, s.stop) for s in got[1].spans] == [(5, 13)]
    assert got[1].score > 0.5 > got[2].score == got[3].score == got[4].score
    clean = score_toxicity(docs, fit_toxicity(insults, insults.filter("toxic = 0"))).collect()
    assert all(r.score < 0.5 for r in clean)


def test_main_text_leaves_out_what_is_declared():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First
      part<br>goes on<p>Second<div class="ad">Buy</div><script>var a="<p>";</script></article>
    <section id="comments"><p>Reader says</p></section><footer>(c)</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst part goes on\n\nSecond"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


def test_main_text_by_density_alone():
    menu = "".join(f"<div><span><a href='{i}'>Link {i}</a></span></div>" for i in range(12))
    prose = [f"Paragraph {i} tells a long story about rivers and the people who live along them all year." for i in range(4)]
    page = f"<body>{menu}{''.join(f'<p>{p}</p>' for p in prose)}{menu}</body>"
    assert main_text(page) == "\n\n".join(prose)


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p>One</p><![foo]><p>Two", "One\n\nTwo"),
        ("<p>One</p><![ ><p>Two", "One\n\nTwo"),
        ("<![if !IE]><p>One</p><![endif]--><p>Two", "One\n\nTwo"),
        ("<p>One</p><p><a href=x>A long linked sentence of the article ends here.</a></p>", "One\n\nA long linked sentence of the article ends here."),
        ("<p>One<ul><li><a href=x>More</a><li><a href=y>Still more</a></ul><ul><li>Two<li><a href=z>Three</a></ul>", "One\n\nTwo\n\nThree"),
        ("<p class='market-share'>One<p class='related-work'>Two</p><div class='share-buttons'>Send</div>", "One\n\nTwo"),
        ("<p>One</p><p class=ad>Buy<div class='sideBar'>Menu</div><div class='main-nav'>Menu</div>", "One"),
        ("<p><b>One</i></b> <i>two</b></i> three", "One two three"),
    ],
)
def test_main_text_keeps_all_of_an_article(inside, text):
    assert main_text(f"<body><article>{inside}</article></body>") == text


def test_main_text_of_a_megabyte_of_unclosed_tags_is_fast():
    for page in ("<b>" * 350_000, "<b></i>" * 150_000, "<i><div>" + "<b></i>" * 150_000, "<div></p>" * 110_000):
        began = time.process_time()
        assert main_text(page + "end") == "end"
        assert time.process_time() - began < 10
