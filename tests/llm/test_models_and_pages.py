"""Classifiers by held-out accuracy, pages and quotes by hand-written cases, and the pipeline on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from cablake.llm import language_id, page_text, quality_classifier, quote_links
from tests.llm.rows import documents, texts


def test_additive_model_learns_effects_and_interactions():
    draw = np.random.default_rng(4)
    features = draw.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.4)).astype(float)
    model = quality_classifier.fit(features[:3000], labels[:3000])
    right = (model.score(features[3000:]) > 0.5) == (labels[3000:] == 1)
    assert right.mean() > 0.95
    assert quality_classifier.fit(features[:0], labels[:0]).score(features[:2]).tolist() == [0.5, 0.5]


def test_features_of_odd_texts_are_finite():
    values = texts()
    found = quality_classifier.text_features(pa.array(values, pa.string()))
    assert found.shape == (len(values), len(quality_classifier.FEATURES))
    assert np.isfinite(found).all()


def test_languages_are_identified_on_held_out_texts(spark):
    draw = random.Random(2)
    words = {"aa": "tion the and ing of".split(), "bb": "schen und der ung mit".split(), "cc": "ción que los del para".split()}
    rows = [(i, " ".join(draw.choice(words[lang]) for _ in range(draw.randint(3, 60))), lang) for i in range(240) for lang in [sorted(words)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 150"))
    found = {row.doc_id: row for row in language_id.identify_languages(docs, model).collect()}
    held_out = [found[i].lang_pred == lang for i, _, lang in rows if i >= 150]
    assert np.mean(held_out) > 0.95
    assert {(found[i].lang_pred, found[i].score) for i in (900, 901, 902)} == {("und", 0.0)}
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language_id.train_language_model(docs.limit(0)) is None


def test_rare_languages_are_trained(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 20)
    monkeypatch.setattr(language_id, "STEPS", 3)
    trained = []
    train = language_id.ByteNetwork.train
    monkeypatch.setattr(language_id.ByteNetwork, "train", lambda self, texts, labels: (trained.append(np.bincount(labels).tolist()), train(self, texts, labels)))
    rows = [(i, f"text {i}", "rare" if i % 200 == 7 else "common") for i in range(600)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert (model.languages, trained) == (["common", "rare"], [[20, 3]])


def test_every_language_takes_part_in_training(monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 3)
    seen = set()
    gradients = language_id.ByteNetwork._gradients
    monkeypatch.setattr(language_id.ByteNetwork, "_gradients", lambda self, data, labels: (seen.update(labels.tolist()), gradients(self, data, labels))[1])
    count = 2 * language_id.BATCH + 5
    language_id.ByteNetwork.untrained([f"l{i:03}" for i in range(count)]).train([b"some text"] * count, np.arange(count))
    assert seen == set(range(count))


def test_network_gradients_match_differences():
    model = language_id.ByteNetwork.untrained(["a", "b", "c"])
    data, labels = np.random.default_rng(0).integers(0, 256, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(model.label(data)[:, labels, np.arange(5)].astype(float)).mean()
    for weight, gradient in zip(model._weights(), model._gradients(data, labels), strict=True):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, losses = weight[place], []
        for step in (0.01, -0.01):
            weight[place] = before + step
            losses.append(loss())
        weight[place] = before
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[place]) < 2e-3


def test_main_text_leaves_furniture_out(spark):
    # A made-up site: the article's place is only known from its template.
    page = lambda i: (
        f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href='/'>Menu</a></nav><div class='cookie-notice'>Accept</div>"
        f"<article><header><h1>Title {i}</h1></header><p>Some <b>bo</b>ld &amp; more\n text<br>next<script>var a='</p>'</script>"
        f"<form>Send</form><div class='comments'><p>First!</p></div><p>End &lt;{i}&gt;</article><aside>Side</aside><footer>&copy; us</footer></body></html>"
    )
    rows = [(i, f"https://site.example/{i}", page(i)) for i in range(5)]
    rows += [(10, None, "<p>bare <i>text</i></p><footer>no</footer>"), (11, "not a url", None), (12, "http://other.example", ""), (13, "http://other.example", "a < b <!-- c")]
    found = {row.row.page_id: row.text for row in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i} Some bold & more text next End <{i}>" for i in range(5)}, 10: "bare text", 11: "", 12: "", 13: "a < b"}


def test_names_of_outer_containers_do_not_hide_the_article():
    # Made-up pages whose text lies in containers that are named or tagged like furniture.
    form = "<body><a href='#c'>Skip</a><form id=f><nav>Menu</nav>{}<div class=sidebar>Side</div></form></body>"
    pages = {
        "<html class=notice><body class='no-sidebar'><p>Some text</p><footer>Us</footer></body></html>": "Some text",
        "<body><main class='has-ads'><p>Some text</p><div class=ads>Buy</div></main></body>": "Some text",
        "<body><article class='post share'>Some text<article class=comment>First!</article></article></body>": "Some text",
        form.format("<div class=widget><article>Some text</article></div>"): "Some text",
        form.format("<div id=content>" + "Some text " * 30 + "</div>"): "Skip " + " ".join(["Some text"] * 30),
        "<body><div id=content>" + "Some text " * 30 + "</div><aside><article>Teaser</article></aside></body>": " ".join(["Some text"] * 30),
        "<body><nav>Menu</nav><footer>Us</footer></body>": "",
    }
    assert {source: page_text.main_text(source, set()) for source in pages} == pages


def test_text_of_the_template_is_left_out(spark):
    # A made-up site without telling names; only what its pages share gives the template away.
    page = lambda i: f"<body><div class=x7>Join us today</div><div class=x8 id=n{i}><p>Text {i}</p><div class=x9>Read more</div></div>{'<div>Rare</div>' if i == 2 else ''}</body>"
    rows = [(i, f"https://plain.example/{i}", page(i)) for i in range(6)] + [(9, "https://single.example", page(9))]
    found = {row.row.page_id: row.text for row in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(6)}, 2: "Text 2 Rare", 9: "Join us today Text 9 Read more"}


def test_articles_keep_their_headings(spark):
    # Made-up recipes: all pages share the headings, the buttons and the adverts.
    recipe = "<section><h2>Ingredients</h2><ul><li>Item {0}</ul></section><section><h2>Method</h2><p>Step {0}</p></section>"
    page = "<header class=entry-header><h1>Dish {0}</h1></header>" + recipe + "<p class=ad>Buy now</p><button>Share</button><label>Your name</label><ul><li class=ad>Sale<li>Salt {0}</ul>"
    sites = {"tagged": f"<body><div>Home</div><article>{page}</article><div>Imprint</div></body>", "plain": f"<body><p>Home</p><div class=search-engines>{page.replace('header', 'div')}</div><p>Imprint</p></body>"}
    rows = [(f"https://{site}.example/{i}", source.format(i)) for site, source in sites.items() for i in range(6)]
    found = {row.row.url: row.text for row in page_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    want = "Dish {0} Ingredients Item {0} Method Step {0} Salt {0}"
    assert found == {f"https://tagged.example/{i}": want.format(i) for i in range(6)} | {f"https://plain.example/{i}": want.format(i) for i in range(6)}


def test_paragraphs_without_an_end_close_by_themselves():
    assert page_text.main_text("<article><p class=ad>Buy<p>One<h2 class=promo>Now</h2>Two</article>", set()) == "One Two"


def test_host_template_holds_tokens_of_most_pages(spark):
    rows = [("h", i, "<body><main>x</main>" + ("<div class=rare></div>" if i == 1 else "") + "</body>") for i in range(4)]
    template = page_text.host_templates(spark.createDataFrame(rows, "host string, page long, html string")).first().template
    assert template == ["body", "body/main"]


def test_quotes_lead_to_conversations(spark):
    # Made-up mail: 3 answers 2, which answers 1; 6 quotes words that 1 wrote before 5 did.
    rows = [
        (1, "Hello there\nold friend"),
        (2, "Hi!\n> Hello  THERE\n> old friend\nbye"),
        (3, "deep\n>> Hello there\n>> old friend\n> Hi!\n\n"),
        (4, None),
        (5, "hello there old friend"),
        (6, "> Hello there old\n> friend\nme too"),
        (7, "> written by nobody"),
        (None, "> Hi!\nno id"),
    ]
    found = quote_links.link_quotations(spark.createDataFrame(rows, "id long, body string"), "id", "body").collect()
    assert [tuple(row) for row in found] == [
        (None, 0, None, None, "no id"),
        (1, 0, 1, None, "Hello there\nold friend"),
        (1, 1, 2, 1, "Hi!\nbye"),
        (1, 1, 6, 1, "me too"),
        (1, 2, 3, 2, "deep"),
        (4, 0, 4, None, ""),
        (5, 0, 5, None, "hello there old friend"),
        (7, 0, 7, None, ""),
    ]


def test_lines_that_introduce_quotes_go(spark):
    # Made-up mail: only lines right before a quote introduce it, also those wrapped into two.
    rows = [
        (1, "Shall we go?"),
        (2, "Yes.\n\nOn Monday Ann wrote:\n> Shall we go?"),
        (3, "Good.\nOn Tue, Mar 1, 2016 at 10:00, Bo Long <bo@example.org>\nwrote:\n\n> Yes.\n>\n> On Monday Ann wrote:\n>> Shall we go?"),
        (4, "This is what she wrote:\nnothing\nMy answers:\n> Good.\nBye"),
        (4, "Am 2.3.2016 schrieb Bo:\n> Good."),
    ]
    mail = spark.createDataFrame(rows, "id long, body string")
    found = quote_links.link_quotations(mail, "id", "body").select("message_id", "parent_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, None, "Shall we go?"), (2, 1, "Yes."), (3, 2, "Good."), (4, 3, "This is what she wrote:\nnothing\nMy answers:\nBye"), (4, 3, "")], key=str
    )
    assert quote_links.link_quotations(mail.limit(0), "id", "body").count() == 0


def _parents(spark, rows):
    found = quote_links.link_quotations(spark.createDataFrame(rows, "id long, body string"), "id", "body")
    return {row.message_id: row.parent_id for row in found.collect()}


def test_trimmed_and_interleaved_quotes_find_their_source(spark):
    # Made-up mail: 3 and 4 quote parts of 2; 5 shares only a greeting with it.
    rows = [
        (1, "Hello,\nunrelated"),
        (2, "Hello,\nshall we meet on Monday?\nWho brings the maps?\nBye"),
        (3, "> shall we meet on Monday?\nYes.\n> Who brings the maps?\nI do."),
        (4, "> Hello,\n> Who brings the  maps?\nNot me."),
        (5, "> Hello,\n> a long message that is not among these\nFine."),
    ]
    assert _parents(spark, rows) == {1: None, 2: None, 3: 2, 4: 2, 5: None}


def test_nested_quotes_tell_common_answers_apart(spark):
    # Made-up mail: 3 and 4 are the same answer to 1 and 2; 7 answers 6, which has no words of its own.
    rows = [
        (1, "First question"),
        (2, "Second question"),
        (3, "Thanks!\n> First question"),
        (4, "Thanks!\n> Second question"),
        (5, "Welcome\n> Thanks!\n> > Second question"),
        (6, "> Second question"),
        (7, "Empty?\n> > Second question"),
    ]
    assert _parents(spark, rows) == {1: None, 2: None, 3: 1, 4: 2, 5: 4, 6: 2, 7: 2}


def test_pipeline_stages_keep_columns_and_survive_odd_rows(spark, tmp_path):
    docs = documents(spark, texts()).selectExpr("doc_id", "text", "'aa' lang", "'s' source", "cast(length(text) as long) n_chars", "row", "spans")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(str(tmp_path / "labels.parquet"))
    docs.limit(2).selectExpr("doc_id item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, rows, str(tmp_path))
            assert after.columns == rows.columns
            assert after.count() <= rows.count()
    assert 0 < corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens >= 2").count() < docs.count()
