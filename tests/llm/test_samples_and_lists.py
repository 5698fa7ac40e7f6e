"""Training samples count each text once; list entries may name any number of folders."""

from __future__ import annotations

from collections import Counter

from signalscope.llm import language_id, toxicity, url_filter

from .conftest import ODD, prose


def test_copies_of_a_text_add_one_row(documents):
    texts = [prose(5, 1)] * 3000 + [prose(5, i) for i in range(2, 202)] + ODD
    langs = {i: "aa" if i < 3100 else "bb" for i in range(len(texts))}
    rows = documents(texts, langs).select("text", "lang")
    drawn = Counter(r.lang for r in language_id.sample_by_class(rows, "lang", 1000).collect())
    assert drawn == {"aa": 101, "bb": 100 + len(set(ODD))}
    few = language_id.sample_by_class(rows, "lang", 50).collect()
    assert 20 < len(few) < 180 and len(few) == len({tuple(r) for r in few})


def test_labelled_texts_are_looked_up_by_id(documents, spark):
    docs = documents([prose(5, 1)] * 500 + [prose(5, i) for i in range(2, 102)] + ODD)
    labels = spark.createDataFrame([(i, 1, int(i >= 500)) for i in range(600)] + [(600, 1, 1), (601, 1, None), (9999, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    found = Counter(r.toxic for r in toxicity.labelled_texts(docs, labels).collect())
    assert found == {0: 1, 1: 100}


def test_every_labelled_text_teaches(documents, spark):
    docs = documents([prose(4, i) for i in range(6000)])
    labels = docs.selectExpr("doc_id", "1 as quality", "cast(doc_id % 10 = 0 as int) as toxic")
    assert Counter(r.toxic for r in toxicity.labelled_texts(docs, labels).collect()) == {0: 5400, 1: 600}


def test_tasks_learn_together(documents, monkeypatch):
    monkeypatch.setattr(toxicity, "PER_TASK", 150)
    # made-up insults
    docs = documents([prose(30, i) + (" grobble snarfit" if i % 2 else "") for i in range(900)]).repartition(6)
    languages = language_id.fit_averages(docs.select("text", "lang"))
    model = toxicity.fit(docs.selectExpr("text", "cast(doc_id % 2 as int) as toxic"), languages)
    tried = documents([prose(30, 5000), prose(30, 5001) + " grobble snarfit"])
    assert {r.doc_id: r.predicted for r in toxicity.score(tried, model).collect()} == {0: 0, 1: 1}


def test_languages_are_learned_from_averages(documents):
    letters = {0: "aeioustrnl", 1: "bdfghkmpqu", 2: "vwxyzcjoae"}
    docs = documents([prose(20, i, letters[i % 3]) for i in range(300)] + ODD, {i: f"l{i % 3}" for i in range(300)})
    model = language_id.fit_averages(docs.where("doc_id < 300").select("text", "lang"), per_language=5)
    tried = documents([prose(20, 1000 + i, letters[i]) for i in range(3)])
    assert {r.doc_id: r.lang_pred for r in language_id.identify(tried, model, ["doc_id"]).collect()} == {0: "l0", 1: "l1", 2: "l2"}
    assert language_id.fit_averages(docs.limit(0).select("text", "lang")).languages == ["und"]


def test_entries_name_any_number_of_folders(spark):
    entries = spark.sql("""select * from values ('a.example/b/c/d/e', 'block', timestamp_ntz'2024-01-01'),
        ('a.example/b', 'allow', timestamp_ntz'2024-01-01') as t(target, action, since)""")
    pages = spark.sql("""select id page_id, url, timestamp_ntz'2024-02-01' fetched_at from values (1, 'http://a.example/b/c/d/e/f/g'),
        (2, 'http://a.example/b/c/d'), (3, 'http://a.example/'), (4, 'http://www.a.example/b/c/d/e') as t(id, url)""")
    found = {r.page_id: r.action for r in url_filter.decide(pages, entries).collect()}
    assert found == {1: "block", 2: "allow", 3: None, 4: "block"}
    assert url_filter.decide(pages, entries.limit(0)).where("action is null").count() == 4
