"""Each corpus operator against a plain version of its rule, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from signalscope.llm import (decontamination, language_id, license_notices, license_scan, near_dedup, personal_data, phrase_fingerprint,
                             piece_lattice, queries, repeated_text, toxicity, url_filter)
from signalscope.llm.shared import RELEASE_SHUFFLES, staged
from signalscope.llm.suffix_array import suffix_array

from .conftest import ODD, SCHEMA, prose


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages_are_told_apart(documents):
    letters = {"xx": "aeiousrt", "yy": "öäükwzpf", "zz": "ñçlmdbvg"}
    texts = [prose(40, i, letters[k]) for i, k in enumerate(list(letters) * 20)]
    langs = {i: k for i, k in enumerate(list(letters) * 20)}
    taught = documents(texts, langs)
    model = language_id.fit(taught.select("text", "lang"))
    tried = [prose(30, 1000 + i, letters[k]) for i, k in enumerate(letters)] + ODD + [prose(30000, 5, letters["yy"])]
    found = by_id(language_id.identify(documents(tried), model, ["doc_id"]))
    assert [found[i].lang_pred for i in range(3)] == list(letters) and found[9].lang_pred == "yy"
    assert [found[i].lang_pred for i in (3, 4, 5, 8)] == ["und"] * 4 and found[3].score == 0
    assert all(0 <= r.score <= 1 for r in found.values())


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 5, 9, 20):
        code = language_id.codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= 1 if n == 2 else min(apart) >= 2


def test_toxic_words_are_learned(documents, spark):
    words = ["grobble", "snarfit", "vexnard"]  # made-up insults
    texts = [prose(60, i) + (f" {words[i % 3]} {prose(5, i + 900)} {words[(i + 1) % 3]}" if i % 2 else "") for i in range(240)]
    docs = documents(texts)
    languages = language_id.fit(docs.select("text", "lang"))
    labelled = docs.selectExpr("text", "cast(doc_id % 2 as int) as toxic")
    model = toxicity.fit(labelled, languages)
    tried = documents([prose(50, 5000), prose(50, 5001) + " grobble " + prose(9, 1) + " vexnard", *ODD])
    found = by_id(toxicity.score(tried, model))
    assert found[0].predicted == 0 and found[1].predicted == 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert found[2].predicted == found[3].predicted == 0


def components(texts, percent=85):
    def shingles(t):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [len(s) for s in sets], root


def test_near_copies_match_all_pairs(documents, spark):
    base = prose(120, 1).split()
    texts = [" ".join(base)] * 3 + [" ".join(base).upper()]
    for i in range(25):  # edits of a shared text: some linked, some not
        changed = list(base)
        for k in range(i % 6):
            changed[(i * 17 + k * 23) % 120] = f"edit{i}x{k}"
        texts.append(" ".join(changed))
    texts += ODD + ["one two three", "one two three", prose(12000, 8), prose(12000, 8) + " end"]
    sizes, root = components(texts)
    found = by_id(near_dedup.near_duplicates(spark, documents(texts)))
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(found[i].kept == (root[i] == i) for i in range(len(texts)))


def test_large_loose_group_keeps_its_links(documents, spark):
    base = prose(150, 3).split()
    texts = []
    for i in range(60):
        changed = list(base)
        for k in range(3):
            changed[(i * 7 + k * 47) % 150] = f"edit{i}x{k}"
        texts.append(" ".join(changed))
    texts += [t.replace(" ", "  ", 1) + " end" for t in texts[:5]]
    found = by_id(near_dedup.near_duplicates(spark, documents(texts)))
    assert [found[i].component_id for i in range(len(texts))] == components(texts)[1]


def linked_by_hand(spark, rows):
    """Members and texts from (name, centrality, bands, text)."""
    members = spark.createDataFrame([(b, n.encode(), c) for n, c, bands, _ in rows for b in bands], "band long, node binary, central long")
    return members, spark.createDataFrame([(n.encode(), c, t) for n, c, _, t in rows], "node binary, central long, text string")


def test_members_that_pivots_leave_over_are_compared(spark):
    shared, pair = prose(100, 1), prose(100, 2)
    rows = [(f"pivot{i}", 90 - i, [1], prose(100, 10 + i)) for i in range(7)] + [("near", 80, [1], shared)]
    rows += [(f"copy{i}", 10, [1], f"{shared} end{i}") for i in range(20)] + [("x", 5, [1], pair), ("y", 5, [1], pair + " end")]
    roots = {bytes(r.node): bytes(r.root) for r in near_dedup.link(spark, *linked_by_hand(spark, rows), 85).collect()}
    assert roots[b"y"] == b"x" and roots[b"near"] == roots[b"copy7"] == b"copy0" and b"pivot0" not in roots


def test_every_shared_band_of_a_loose_group_counts(spark):
    shared = prose(100, 1)
    rows = [(f"head{i}", 50 if i == 3 else 90, [i], prose(100, 10 + i)) for i in range(1, 6)]
    rows += [("u", 5, [1, 2, 3], shared), ("v", 5, [3, 4, 5], shared + " end")]
    members, texts = linked_by_hand(spark, rows)
    found = near_dedup._in_blocks(texts, members.withColumn("root", members.node), 85).collect()
    assert [{bytes(r.u), bytes(r.v)} for r in found] == [{b"u", b"v"}]


def test_pipeline_keeps_one_of_copies_that_are_80_percent_alike(documents, spark):
    words = prose(105, 1).split()
    edited = [f"edit{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = documents([" ".join(words), " ".join(edited), prose(105, 2)])
    assert sorted(by_id(corpus_pipeline.one_of_each(spark, docs, ""))) == [0, 2]
    assert near_dedup.band_width(85) == 5 and near_dedup.band_width(80) == 4


def test_repeated_passages_match_every_string(documents, spark):
    shared = prose(120, 50)
    texts = [prose(100, 1) + shared + prose(60, 2), shared, "é" + shared + "é", prose(200, 3), prose(200, 3), "ab" * 600,
             shared[:399], *ODD, prose(90, 7) + shared[50:470] + prose(90, 8)]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i:i + 400]] = seen.get(d[i:i + 400], 0) + 1
    found = by_id(repeated_text.remove_repeats(spark, documents(texts)))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest()), i


def test_texts_without_repeats_are_not_handed_to_python(spark):
    # Made-up bytes that are no valid UTF-8: Python cannot decode them.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    found = repeated_text.remove_repeats(spark, docs).first()
    assert (found.n_bytes, found.n_removed, found.n_spans, bytes(found.kept)) == (3, 0, 0, b"a\xffb")
    assert found.kept_sha256 == hashlib.sha256(b"a\xffb").hexdigest()


def test_staged_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before, setting = shuffle_files(), spark.conf.get(RELEASE_SHUFFLES)
    found = staged(spark, spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    until = time.monotonic() + 10  # the files are removed in the background
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert found.count() == 7 and spark.conf.get(RELEASE_SHUFFLES) == setting


@pytest.mark.parametrize("size,values", [(1, 1), (40, 2), (300, 3), (500, 1), (800, 200)])
def test_suffix_array_is_sorted(size, values):
    data = np.random.default_rng(size).integers(0, values, size).astype(np.uint8)
    text = data.tobytes()
    assert suffix_array(data, size + 1).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_benchmark_runs_are_found(documents, spark):
    item, short = prose(25, 70), "just four words here"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (5, item)], "item_id long, text string")
    words = item.split()
    texts = [prose(30, 1) + " " + " ".join(words[3:16]).upper() + ", " + prose(30, 2), " ".join(words[:9]), f"so {short}!", item, *ODD]
    found = by_id(decontamination.decontaminate(spark, documents(texts), benchmark))
    assert [found[i].n_hit for i in range(len(texts))] == [13, 0, 4, 25] + [0] * len(ODD)
    assert found[0]["items"] == ["1", "5"] and found[2]["items"] == ["2"] and not found[1].contaminated
    assert found[9].n_words == 1 and found[4].n_words == 0 and "score" in found[0]


def test_identifiers_and_contexts(documents, spark):
    # Addresses and numbers are made up; the card numbers are well-known test numbers.
    texts = ["mail a.b@x.example.org, or é +1 (319) 555-5132. ip 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 no 4111111111111112",
             *ODD, *[f"please dial {i} phone: +49 30 55501{i:02d} now" for i in range(12)], "phone: 555-0199 is new", "size 555-0199"]
    found = by_id(personal_data.personal_data(spark, documents(texts)))
    kinds = [(s.kind, texts[0][s.start:s.end]) for s in found[0].base]
    assert kinds == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (319) 555-5132")]
    assert all(not found[i].spans for i in range(1, 7))
    new = found[len(texts) - 2]
    assert not new.base and [(s.kind, texts[-2][s.start:s.end]) for s in new.spans] == [("phone", "555-0199")]
    assert not found[len(texts) - 1].spans


def test_contexts_reveal_looser_forms(documents, spark):
    # All numbers and addresses are made up; the card number with a right check digit is a well-known test number.
    hidden = {"phone: (319) 555-5132": "phone", "phone: 319 555 5133": "phone", "phone: 555-0142": "phone", "phone: 555-0143": "phone",
              "card: 4111 1111 1111 1112": "card", "write: jane(at)example.org": "email", "write: joe (at) example.org": "email"}
    texts = [f"now {t} please" for t in hidden] + [f"{i} phone: +49 30 55501{i:02d} now" for i in range(12)]
    texts += [f"write: a{i}@example.org" for i in range(6)]
    texts += [f"card: {n} x" for n in ("4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "41111111 11111111", "4111 11111111 1111")]
    texts += [f"room +49 30 55501{i:02d} now" for i in range(6)] + [f"room {i}" for i in range(6)] + ["room 555-0142-7"]
    found = by_id(personal_data.personal_data(spark, documents(texts)))
    for i, (t, kind) in enumerate(hidden.items()):
        assert [(s.kind, texts[i][s.start:s.end]) for s in found[i].spans] == [(kind, t.split(": ")[1])], t
        assert not found[i].base
    assert not found[len(texts) - 1].spans


def test_masking_keeps_the_rest(documents, spark):
    docs = documents(["é write to a@b.example now", "none", None])
    found = personal_data.personal_data(spark, docs)
    done = by_id(found.withColumn("text", personal_data.masked(found.text, found.spans)))
    assert [done[i].text for i in range(3)] == ["é write to [EMAIL] now", "none", None]


def test_fingerprints_follow_edits(documents):
    texts = [prose(300, 1), prose(300, 2), None, "", prose(300, 1), "é" * 7, prose(9000, 4)]
    found = by_id(phrase_fingerprint.fingerprint_edits(documents(texts), 3))
    assert found[0].fingerprint == found[4].fingerprint and found[2].near_next == 1
    for i, text in enumerate(t or "" for t in texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[(i + 1) % len(texts)] or "")[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1
    assert found[0].near_edited > found[0].near_next


def test_pieces_equal_the_library_and_decode_exactly(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "The quick  brown fox’s café\n\n日本 😀 ", "x" * 5000, prose(3000, 1), "the the the"]
    vocab = piece_lattice.vocabulary(path)
    encoded = piece_lattice.encode(documents(texts), vocab, ["doc_id"])
    found, back = by_id(encoded), by_id(piece_lattice.decode(encoded, vocab, ["doc_id"]))
    library = SentencePieceProcessor(model_file=path)
    assert found[0].pieces is None and back[0].text is None
    for i, text in enumerate(texts[1:], 1):
        assert found[i].pieces == library.encode(text), text[:30]
        assert back[i].text == text


def test_every_document_is_decoded(documents, spark, tmp_path):
    texts = [*ODD, "two  blanks\n日本 😀 ", prose(30000, 1), "a \u2581 sign"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = by_id(queries.document_pieces(spark, str(tmp_path), path))
    assert [found[i].exact for i in range(len(texts))] == [True] * (len(texts) - 1) + [False]
    assert found[0].decoded_sha256 is None
    assert all(found[i].decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() for i in range(1, len(texts) - 1))


def test_licence_notices(documents):
    mit = next(text for name, text in license_notices.NOTICES if name == "MIT")
    texts = [prose(50, 1) + "\nLicensed under the Apache License,\n Version 2.0.\n" + prose(50, 2), mit.upper().replace(" ", " * "),
             "the apache license is nice", *ODD, mit.replace("free of charge", "gratis")]
    found = by_id(license_scan.scan(documents(texts), license_notices.notices()))
    assert [found[i].license for i in (0, 1, 2, 9)] == ["Apache-2.0", "MIT", None, "MIT"]
    assert found[1].score == 1 and all(found[i].license is None for i in range(3, 9))


def test_licence_statements_and_whole_texts(documents):
    whole = dict(license_notices.notices()[-12:])
    cases = {"This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "Released under the MIT License.": "MIT", "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0", "Licensed under the MPL": None, **{text: name for name, text in whole.items()}}
    found = by_id(license_scan.scan(documents([f"{prose(30, i)}\n{t}\n{prose(20, i + 50)}" for i, t in enumerate(cases)]), license_notices.notices()))
    assert [found[i].license for i in range(len(cases))] == list(cases.values())


def test_list_entries_apply_as_of_the_fetch(spark):
    entries = spark.createDataFrame([
        ("bad.example", "block", "2024-01-01"), ("bad.example", "off", "2024-03-01"), ("bad.example/ok", "allow", "2024-01-15"),
        ("bad.example", "block", "2024-05-01"), (None, "block", "2024-01-01")],
        "target string, action string, since string").selectExpr("target", "action", "cast(since as timestamp_ntz) since")
    captures = [("http://www.bad.example/x", "2023-12-31", None), ("http://a.BAD.example:80/x?y", "2024-01-01", "block"),
                ("http://bad.example/ok/1", "2024-01-10", "block"), ("http://bad.example/ok/1", "2024-02-01", "allow"),
                ("http://bad.example/", "2024-04-01", None), ("http://bad.example", "2024-06-01", "block"),
                ("http://notbad.example/", "2024-06-01", None), (None, "2024-06-01", None), ("junk", "2024-06-01", None),
                ("http://bad.example/", None, None)]
    pages = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(captures)], "page_id long, url string, t string")
    found = url_filter.decide(pages.selectExpr("page_id", "url", "cast(t as timestamp_ntz) fetched_at"), entries)
    assert [r.action for r in found.orderBy("page_id").collect()] == [a for _, _, a in captures]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    model = language_id.fit(none.select("text", "lang"))
    assert language_id.identify(none, model, ["doc_id"]).isEmpty()
    assert toxicity.score(none, toxicity.fit(none.selectExpr("text", "1 as toxic"), model)).isEmpty()
    assert near_dedup.near_duplicates(spark, none).isEmpty()
    assert repeated_text.remove_repeats(spark, none).isEmpty()
    assert decontamination.decontaminate(spark, none, items).isEmpty()
    assert personal_data.personal_data(spark, none).isEmpty()
    assert phrase_fingerprint.fingerprint_edits(none, 4).isEmpty()
    assert license_scan.scan(none, license_notices.notices()).isEmpty()
