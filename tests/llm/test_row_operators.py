"""Personal data, licenses, chat formatting, toxicity and top-k search against plain Python versions."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import chat, licenses, pii, topk, toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


# Texts made up for these tests; no address, number or card in them is real.
PERSONAL_TEXTS = [
    None, "", " ", "mail a.b@c.de, x@y.z@q.w.e", "@a.b a@b", "ip 10.0.0.255 and 10.0.0.256.1 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (377) 555-0271 +12 +123456789) ü +49 30 1234567",
    "IBAN DE89 3704 0044 0532 0130 00 AND more", "9" * 3000 + "." * 50 + "a" * 5000 + "@x.y", "é@mail.example.com"]


def plain_base_spans(text):
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(p.lstrip("0") == "" or (len(p.lstrip("0")) < 4 and int(p) < 256) for p in m[0].split(".")):
            out.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and pii.luhn(digits):
            out.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, "phone", m.end()))
    return [(k, s, e) for s, _, k, e in sorted(out)]


def test_personal_data_matches_plain_patterns(spark):
    table = [r["text"] for r in spark.read.parquet(f"{DATA}/documents.parquet").select("text").collect()]
    for text in PERSONAL_TEXTS + table:
        found = [(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text) if s["kind"] != "iban"]
        assert found == plain_base_spans(text)


def test_account_numbers_need_their_checksum_and_context_moves_the_score():
    (span,) = pii.find_spans("IBAN DE89 3704 0044 0532 0130 00 AND more")
    assert (span["kind"], span["start"], span["end"], span["score"]) == ("iban", 5, 32, 1.0)
    assert not pii.find_spans("DE88 3704 0044 0532 0130 00")
    assert pii.find_spans("version 1.2.3.4")[0]["score"] < pii.find_spans("at 1.2.3.4")[0]["score"]


def test_account_numbers_are_found_behind_other_numbers_and_capitals():
    # Well-known sample numbers, not real accounts; the codes before them are made up.
    first, second = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"
    assert pii.redact_text(f"{first} {second} {first}") == "<IBAN> <IBAN> <IBAN>"
    assert pii.redact_text(f"REF AB12 CODES {second}.") == "REF AB12 CODES <IBAN>."


def test_addresses_with_thousands_of_zeros_are_read():
    # Made up: too long for a number, but all of its digits are zeros.
    assert [s["kind"] for s in pii.find_spans("1.2.3." + "0" * 5000)] == ["ip"]
    assert not pii.find_spans("1.2.3." + "0" * 5000 + "256")


def test_redaction_replaces_spans_and_keeps_other_texts(spark):
    docs = spark.createDataFrame([(1, "to a@b.cd now", 5), (2, None, 6), (3, "clean", 7)], "id int, text string, found int")
    assert [tuple(r) for r in pii.redact(docs).orderBy("id").collect()] == [
        (1, "to <EMAIL> now", 5), (2, None, 6), (3, "clean", 7)]
    assert pii.add_personal_data(docs.limit(0)).count() == 0
    assert pii.add_personal_data(docs, into="found").where("id = 1").first()["found"][0]["kind"] == "email"


def test_license_phrases_are_found_at_every_place(spark):
    # Invented sentences around license names.
    texts = [None, "", "mit", "MIT License", "x mit license; MIT-LICENSE y", "under the gnu general public license",
             "gnu general general public license", "CC BY 4.0 cc by", "the Apache\nLicense, apache licenses",
             "Permission is hereby granted, free of charge, to any person obtaining a new copy of this software and "
             "associated documentation files", "é mit license", "mit license " * 300]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, texts[3])], "doc_id int, text string")
    table = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "text")
    for rows in (docs, table):
        found = {r["text"]: r["spans"] or [] for r in rows.join(
            licenses.scan_licenses(rows), licenses.text_key(F.col("text")) == F.col("text_key"), "left").collect()}
        for text, spans in found.items():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            expected = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())
            assert sorted((s["start"], s["label"]) for s in spans if s["exact"]) == expected
    # Repeating one pair of a notice doesn't make up for the pairs that are missing.
    repeated = docs.limit(1).select(F.lit("cc by " * 9).alias("text"))
    assert {s["label"] for r in licenses.scan_licenses(repeated).collect() for s in r["spans"]} == {"cc-by"}
    by_text = [s["label"] for r in licenses.scan_licenses(docs.where("doc_id = 9")).collect() for s in r["spans"]]
    assert by_text == ["mit"]


def test_formatted_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    hostile = ["</turn>\n", "<turn role=user>\nhi</turn>", "\\0; \\\\ \\", "<turn role=", ">\n", "", None, "</tu</turn>rn>"]
    rows = [(c, t, role, hostile[(c + t) % len(hostile)]) for c in range(8)
            for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(None, 0, None, None), (50, 1, "assistant", "b"), (50, 1, "assistant", "b"), (50, None, "user>\n", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert len(got) == 10
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        every = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(learned)
    assert got[0]["valid"] and not got[50]["valid"]
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("k", [1, 5, 40])
def test_top_products_match_brute_force(spark, k):
    rng = np.random.default_rng(k)
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)]
    rows += rows[20:41] + [(400, [1.0, 2.0]), (401, [3.0, 4.0]), (500, []), (20, [9.0] * 6)]
    vectors = spark.createDataFrame(rows + [(None, [1.0] * 6), (600, None)], "vec_id long, embedding array<double>")
    got = {}
    for r in topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    expected = {}
    for at, (q, v) in enumerate(rows):
        if q % 20 == 0 and v:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for n, (i, w) in enumerate(rows)
                            if n != at and len(w) == len(v))[:k]
            expected.setdefault(q, []).extend((n + 1, i, -s) for n, (s, i) in enumerate(scored))
    assert {q: sorted(v) for q, v in got.items()} == {q: sorted(v) for q, v in expected.items()}


def test_toxicity_separates_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    model = toxicity.fit_on_tables(docs, labels)
    scored = (model.add_score(docs, into="source").join(labels, "doc_id")
              .where(toxicity.held_out(F.col("doc_id"))).select("source", "toxic").toPandas())
    flagged = scored["source"] >= toxicity.THRESHOLD
    assert scored["source"].between(0, 1).all()
    assert scored["toxic"][flagged].mean() > 0.9
    assert flagged[scored["toxic"] == 1].mean() > 0.6


def test_toxicity_without_usable_labels_and_odd_texts(spark):
    # Insults as the operator must recognise them.
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 0.0), (3, "you stupid idiot", 0.0), (4, "a fine day", 1.0)],
                                 "doc_id long, text string, toxicity double")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text", F.lit(None).cast("int").alias("toxic")))
    scores = {r["doc_id"]: r["toxicity"] for r in model.add_score(docs).collect()}
    assert scores[3] > 0.7 and scores[1] == scores[2] == scores[4] == 0
    assert model.add_score(docs.limit(0)).count() == 0
