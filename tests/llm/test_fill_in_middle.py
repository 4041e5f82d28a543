"""Fill-in-the-middle: the stated layout, and the exact text back."""

import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from eventflow.llm import fill_in_middle as fim

DATA = os.environ["TEST_DATA_DIR"]
# Made up: parts of marks, where cuts and marks could be confused.
PARTS = st.text(st.sampled_from("<>PSM aé語\n"), max_size=12)


@given(PARTS, PARTS, PARTS, st.booleans())
def test_segments_move_and_come_back(prefix, middle, suffix, suffix_first):
    if any(mark in prefix + middle + suffix for mark in ("<P>", "<S>", "<M>")):
        return
    output = bytes(fim.move_middle(prefix.encode(), middle.encode(), suffix.encode(), suffix_first))
    expected = f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    assert output.decode() == expected
    assert fim.restore(output, "spm" if suffix_first else "psm").decode() == prefix + middle + suffix


def plain_version(doc_id, text):
    """The same rule by slicing strings."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_follows_the_rule_and_is_restored(spark):
    texts = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    rows = fim.transformed_documents(spark, f"{DATA}/sf0.01").collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        form, prefix, middle, output = plain_version(r["doc_id"], text)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (len(text), form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    # Made up: no text, no id, repeated rows, a text with a mark, a very long one, and a column named like the result.
    rows = [(1, None, "x"), (2, "", "x"), (None, "abc", None), (4, "a <M> b", "x"), (5, "語" * 300_000, "x"), (6, "ab", "x"),
            (6, "ab", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    got = fim.add_fill_in_middle(docs)
    assert got.columns == docs.columns and got.count() == 7
    back = got.select("text", "fim.form", fim.restored_text(got["fim.output"], got["fim.form"]).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in back)
    assert sum(r["form"] == "plain" for r in back) >= 3
    assert fim.add_fill_in_middle(docs.limit(0)).count() == 0
