"""Fill-in-the-middle examples: exact round trips and a plain rewrite of the cutting rule."""

from hashlib import sha256

import pytest

from cadence.llm import infill

TEXTS = [None, "", "a", "ab", "<", "<P", "ends with <P", "has <M> inside", "é日本🙂 mixed\nlines\t", "<S<P<M>>", "x" * 3000, "🙂" * 500,
         *[f"text {i} with <S and S> and >" for i in range(300)]]


def example(doc_id, text):
    text = text or ""
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    pre, mid, suf = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_examples_and_restored_texts(spark):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, FORM string, lang int")
    made = infill.to_examples(df)
    assert made.columns == ["doc_id", "lang", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    rows = {r.doc_id: r for r in made.collect()}
    back = {r.doc_id: r for r in infill.to_texts(made).collect()}
    assert len(rows) == len(back) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == example(i, text)
        assert r.n == len(text or "") and r.output_sha256 == sha256(r.output.encode()).hexdigest()
        assert back[i].restored == (text or "") and back[i].restored_sha256 == sha256((text or "").encode()).hexdigest()
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "some text"), (3, "again"), (3, "again")], "doc_id long, text string")
    rows = infill.to_texts(infill.to_examples(df)).collect()
    assert sorted(r.restored for r in rows) == ["again", "again", "some text"]
    assert infill.to_texts(infill.to_examples(df.limit(0))).count() == 0


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_digest_streams_long_pieces(form, monkeypatch):
    monkeypatch.setattr(infill, "STEP", 7)
    text = "0123456789é" * 5
    prefix, rest = infill.split((text, 0, len(text)), 20)
    middle, suffix = infill.split(rest, 11)
    pieces = infill.arrange({"<P>": prefix, "<M>": middle, "<S>": suffix}, form)
    output = infill.joined(pieces)
    assert infill.digest(pieces) == sha256(output.encode()).hexdigest()
    assert infill.joined(infill.restore(output, form)) == text
