"""Personal data by plain regular expressions, and terms that disclose its owners.

All addresses and numbers here are made up for the tests.
"""

import re
from hashlib import sha256

import numpy as np
import pytest

from cadence.llm import hashes, privacy

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(digits[::-1]):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_patterns_equal_regular_expressions():
    rng = np.random.default_rng(3)
    pieces = ["a", "b.c", "@", ".", "..", "1", "255", "256", "000255", "12", "-", " ", "  ", "+", "+49", "(", ")", "4111111111111111", "é", "x@y.de", "%_",
              "5500 0000 0000 0004", "1.2.3.4", "1.2.3.4.5.6.7.8.9", "\n", "٣"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        want = plain_spans(text)
        assert privacy.pattern_spans(text) == want, text
        found += len(want)
    assert found > 10000


@pytest.mark.parametrize("text", ["a" * 3_000_000, "1" * 3_000_000, "256." * 1_000_000, "1 " * 1_000_000, "+1(" * 1_000_000, "a@" * 1_000_000])
def test_long_runs_take_linear_time(text):
    assert privacy.pattern_spans(text) == []


def corpus():
    """Jane is named only around her address, in many settings; Ann in all texts; one text is copied."""
    rng = np.random.default_rng(4)
    common = [f"w{i}" for i in range(60)]

    def some(n):
        return " ".join(rng.choice(common, n))

    out = [f"{some(6)} Jane, {some(3)} jane.roe@mail.example {some(8)} Ann {some(30)}" for _ in range(40)]
    out += [f"{some(40)} Ann é {some(20)}" for _ in range(400)]
    out += [f"{some(20)} unique rare copied other@mail.example {' '.join(common[:9])}"] * 20
    return [*out, f"é {some(5)} (JANE) {some(5)}", None, "", "+49 30 1234567"]


@pytest.mark.parametrize("step", [2 << 20, 64])
def test_disclosing_terms(spark, monkeypatch, step):
    monkeypatch.setattr(privacy, "STEP", step)
    if step == 64:
        monkeypatch.setattr(privacy, "parts", lambda batches, column: hashes.parts(batches, column, 0))
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int")
    found = privacy.find_disclosures(df)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        assert [tuple(s) for s in rows[i].spans] == plain_spans(text)
        want = [m.span() for m in re.finditer("(?i)jane", text) if not text[m.end():].startswith(".roe")]
        assert [(s["start"], s["end"]) for s in rows[i].terms] == want, text
    clean = {r.doc_id: r for r in privacy.sanitise(df, found).collect()}
    assert clean[0].text.count("[EMAIL]") == 1 and "jane" not in clean[0].text.lower() and "Ann" in clean[0].text
    assert clean[460].text == texts[460].replace("JANE", "") and clean[461].text is None and clean[0].spans == "x"
    assert clean[463].text == "[PHONE]"


def test_query_columns(spark, tmp_path):
    texts = ["mail a@b.de or 1.2.3.4", None, "none"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in privacy.document_spans(spark, str(tmp_path)).collect()}
    assert rows[0].spans == "email:5:11,ip:15:22" and rows[0].base_sha256 == sha256(rows[0].spans.encode()).hexdigest()
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 0, 0)
    assert rows[1].spans == "" and rows[1].base_sha256 == sha256(b"").hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert privacy.find_disclosures(empty).count() == 0
