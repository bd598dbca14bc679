"""Personal data spans against Python's regular expressions and plain checksums. All data here is made up."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyledger.llm.pii import mask_personal_data, personal_data
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and slow_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def spans(spark, texts):
    rows = documents(spark, texts).select("doc_id", personal_data(F.col("text")).alias("s")).collect()
    return {r.doc_id: [(s.start, s.rank, s.end, s.kind) for s in r.s] for r in rows}


def test_base_kinds_match_plain_expressions(spark):
    random.seed(8)
    parts = ["a@b.c", "x.y+z@mail.example.org", "@", ".", "_d@e.f", "1.2.3.4", "10.0.0.256", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-5678", "+1", " ", "-", "0", "7", "🙂", "é", "(", ")", "+", "\n", "00000000000000", "%", "a"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 25))) for _ in range(1500)]
    texts += pq.read_table(os.path.join(data_root(), "sf0.01", "documents.parquet")).column("text").to_pylist() + ODD_TEXTS
    texts += ["1" * 4_000, "a." * 2_000 + "@", "a@" + "b." * 9_000 + "c", "+" + "1 " * 9_000, "1.1.1.1 " * 500]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 4] == slow_spans(text), text[:200]


def test_checksums_and_context_confirm_further_kinds(spark):
    found = spans(spark, ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB82 WEST 1234 5698 7654 33 now", "my ssn is 078-05-1120.",
                          "part 078-05-1120", f'token = "{"0a" * 20}"', f'commit {"0a" * 20}'])
    kinds = [[s[3] for s in found[i] if s[1] >= 4] for i in range(6)]
    assert kinds == [["iban"], [], ["national_id"], [], ["secret"], []]


def test_account_numbers_end_where_their_country_says(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 250 EUR", "GB82WEST12345698765432 NOW", "BE68 5390 0754 7034 DE89 3704 0044 0532 0130 00 OK"]
    out = {r.doc_id: r.text for r in mask_personal_data(documents(spark, texts)).collect()}
    assert out == {0: "pay [IBAN] 250 EUR", 1: "[IBAN] NOW", 2: "[IBAN] [IBAN] OK"}


def test_masking_removes_what_is_found_and_keeps_the_rest(spark):
    texts = ["write to a.b@c.org or +49 (30) 1234-5678, card 4111 1111 1111 1111.", "nothing here 12345", *ODD_TEXTS]
    rows = documents(spark, texts).withColumn("spans", F.lit("own column"))
    masked = mask_personal_data(rows, length_column="n_chars")
    assert masked.columns == rows.columns
    out = {r.doc_id: r for r in masked.collect()}
    assert out[0].text == "write to [EMAIL] or [PHONE], card [CARD]." and out[0].n_chars == len(out[0].text)
    assert [out[i].text for i in range(1, len(texts))] == texts[1:]
    assert mask_personal_data(documents(spark, [])).count() == 0
