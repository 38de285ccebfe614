from __future__ import annotations

import re

from pyspark.sql import functions as F

from chainlake.llm.pseudonyms import feistel, permuted_digits, pseudonymise
from tests.llm.helpers import ODD_TEXTS, documents


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(189 * 7).select(feistel(F.floor(F.col("id") / 7), F.col("id") % 7, 189, 7, "k", "t").alias("x"))
    got = {(r.x.a, r.x.b) for r in pairs.collect()}
    assert got == {(a, b) for a in range(189) for b in range(7)}
    for size in (2, 3):
        texts = spark.range(10**size).select(permuted_digits(F.lpad(F.col("id").cast("string"), size, "0"), "k", "t").alias("d"))
        assert {r.d for r in texts.collect()} == {f"{i:0{size}}" for i in range(10**size)}


def test_values_keep_their_format_and_links(spark):
    """All personal data here are made up."""
    card, spaced, bad = "4111111111111111", "4111 1111 1111 1111", "4111111111111112"
    texts = [f"a {card}, {spaced}!", f"{card}\tx {bad} 1234", "call +1 (415) 555-0134 or 415-555-0134.", "ip 10.0.255.1 v 10.0.256.1, 1.2.3.4.5",
             "born 1990-02-28, not 1990-02-30", "write a.b+c@mail.example.org, a.b+c@mail.example.org", "clean 12 text 3.5", "date 1990-02-28"]
    rows = {r.doc_id: r for r in pseudonymise(documents(spark, texts), "key").collect()}
    out = [rows[i].text for i in range(len(texts))]
    first, second = re.fullmatch(r"a (\d{16}), (\d{4} \d{4} \d{4} \d{4})!", out[0]).groups()
    assert first != card and luhn(first) and second.replace(" ", "") == first
    assert out[1] == f"{first}\tx {bad} 1234"
    phones = re.fullmatch(r"call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4})\.", out[2]).groups()
    assert phones[:3] == phones[3:] != ("415", "555", "0134")
    address = re.fullmatch(r"ip (\d+\.\d+\.\d+\.\d+) v 10\.0\.256\.1, 1\.2\.3\.4\.5", out[3])[1]
    assert address != "10.0.255.1" and all(int(x) < 256 for x in address.split("."))
    day = re.fullmatch(r"born (\d{4}-\d\d-\d\d), not 1990-02-30", out[4])[1]
    assert day != "1990-02-28" and out[7] == f"date {day}"
    assert re.fullmatch(r"write (user\d{16}@example\.com), \1", out[5]) and out[6] == texts[6]
    assert [rows[i].n_replaced for i in range(8)] == [2, 1, 2, 1, 1, 2, 0, 1]
    assert pseudonymise(documents(spark, texts), "other").first().text != out[0]


def remainder(account):
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_formats_of_other_countries(spark):
    """All personal data here are made up; each value comes with the shape of its pseudonym."""
    shapes = {
        "+49 30 1234567": r"\+49 \d\d \d{7}", "+33 1 23 45 67 89": r"\+33 \d \d\d \d\d \d\d \d\d", "14.03.1985": r"\d\d\.\d\d\.\d{4}", "03/14/1985": r"\d\d/\d\d/\d{4}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}", "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "123-45-6789": r"\d{3}-\d\d-\d{4}", "2001:db8::8a2e:370:7334": r"fd00(:[0-9a-f]{4}){7}", "müller@example.de": r"user\d{16}@example\.com",
    }
    invalid = ["DE88 3704 0044 0532 0130 00", "31.02.1985", "666-45-6789", "12:34:56", "3782 822463 10006", "version 1.2.2003.4", "+1 2 3"]
    texts = [f"see {x}, or ({x})" for x in [*shapes, *invalid]]
    out = [r.text for r in pseudonymise(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert out[len(shapes) :] == texts[len(shapes) :]
    new = {}
    for (old, shape), text in zip(shapes.items(), out, strict=False):
        new[old] = re.fullmatch(rf"see ({shape}), or \(\1\)", text)[1]
        assert new[old] != old
    assert luhn(new["3782 822463 10005"]) and remainder(new["DE89 3704 0044 0532 0130 00"]) == remainder(new["GB82WEST12345698765432"]) == 1
    day, month, year = new["14.03.1985"].split(".")
    assert new["03/14/1985"] == f"{month}/{day}/{year}"


def test_social_security_numbers_map_one_to_one(spark):
    """Every area number with one group and serial, made up."""
    texts = [f"{a:03}-01-0001" for a in range(1, 900) if a != 666]
    out = [r.text for r in pseudonymise(documents(spark, texts), "k").collect()]
    assert len(set(out)) == len(texts)
    assert all(0 < int(x[:3]) < 900 and x[:3] != "666" and x[4:6] != "00" and x[7:] != "0000" for x in out)


def test_odd_rows_stay(spark):
    docs = documents(spark, ODD_TEXTS)
    assert [r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect()] == ODD_TEXTS
    assert pseudonymise(docs.limit(0), "k").collect() == []


def test_no_valid_value_of_the_given_documents_is_left(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    new = {r.doc_id: r.text for r in pseudonymise(docs, "k").collect()}
    cards = lambda t: {m for m in re.findall(r"(?<![\d.])\d{16}(?!\d)", t or "") if luhn(m)}
    found = 0
    for r in docs.collect():
        old = cards(r.text) | set(re.findall(r"[\w.]+@mail\d\.example\.com|\+1 \(\d{3}\) \d{3}-\d{4}", r.text or ""))
        found += len(old)
        assert not any(x in new[r.doc_id] for x in old)
        assert old or re.search(r"\d\.\d|\d{4}", r.text or "") or new[r.doc_id] == r.text
    assert found > 10
